"""Tests for the CLI, from a fresh environment through a completed daily run."""

from __future__ import annotations

from pathlib import Path

from tests.comparing import get_parquet_mtimes
from waybill.catalog import JOBS
from waybill.cli import main


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(JOBS) and all(
        len(words) > 4 for words in lines
    )


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_failed_check_exits_with_status_one_and_reports_check_name(
    spark, awkward, target, capsys
):
    common_args = ["--source", awkward, "--target", target, "--intake"]
    assert main(["etl", *common_args], spark) == 1
    assert (
        "reconciliation_failed" in capsys.readouterr().err
        and get_parquet_mtimes(target) == {}
    )
    assert main(["models", *common_args], spark) == 0
    assert main(["test-models", "--target", target], spark) == 1
    assert "unique of stg_customers.customer_id" in capsys.readouterr().err
