"""Test helpers for inspecting results, plans and files, and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import SCHEMAS
from waybill.sources.releases import REPLACED_FOLDER


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``source_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float columns, so rounding errors cannot affect the order."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    key_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in key_indices]
    )


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-10, abs_tol=1e-10)
    return value == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, source_dir: str) -> None:
    """Assert that ``df`` equals DuckDB's result for ``query`` on the tables in ``source_dir``."""
    with connect_duckdb(source_dir) as connection:
        assert_tables_equal(df.toArrow(), connection.sql(query).to_arrow_table())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted rows, selecting only ``columns`` if any are given."""
    return sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(folder: str | Path) -> dict[str, int]:
    """Map each current Parquet file under ``folder`` to its modification time."""
    matches = Path(folder).rglob("*.parquet")
    paths = (
        path for path in matches if path.is_file() and REPLACED_FOLDER not in path.parts
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` in the block, using an event log in ``folder``.

    The yielded counter is populated only after the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield row_counts
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
