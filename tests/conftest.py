"""Shared fixtures for the Spark session and source datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from waybill.session import build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a daylight saving time zone and dynamic partition overwrite.

    No job may depend on either setting.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("waybill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, since the customers table is too large at scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def realistic() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of realistic tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def golden(tmp_path_factory) -> str:
    return samples.write_source(
        tmp_path_factory.mktemp("golden"), samples.make_golden_tables()
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return samples.write_source(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_but_valid(tmp_path_factory) -> str:
    return samples.write_source(
        tmp_path_factory.mktemp("valid"), samples.make_edge_case_tables(2, valid=True)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return samples.write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def source_with(tmp_path_factory):
    """Return a factory that writes the golden tables as a source, with per-table overrides."""

    def write_with_overrides(**overrides) -> str:
        return samples.write_source(
            tmp_path_factory.mktemp("source"), samples.make_golden_tables() | overrides
        )

    return write_with_overrides


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
