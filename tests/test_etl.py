"""Tests for the ETL job: hand-computed metrics, quality gate, output files and query plan."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests import samples
from tests.comparing import get_parquet_mtimes, get_physical_plan, collect_sorted_rows
from waybill.operators.sizes import estimate_size_bytes
from waybill.plans.enrichment import process_shipments
from waybill.sources import datasets
from waybill.sources.tables import read_star


def override_row_values(table: str, row_index: int, **overrides) -> dict:
    rows = samples.make_golden_tables()[table]
    rows[row_index] |= overrides
    return {table: rows}


def duplicate_first_row(table: str) -> dict:
    rows = samples.make_golden_tables()[table]
    return {table: [*rows, rows[0]]}


def test_large_customer_join_reuses_sequencing_shuffle(spark, realistic):
    session = spark.newSession()
    star = read_star(session, realistic)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 2 * estimate_size_bytes(star.warehouses)
    )
    plan = get_physical_plan(process_shipments(star))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    non_aggregate_inputs = [
        operator for operator in shuffle_inputs if "Aggregate" not in operator
    ]
    assert plan.count("SortMergeJoin") == 1
    assert (
        len(non_aggregate_inputs) == 2
    ), "one shuffle of the shipments and one of the customers"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_clustered_write_preserves_edge_case_rows_and_writes_one_file_per_partition(
    spark, source_with, target, broadcast_limit
):
    edge_case_rows = [
        samples.shipment(
            "A", customer_id=None, carrier_id=None, destination_region=None
        ),
        samples.shipment("B", warehouse_id="unknown", carrier_id=2, shipment_date=None),
        samples.shipment("C", destination_region="x" * 300),
        *[
            samples.shipment("D", customer_id=f"C{n}", warehouse_id=f"W{n}")
            for n in (1, 2, 3)
        ],
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    star = read_star(
        session,
        source_with(shipments=edge_case_rows, **duplicate_first_row("carriers")),
    )
    unclustered_df = process_shipments(star)
    with datasets.use_concurrent_writers(session):
        clustered_df = process_shipments(star, cluster=datasets.cluster_for_write)
        datasets.write_partitions(clustered_df, target, clustered=True)
    stored_rows = collect_sorted_rows(
        datasets.read_partitioned(session, target, unclustered_df.schema)
    )
    assert stored_rows == collect_sorted_rows(unclustered_df) and len(stored_rows) == 10
    assert len(get_parquet_mtimes(target)) == 4
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
