"""Tests for reloading source tables and reconciling the rows rejected by loading or cleaning."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparing import collect_sorted_rows
from tests.samples import make_intake_rows, shipment
from waybill.plans.reload import QUARANTINE_FOLDER, reload_source_tables
from waybill.quality.constraints import check_columns, check_keys
from waybill.schemas import LOAD_ORDER, SCHEMAS
from waybill.sources.tables import read_table, table_location


def read_quarantine(spark, target: str, table_name: str):
    return spark.read.parquet(str(Path(target, QUARANTINE_FOLDER, table_name)))


def test_rejected_shipments_are_quarantined_with_first_failure_reason(
    spark, source_with, target
):
    rows = make_intake_rows(
        [
            shipment("amended"),
            shipment("amended", package_weight_kg=0, shipping_cost=-1),
            shipment(None),
            shipment("no status", status=None),
            shipment("x" * 31),
            shipment("heavy", package_weight_kg=10**8),
            shipment("orphan", customer_id="nameless"),
        ]
    )
    customers = make_intake_rows(
        [{"customer_id": "C1", "customer_name": "A"}, {"customer_id": "nameless"}]
    )
    source = source_with(
        shipment_intake=[*rows, rows[1], rows[1]], customer_intake=customers
    )
    reload_source_tables(spark, source, target)
    loaded_df = read_table(spark, target, "shipments")
    assert collect_sorted_rows(loaded_df, "shipment_id", "shipping_cost") == [
        ("amended", -1)
    ]
    rejected_df = read_quarantine(spark, target, "shipments")
    assert collect_sorted_rows(rejected_df, "intake_id", "reason", "rejected_rows") == [
        (1, "superseded", 1),
        (2, "repeated", 2),
        (3, "not_null:shipment_id", 1),
        (4, "not_null:status", 1),
        (5, "max_length:shipment_id", 1),
        (6, "precision:package_weight_kg", 1),
        (7, "foreign_key:customer_id", 1),
    ]


def test_reload_accepts_shipment_with_long_warehouse_id(spark, source_with):
    tables = samples.make_golden_tables()
    long_id = "W" * 25
    source = source_with(
        warehouses=[tables["warehouses"][0] | {"warehouse_id": long_id}],
        customer_intake=make_intake_rows(tables["customers"]),
        shipment_intake=make_intake_rows([shipment("S1", warehouse_id=long_id)]),
    )
    assert ("shipments", 1, 1, 0) in collect_sorted_rows(
        reload_source_tables(spark, source)
    )


def test_reload_is_idempotent_and_satisfies_constraints(spark, awkward, target):
    reload_source_tables(spark, awkward, target)
    first_load = {
        name: collect_sorted_rows(read_table(spark, target, name))
        for name in LOAD_ORDER
    }
    report = {
        row.table_name: row
        for row in reload_source_tables(spark, awkward, target).collect()
    }
    for name in LOAD_ORDER:
        stored_df = spark.read.parquet(table_location(target, name))
        assert (
            stored_df.schema == SCHEMAS[name]
            and collect_sorted_rows(stored_df) == first_load[name]
        )
        assert check_keys(stored_df, name).filter("NOT passed").isEmpty()
        assert check_columns(stored_df, name).filter("failing_rows > 0").isEmpty()
    for name in ("customers", "shipments"):
        rejected_count = (
            read_quarantine(spark, target, name).agg(F.sum("rejected_rows")).first()[0]
        )
        assert rejected_count == report[name].rejected_rows


def test_reload_raises_when_target_equals_source(spark, golden):
    with pytest.raises(ValueError, match="must differ"):
        reload_source_tables(spark, golden, f"file:{golden}/")
