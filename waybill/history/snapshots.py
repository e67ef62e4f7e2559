"""Reconstruct daily point-in-time snapshots of the performance mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import clock, performance
from waybill.functions.changes import is_delete
from waybill.operators.balances import compute_daily_balances, cross_join_days
from waybill.operators.records import get_latest_records
from waybill.sources.tables import read_table
from waybill.workspace import materialize

_MEASURES = (*performance.COUNTS, "total_shipping_cost")


def _measure_contributions(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    contributions = performance.contributions()
    return df.withColumns(performance.model_flags()).select(
        "shipment_id",
        "destination_region",
        *extra_columns,
        *(contributions[m].alias(m) for m in _MEASURES),
    )


def _build_validity_intervals(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each shipment version visible to a daily refresh, with its validity interval."""
    received_date = clock.date_of("received_at")
    first_changes = changes.groupBy("shipment_id").agg(
        F.min(received_date).alias("valid_to")
    )
    initial_versions = _measure_contributions(shipments).join(
        first_changes, "shipment_id", "left"
    )

    # Deduplicating to one change per shipment and day bounds the window size by the number of days.
    change_rows = _measure_contributions(
        changes, "change_id", "op", received_date.alias("valid_from")
    )
    shipment_window = Window.partitionBy("shipment_id").orderBy("valid_from")
    changed_versions = (
        get_latest_records(change_rows, "shipment_id", "valid_from", by="change_id")
        .withColumn("newest", F.max("change_id").over(shipment_window))
        .filter(F.col("change_id") == F.col("newest"))
        .withColumn("valid_to", F.lead("valid_from").over(shipment_window))
        .filter(~is_delete())
    )
    return initial_versions.unionByName(changed_versions, allowMissingColumns=True)


def build_mart_snapshots(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the mart's counts, cost and delay rate per region as of each day with changes.

    Shipments are read once regardless of the number of days: each version's contribution is added
    on the day it becomes current and subtracted on the day it is superseded. A late-arriving change
    that is older than one already received never becomes current.
    """
    grouped = _build_validity_intervals(shipments, changes).groupBy(
        "destination_region", "valid_from", "valid_to"
    )
    interval_totals = materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in _MEASURES))
    )
    refresh_dates = changes.select(clock.date_of("received_at").alias("refresh_date"))
    region_date_grid = cross_join_days(
        interval_totals.select("destination_region").distinct(), refresh_dates
    )
    return (
        compute_daily_balances(
            interval_totals,
            region_date_grid,
            "destination_region",
            "refresh_date",
            _MEASURES,
        )
        .filter(F.col("total_shipments") > 0)
        .select("refresh_date", "destination_region", *performance.headline_measures())
    )


def daily_mart_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Return a snapshot of the performance mart as of each daily refresh."""
    changes = read_table(spark, source, "shipment_changes")
    return build_mart_snapshots(read_table(spark, source, "shipments"), changes)
