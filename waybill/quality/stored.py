"""Data quality checks for stored shipments that pass all constraints but still distort metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery, performance
from waybill.functions.conditions import matching_labels
from waybill.functions.delivery import (
    CANCELLED,
    DELAYED,
    DELIVERED,
    IN_TRANSIT,
    has_status,
)
from waybill.functions.text import normalize_text
from waybill.operators.joins import skew_safe_join
from waybill.plans.models import performance_mart
from waybill.sources.tables import read_table
from waybill.workspace import materialize

LABEL_COLUMNS = ("status", "destination_region")
# Shipments that match on all of these columns are duplicates of the same booking.
BOOKING_KEY_COLUMNS = (
    "customer_id",
    "warehouse_id",
    "carrier_id",
    "shipment_date",
    "destination_region",
    "package_weight_kg",
    "shipping_cost",
)


def find_status_date_conflicts(shipments: DataFrame) -> DataFrame:
    """Return one row per shipment and failed status or date consistency check."""
    has_arrived = delivery.has_arrived()
    conflicts = matching_labels(
        {
            "arrival_missing": has_status(DELIVERED, DELAYED) & ~has_arrived,
            "arrival_unexpected": has_status(IN_TRANSIT, CANCELLED) & has_arrived,
            "delayed_but_on_time": has_status(DELAYED) & ~delivery.is_late(),
            "arrived_before_sent": delivery.delivery_days() < 0,
            "expected_before_sent": delivery.promised_days() < 0,
            "unknown_status": ~has_status(DELIVERED, IN_TRANSIT, DELAYED, CANCELLED),
        }
    )
    return shipments.select(
        "shipment_id", F.explode(conflicts).alias("conflict"), "carrier_id", "status"
    ).filter(F.col("conflict").isNotNull())


def find_duplicate_bookings(shipments: DataFrame) -> DataFrame:
    """Return each duplicate shipment with the id of its original, the booking's lowest id.

    Duplicates are rare, so candidates are found first by counting hashes of the booking key. Only
    shipments that share a hash are then compared on the full key, which rules out hash collisions.
    """
    hashed = shipments.select(
        "shipment_id",
        *BOOKING_KEY_COLUMNS,
        F.xxhash64(*BOOKING_KEY_COLUMNS).alias("booking"),
    )
    duplicate_hashes = (
        hashed.groupBy("booking").count().filter(F.col("count") > 1).select("booking")
    )
    matched = skew_safe_join(
        hashed,
        materialize(duplicate_hashes),
        "booking",
        "left_semi",
        spread_by="shipment_id",
    )
    # Rebalance to avoid small files: otherwise each scan task would write a nearly empty one.
    candidates = materialize(matched.hint("rebalance", "shipment_id"))
    bookings = candidates.groupBy(*BOOKING_KEY_COLUMNS).agg(
        F.min("shipment_id").alias("original_shipment_id"),
        F.count("*").alias("booking_count"),
    )
    return (
        skew_safe_join(
            candidates, bookings, BOOKING_KEY_COLUMNS, "inner", spread_by="shipment_id"
        )
        .filter(F.col("shipment_id") != F.col("original_shipment_id"))
        .select(
            "shipment_id",
            "original_shipment_id",
            "customer_id",
            "shipping_cost",
            "booking_count",
        )
    )


def find_spelling_variants(
    shipments: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Map each value in ``columns`` to its most frequent spelling, ignoring case and padding."""
    spellings = (
        shipments.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("shipment_count"))
    )
    variant_window = Window.partitionBy("column_name", normalize_text("spelling"))
    frequency_window = variant_window.orderBy(F.desc("shipment_count"), "spelling")
    return spellings.withColumn(
        "usual_spelling", F.first("spelling").over(frequency_window)
    )


def repair_shipments(shipments: DataFrame) -> DataFrame:
    """Standardize labels to their most frequent spelling, then deduplicate bookings.

    Standardizing first also catches duplicates that were entered with a different spelling.
    """
    df = shipments
    spellings = materialize(find_spelling_variants(shipments))
    for column in LABEL_COLUMNS:
        spelling_lookup = spellings.filter(F.col("column_name") == column).select(
            F.col("spelling").alias(column), "usual_spelling"
        )
        df = skew_safe_join(
            df, spelling_lookup, column, spread_by="shipment_id", like=shipments
        )
        df = df.withColumn(column, F.col("usual_spelling")).select(*shipments.columns)
    duplicate_ids = materialize(find_duplicate_bookings(df).select("shipment_id"))
    return df.join(duplicate_ids, "shipment_id", "left_anti")


def status_date_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments whose status and dates contradict each other."""
    return find_status_date_conflicts(read_table(spark, source, "shipments"))


def double_booked_shipments(spark: SparkSession, source: str) -> DataFrame:
    """Find bookings that were entered and charged under more than one shipment id."""
    return find_duplicate_bookings(read_table(spark, source, "shipments"))


def label_spelling_audit(spark: SparkSession, source: str) -> DataFrame:
    """List status and region spellings, each with the canonical spelling to map it to."""
    return find_spelling_variants(read_table(spark, source, "shipments"))


def repaired_performance_mart(spark: SparkSession, source: str) -> DataFrame:
    """Build the performance mart after standardizing labels and deduplicating bookings."""
    repaired = repair_shipments(read_table(spark, source, "shipments"))
    return performance_mart(repaired.withColumns(performance.model_flags()))
