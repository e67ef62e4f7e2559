"""Data quality checks on the shipment intake: profiling, cleaning impact and a pre-load diff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.files import join_path
from waybill.functions import clock, delivery
from waybill.functions.conditions import matching_labels, first_matching_label
from waybill.functions.numbers import null_to_zero
from waybill.operators.joins import sift
from waybill.operators.records import mark_superseded
from waybill.plans.cleaning import clean_shipments, current_versions, defects
from waybill.schemas import SHIPMENT_COLUMNS
from waybill.sources.datasets import overwrite_table
from waybill.sources.tables import read_table
from waybill.workspace import resolve_output_folder

DROPPED_SHIPMENTS = "dropped_shipments"


def find_dropped_rows(intake: DataFrame) -> DataFrame:
    """Return the distinct intake rows that cleaning drops, adding ``reason`` and ``dropped_rows``.

    The dropped and clean row counts sum to the intake row count. For an otherwise valid row with
    exact duplicates, all copies but one count as dropped.
    """
    defect_conditions = defects()
    reason = first_matching_label(
        {
            "null_shipment_id": defect_conditions.pop("null_shipment_id"),
            "superseded": F.col("superseded"),
            **defect_conditions,
            "repeated": F.col("copies") > 1,
        }
    )
    labeled = mark_superseded(intake, "shipment_id", by="intake_id").withColumn(
        "reason", reason
    )
    dropped_count = F.col("copies") - delivery.to_flag(F.col("reason") == "repeated")
    return labeled.filter(F.col("reason").isNotNull()).select(
        *intake.columns, "reason", dropped_count.alias("dropped_rows")
    )


def compare_branches(intake: DataFrame) -> DataFrame:
    """Compare rows, cost and late arrivals per region for raw (model) and cleaned (ETL) data."""
    metrics = {
        "rows": F.count("*"),
        "cost": F.sum("shipping_cost"),
        "late": F.count_if(delivery.is_late()),
    }

    def aggregate_by_region(df: DataFrame, prefix: str) -> DataFrame:
        grouped = df.groupBy(F.col("destination_region").alias(f"{prefix}_region"))
        return grouped.agg(
            *(expr.alias(f"{prefix}_{name}") for name, expr in metrics.items())
        )

    same_region = F.col("model_region").eqNullSafe(F.col("etl_region"))
    joined = aggregate_by_region(intake, "model").join(
        aggregate_by_region(clean_shipments(intake), "etl"), same_region, "left"
    )
    columns = [f"{prefix}_{name}" for name in metrics for prefix in ("model", "etl")]
    comparison = joined.select(
        F.col("model_region").alias("destination_region"),
        *(null_to_zero(name).alias(name) for name in columns),
    )
    return comparison.withColumn(
        "agrees", F.struct(*columns[::2]) == F.struct(*columns[1::2])
    )


def profile_columns(intake: DataFrame) -> DataFrame:
    """Compute null count, distinct count and top value frequency per load month and column.

    All columns are profiled in one scan, and skewed values are pre-aggregated before the shuffle.
    """
    as_strings = intake.select(
        F.trunc(clock.date_of("loaded_at"), "month").alias("load_month"),
        *(F.col(name).cast("string") for name in SHIPMENT_COLUMNS),
    )
    unpivoted = as_strings.unpivot("load_month", None, "column_name", "value")
    count = F.col("count")
    is_null = F.col("value").isNull()
    return (
        unpivoted.groupBy("load_month", "column_name", "value")
        .count()
        .groupBy("load_month", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            null_to_zero(F.sum(F.when(is_null, count))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            null_to_zero(F.max(F.when(~is_null, count))).alias("top_value_rows"),
        )
    )


def diff_against_stored(intake: DataFrame, stored: DataFrame) -> DataFrame:
    """Label incoming shipments ``new``, ``unchanged`` or ``changed``, and list changed columns."""
    value_columns = [name for name in SHIPMENT_COLUMNS if name != "shipment_id"]
    matched = sift(stored, intake, "shipment_id")
    old_values = matched.select("shipment_id", F.struct(*value_columns).alias("old"))
    changed_names = matching_labels(
        {c: ~F.col(c).eqNullSafe(F.col("old")[c]) for c in value_columns}
    )
    changed_columns = F.when(
        F.col("old").isNotNull(), F.nullif(F.concat_ws(",", changed_names), F.lit(""))
    )
    outcome = first_matching_label(
        {"new": F.col("old").isNull(), "changed": F.col("changed_columns").isNotNull()}
    ).otherwise("unchanged")
    return (
        current_versions(intake)
        .join(old_values, "shipment_id", "left")
        .withColumn("changed_columns", changed_columns)
        .select("shipment_id", "intake_id", outcome.alias("outcome"), "changed_columns")
    )


def cleaning_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the intake rows that cleaning drops, and list them with their reasons."""
    dropped = find_dropped_rows(read_table(spark, source, "shipment_intake"))
    quarantined = overwrite_table(
        dropped,
        join_path(
            resolve_output_folder(spark, target, "quarantine"), DROPPED_SHIPMENTS
        ),
    )
    return quarantined.select("intake_id", "shipment_id", "reason", "dropped_rows")


def branch_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the raw and cleaned intake metrics for each region."""
    return compare_branches(read_table(spark, source, "shipment_intake"))


def intake_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the intake columns by load month to detect rising null rates or constant values."""
    return profile_columns(read_table(spark, source, "shipment_intake"))


def intake_source_diff(spark: SparkSession, source: str) -> DataFrame:
    """Compare incoming shipments with the stored ones before loading them."""
    intake = read_table(spark, source, "shipment_intake")
    return diff_against_stored(intake, read_table(spark, source, "shipments"))
