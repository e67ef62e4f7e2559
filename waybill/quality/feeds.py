"""Monitor change feed latency and reconcile the CSV extract against stored shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import clock
from waybill.functions.changes import is_late_arriving, lag_seconds
from waybill.functions.numbers import COST_TOTAL_TYPE, null_to_zero, ratio
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join, sift
from waybill.operators.records import deduplicate_with_counts
from waybill.schemas import SHIPMENT_COLUMNS
from waybill.sources.csv_extract import OK, validate_lines
from waybill.sources.tables import read_table
from waybill.workspace import materialize


def compute_feed_metrics(changes_df: DataFrame) -> DataFrame:
    """Compute total, duplicate, late and out-of-order change counts and lag per received date.

    A change is out of order (``overtaken_changes``) if a newer change to the same shipment was
    received first. These metrics show how long a consumer must wait before finalizing a day.
    """
    distinct_df = deduplicate_with_counts(
        changes_df.select("shipment_id", "change_id", "changed_at", "received_at")
    )
    partitioner = BlockPartitioner.plan(
        changes_df, ["shipment_id"], ["received_at", "change_id"]
    )
    seconds_per_hour = F.lit(clock.SECONDS_PER_HOUR)
    return (
        ordered.scan(
            distinct_df, partitioner, newest_so_far=ordered.preceding_max("change_id")
        )
        .groupBy(clock.date_of("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("change_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if(is_late_arriving()).alias("late_changes"),
            F.count_if(F.col("newest_so_far") > F.col("change_id")).alias(
                "overtaken_changes"
            ),
            ratio(F.sum(lag_seconds()), F.count("*") * seconds_per_hour).alias(
                "avg_lag_hours"
            ),
            ratio(F.max(lag_seconds()), seconds_per_hour).alias("max_lag_hours"),
        )
    )


def reconcile_extract(
    lines_df: DataFrame, carriers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Reconcile each extract file's valid lines against the stored shipments by shipment id.

    A line matches if all its values match. ``cost_difference`` is the extract cost minus the
    stored cost, and ``unknown_cost`` is the total cost of lines with no stored shipment.
    """
    record = F.struct(*(name for name in SHIPMENT_COLUMNS if name != "shipment_id"))
    valid_df = validate_lines(lines_df, carriers).filter(F.col("outcome") == OK)
    extract_df = materialize(
        valid_df.select("file_name", "line_no", "shipment_id", record.alias("sent"))
    )
    stored_df = sift(shipments, extract_df, "shipment_id").select(
        "shipment_id", record.alias("stored")
    )
    is_unmatched = F.col("stored").isNull()
    extract_cost = F.col("sent.shipping_cost")
    cost_metrics = {
        "cost_difference": extract_cost - F.col("stored.shipping_cost"),
        "unknown_cost": F.when(is_unmatched, extract_cost),
    }
    return (
        skew_safe_join(extract_df, stored_df, "shipment_id", spread_by="line_no")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("usable_lines"),
            F.count_if(F.col("sent") == F.col("stored")).alias("matching_lines"),
            F.count_if(F.col("sent") != F.col("stored")).alias("differing_lines"),
            F.count_if(is_unmatched).alias("unknown_lines"),
            *(
                null_to_zero(F.sum(cost)).cast(COST_TOTAL_TYPE).alias(name)
                for name, cost in cost_metrics.items()
            ),
        )
    )


def change_feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Report daily metrics on late, duplicate and out-of-order records in the change feed."""
    return compute_feed_metrics(read_table(spark, source, "shipment_changes"))


def extract_source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each CSV extract file against the stored shipments, by line and by total cost."""
    table_names = ("shipment_extract", "carriers", "shipments")
    return reconcile_extract(*(read_table(spark, source, name) for name in table_names))
