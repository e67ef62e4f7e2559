"""Streaming counters for hourly carrier activity and daily intake data quality."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.functions import clock
from waybill.functions.changes import is_delete, is_insert, is_late_arriving
from waybill.functions.conditions import is_false_or_null
from waybill.functions.numbers import COST_TOTAL_TYPE, null_to_zero
from waybill.plans.cleaning import is_clean
from waybill.plans.rules import is_unmatched, read_parent_tables, join_parent_keys
from waybill.schemas import CONSTRAINTS, SCHEMAS
from waybill.sources.versions import VersionedTable
from waybill.streaming.repeats import WatermarkSpec, start_deduplicated_batches
from waybill.streaming.replay import replay_tables, replay_changes
from waybill.workspace import run_concurrently, resolve_output_folder

_ACTIVITY_COUNT_COLUMNS = ("change_count", "bookings", "deletions")
_MISSING_FOREIGN_KEY_COUNTERS = {
    f"missing_{name}": key
    for key, name in CONSTRAINTS["shipments"].foreign_keys.items()
}
_QUALITY_COUNT_COLUMNS = (
    "received_rows",
    "repeated_rows",
    "invalid_rows",
    *_MISSING_FOREIGN_KEY_COUNTERS,
)


def _counts_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)


def late_changes_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the late-changes table of :func:`start_hourly_activity`. Read it with ``read_all``."""
    return VersionedTable(
        spark, join_path(target, "late_changes"), SCHEMAS["shipment_changes"]
    )


def _hourly_activity_table(spark: SparkSession, target: str) -> VersionedTable:
    measures_ddl = (
        f"{_counts_schema(_ACTIVITY_COUNT_COLUMNS)}, booked_cost {COST_TOTAL_TYPE}"
    )
    schema = f"hour_start timestamp_ntz, carrier_id bigint, {measures_ddl}"
    return VersionedTable(spark, join_path(target, "hourly_activity"), schema)


def start_hourly_activity(
    changes: DataFrame,
    target: str,
    every: str | None = None,
    ordering: WatermarkSpec | None = None,
) -> list[StreamingQuery]:
    """Count deduplicated changes by carrier and hour, routing late arrivals to a separate table.

    Lateness is derived from each change's own two timestamps, so it is independent of batching.
    """
    spark = changes.sparkSession
    is_late = is_late_arriving()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter("is_new")
        counts_df = (
            new_df.filter(~is_late)
            .groupBy(
                clock.truncate_to_hour("changed_at").alias("hour_start"), "carrier_id"
            )
            .agg(
                F.count("*").alias("change_count"),
                F.count_if(is_insert()).alias("bookings"),
                F.count_if(is_delete()).alias("deletions"),
                null_to_zero(F.sum(F.when(is_insert(), F.col("shipping_cost")))).alias(
                    "booked_cost"
                ),
            )
        )
        run_concurrently(
            spark,
            lambda: _hourly_activity_table(spark, target).write(counts_df, batch_id),
            lambda: late_changes_table(spark, target).write(
                new_df.filter(is_late), batch_id
            ),
        )

    return start_deduplicated_batches(
        changes, "change_id", write_batch, target, "activity", every, ordering
    )


def read_hourly_activity(spark: SparkSession, target: str) -> DataFrame:
    """Return the counts from :func:`start_hourly_activity`, including hours that are still open."""
    return (
        _hourly_activity_table(spark, target)
        .read_all()
        .groupBy("hour_start", "carrier_id")
        .agg(
            *(F.sum(name).alias(name) for name in _ACTIVITY_COUNT_COLUMNS),
            F.sum("booked_cost").cast(COST_TOTAL_TYPE).alias("booked_cost"),
        )
    )


def quality_counters_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the output table of :func:`start_quality_counters`. Read it with ``read_last``."""
    schema = f"load_date date, {_counts_schema(_QUALITY_COUNT_COLUMNS)}"
    return VersionedTable(spark, join_path(target, "quality_counters"), schema)


def start_quality_counters(
    intake: DataFrame,
    parents: Mapping[str, DataFrame],
    target: str,
    every: str | None = None,
    ordering: WatermarkSpec | None = None,
) -> list[StreamingQuery]:
    """Count quality gate failures per load date: duplicates, invalid rows and unknown foreign keys.

    ``parents`` maps each foreign key to its dimension table. Late rows are never dropped.
    """
    counters_table = quality_counters_table(intake.sparkSession, target)
    flagged_df = intake.select(
        clock.date_of("loaded_at").alias("load_date"),
        is_false_or_null(is_clean()).alias("invalid"),
        "intake_id",
        "loaded_at",
        *parents,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.col("is_new")
        is_invalid = F.col("invalid")
        missing_key_conditions = {
            name: is_new & ~is_invalid & is_unmatched(key)
            for name, key in _MISSING_FOREIGN_KEY_COUNTERS.items()
        }
        batch_counts_df = (
            join_parent_keys(batch_df, parents, spread_by="intake_id", like=batch_df)
            .groupBy("load_date")
            .agg(
                F.sum("copies").alias("received_rows"),
                (F.sum("copies") - F.count_if(is_new)).alias("repeated_rows"),
                F.count_if(is_new & is_invalid).alias("invalid_rows"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in missing_key_conditions.items()
                ),
            )
        )
        grouped_counts = batch_counts_df.unionByName(
            counters_table.read_last(below=batch_id)
        ).groupBy("load_date")
        counters_table.write(
            grouped_counts.agg(
                *(F.sum(name).alias(name) for name in _QUALITY_COUNT_COLUMNS)
            ),
            batch_id,
        )

    return start_deduplicated_batches(
        flagged_df, "intake_id", write_batch, target, "quality", every, ordering
    )


def stream_hourly_carrier_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    slack: str | None = "1 day",
) -> DataFrame:
    """Replay the stored change feed and return the change counts per carrier and hour.

    The feed is replayed in ``received_at`` order, so deduplication state can be evicted safely
    with any watermark delay (``slack``).
    """
    target = resolve_output_folder(spark, target, "activity")
    watermark = WatermarkSpec("received_at", slack) if slack else None
    job = partial(start_hourly_activity, target=target, ordering=watermark)
    replay_changes(spark, source, target, job)
    return read_hourly_activity(spark, target)


def stream_quality_counters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored shipment intake and return its quality counters per load date."""
    target = resolve_output_folder(spark, target, "quality")
    job = partial(
        start_quality_counters, parents=read_parent_tables(spark, source), target=target
    )
    replay_tables(spark, source, {"shipment_intake": F.col("loaded_at")}, target, job)
    return quality_counters_table(spark, target).read_last()
