"""Streaming jobs that track each shipment's state, delivery, and deadline from the change feed.

These jobs derive shipment state from min/max aggregates over ``change_id``, so the result does not
depend on arrival order. They set no watermark, so corrections apply however late they arrive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill import files
from waybill.functions import clock, delivery
from waybill.functions.changes import is_delete, is_insert, is_update
from waybill.functions.conditions import is_false_or_null
from waybill.operators.records import upsert
from waybill.sources.versions import VersionedTable
from waybill.streaming.keyed_table import KeyedTable
from waybill.streaming.repeats import WatermarkSpec, start_deduplicated_batches
from waybill.streaming.replay import replay_changes
from waybill.streaming.runtime import start_foreach_batch
from waybill.workspace import run_concurrently, resolve_output_folder

MAX_HOURS_TO_REPORT = 14 * 24
_DELIVERY_DATE_COLUMNS = ("expected_delivery_date", "actual_delivery_date")


def _merge_tracking_states(states: DataFrame) -> DataFrame:
    """Keep the latest tracking row for each shipment and sum the change counts."""
    state = F.struct(*states.drop("shipment_id", "change_count").columns)
    merged = states.groupBy("shipment_id").agg(
        F.max_by(state, "last_change_id").alias("state"),
        F.sum("change_count").alias("change_count"),
    )
    return merged.select("shipment_id", "state.*", "change_count")


def tracking_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of latest shipment states maintained by :func:`start_tracker`."""
    schema = (
        "shipment_id string, last_change_id bigint, changed_at timestamp_ntz, carrier_id bigint, "
        "status string, expected_delivery_date date, actual_delivery_date date, "
        "is_deleted boolean, change_count bigint"
    )
    folder = files.join_path(target, "tracking")
    return KeyedTable(
        spark, folder, schema, "shipment_id", merge=_merge_tracking_states
    )


def deliveries_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of booking/delivery pairs maintained by :func:`start_delivery_pairing`."""
    schema = (
        "shipment_id string, carrier_id bigint, booked_at timestamp_ntz, "
        "reported_at timestamp_ntz, original_delay_days int, final_delay_days int"
    )
    return KeyedTable(
        spark, files.join_path(target, "deliveries"), schema, "shipment_id"
    )


def alerts_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of active alerts maintained by :func:`start_overdue_alerts`."""
    schema = "shipment_id string, customer_id string, carrier_id bigint, deadline timestamp_ntz"
    return KeyedTable(spark, files.join_path(target, "alerts"), schema, "shipment_id")


def _first_matching_change(condition: Column, *columns: str) -> Column:
    """Aggregate to the ``columns`` of the change with the lowest ID that matches ``condition``."""
    return F.min(F.when(condition, F.struct("change_id", "changed_at", *columns)))


def start_tracker(
    changes: DataFrame,
    target: str,
    every: str | None = None,
    ordering: WatermarkSpec | None = None,
) -> list[StreamingQuery]:
    """Upsert each shipment's latest change and its number of distinct changes.

    Deleted shipments are kept as tombstones so that an older change cannot restore them.
    """
    table = tracking_table(changes.sparkSession, target)
    tracked_columns = ("changed_at", "carrier_id", "status", *_DELIVERY_DATE_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = batch_df.filter("is_new").select(
            "shipment_id",
            F.col("change_id").alias("last_change_id"),
            *tracked_columns,
            is_delete().alias("is_deleted"),
            F.lit(1).alias("change_count"),
        )
        table.upsert(states, batch_id)

    projected = changes.select(
        "change_id", "op", "received_at", "shipment_id", *tracked_columns
    )
    return start_deduplicated_batches(
        projected, "change_id", write_batch, target, "tracking", every, ordering
    )


def start_delivery_pairing(
    changes: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert each shipment's first booking with its first delivery report, once both have arrived.

    The report must follow the booking within two weeks. An earlier booking or report that arrives
    late updates or deletes the pair.
    """
    booking = F.col("booking")
    report = F.col("report")
    delivery_date = report["actual_delivery_date"]
    pairs = (
        changes.filter(is_insert() | (is_update() & delivery.has_arrived()))
        .groupBy("shipment_id")
        .agg(
            _first_matching_change(is_insert(), "expected_delivery_date").alias(
                "booking"
            ),
            _first_matching_change(
                is_update(), "carrier_id", *_DELIVERY_DATE_COLUMNS
            ).alias("report"),
        )
        .filter(booking.isNotNull() & report.isNotNull())
        .select(
            "shipment_id",
            "report.carrier_id",
            booking["changed_at"].alias("booked_at"),
            report["changed_at"].alias("reported_at"),
            F.datediff(delivery_date, booking["expected_delivery_date"]).alias(
                "original_delay_days"
            ),
            F.datediff(delivery_date, report["expected_delivery_date"]).alias(
                "final_delay_days"
            ),
        )
    )
    table = deliveries_table(changes.sparkSession, target)
    seconds_to_report = clock.seconds_between("booked_at", "reported_at")
    is_within_window = seconds_to_report.between(
        0, MAX_HOURS_TO_REPORT * clock.SECONDS_PER_HOUR
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id, present=is_within_window)

    return start_foreach_batch(pairs, write_batch, target, "deliveries", every)


def _advance_high_watermark(batch_df: DataFrame, folder: str, batch_id: int) -> Column:
    """Return the maximum ``changed_at`` so far, saving it in ``folder`` for the next batch."""
    spark = batch_df.sparkSession

    def read_high_watermark(batch_number: int) -> Column:
        timestamp = (
            files.read_json_record(spark, get_path(batch_number))["now"]
            if batch_number >= 0
            else None
        )
        return F.lit(timestamp).cast("timestamp_ntz")

    def get_path(batch_number: int) -> str:
        return files.join_path(folder, f"{batch_number}.json")

    if not files.exists(spark, get_path(batch_id)):
        high_watermark = F.greatest(
            F.max("last_changed_at"), read_high_watermark(batch_id - 1)
        ).cast("string")
        files.write_json_record(
            spark, get_path(batch_id), {"now": batch_df.agg(high_watermark).first()[0]}
        )
    return read_high_watermark(batch_id)


def start_overdue_alerts(
    changes: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Raise an alert when a booking's original delivery date ends with no arrival or cancellation.

    Deadlines are checked against the event-time high watermark: the maximum ``changed_at`` so far.
    Open bookings stay in a separate table until it passes their deadline, so they alert even if
    they never change again. A closing change made before the deadline but received late retracts
    the alert. Spark's event-time timers would require a watermark, which drops such late changes.
    """
    is_closing_change = (
        delivery.has_arrived() | is_delete() | delivery.has_status(delivery.CANCELLED)
    )
    deadline = clock.start_of_day(F.date_add("booking.expected_delivery_date", 1))
    is_open = (F.col("booking.changed_at") < deadline) & is_false_or_null(
        F.col("closed_at") < deadline
    )
    booking = _first_matching_change(
        is_insert(), "customer_id", "carrier_id", "expected_delivery_date"
    )
    shipments = (
        changes.groupBy("shipment_id")
        .agg(
            booking.alias("booking"),
            F.min(F.when(is_closing_change, F.col("changed_at"))).alias("closed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
        .select(
            "shipment_id",
            "booking.customer_id",
            "booking.carrier_id",
            "last_changed_at",
            deadline.alias("deadline"),
            is_open.alias("is_open"),
        )
    )
    spark = changes.sparkSession
    alerts = alerts_table(spark, target)
    pending_table = VersionedTable(
        spark, files.join_path(alerts.folder, "waiting"), alerts.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        high_watermark = _advance_high_watermark(
            batch_df, files.join_path(alerts.folder, "clock"), batch_id
        )
        is_due = F.col("deadline") <= high_watermark
        is_still_open = F.col("is_open")
        previous_pending = pending_table.read_last(below=batch_id).withColumn(
            "is_open", F.lit(True)
        )
        updates = batch_df.drop("last_changed_at")
        alert_candidates = upsert(
            previous_pending.filter(is_due), updates, "shipment_id"
        )
        pending = upsert(previous_pending, updates, "shipment_id").filter(
            is_still_open & ~is_due
        )
        run_concurrently(
            spark,
            lambda: alerts.upsert(
                alert_candidates, batch_id, present=is_still_open & is_due
            ),
            lambda: pending_table.write(pending, batch_id),
        )

    return start_foreach_batch(shipments, write_batch, target, "alerts", every)


def stream_shipment_tracker(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored change feed into the tracking table and return its contents."""
    target = resolve_output_folder(spark, target, "tracking")
    replay_changes(spark, source, target, partial(start_tracker, target=target))
    return tracking_table(spark, target).read()


def stream_booking_to_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored change feed and return the bookings paired with their deliveries."""
    target = resolve_output_folder(spark, target, "deliveries")
    replay_changes(
        spark, source, target, partial(start_delivery_pairing, target=target)
    )
    return deliveries_table(spark, target).read()


def stream_overdue_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored change feed and return the active alerts for overdue shipments."""
    target = resolve_output_folder(spark, target, "alerts")
    replay_changes(spark, source, target, partial(start_overdue_alerts, target=target))
    return alerts_table(spark, target).read()
