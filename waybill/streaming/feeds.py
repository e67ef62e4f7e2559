"""Start streaming jobs by name, wiring each to a landing folder and the tables it depends on."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.plans.rules import read_parent_tables
from waybill.sources.tables import read_star, read_table
from waybill.streaming.change_log import start_enrichment
from waybill.streaming.counters import start_hourly_activity, start_quality_counters
from waybill.streaming.holding import start_holding
from waybill.streaming.ingest import read_text_landing, start_ingest
from waybill.streaming.mart import start_live_mart
from waybill.streaming.repeats import WatermarkSpec
from waybill.streaming.runtime import read_parquet_landing
from waybill.streaming.tracking import (
    start_delivery_pairing,
    start_overdue_alerts,
    start_tracker,
)

_CHANGE_STREAMS = ("change-log", "tracker", "activity", "mart", "deliveries", "alerts")
STREAMS = ("ingest", "quality", "holding", *_CHANGE_STREAMS)


def start_stream(
    spark: SparkSession,
    name: str,
    landing_folder: str,
    source: str,
    target: str,
    every: str | None = None,
    slack: str | None = None,
) -> list[StreamingQuery]:
    """Start the stream ``name`` on the files that arrive in ``landing_folder``.

    The input is CSV extracts for ``ingest``, Parquet intake for ``quality``, both intakes in
    subfolders named after their tables for ``holding``, and Parquet changes for all other streams.
    If files land in order of receipt to within the watermark delay ``slack``, single-feed streams
    that keep ids only for deduplication can evict that state (see :class:`WatermarkSpec`).
    """
    if name == "ingest":
        carriers = read_table(spark, source, "carriers")
        return start_ingest(
            read_text_landing(spark, landing_folder), carriers, target, every
        )
    if name == "quality":
        intake = read_parquet_landing(spark, landing_folder, "shipment_intake")
        watermark = WatermarkSpec("loaded_at", slack) if slack else None
        return start_quality_counters(
            intake, read_parent_tables(spark, source), target, every, watermark
        )
    if name == "holding":
        tables = ("shipment_intake", "customer_intake")
        intakes = (
            read_parquet_landing(spark, join_path(landing_folder, table), table)
            for table in tables
        )
        return start_holding(*intakes, target, every)

    changes = read_parquet_landing(spark, landing_folder, "shipment_changes")
    watermark = WatermarkSpec("received_at", slack) if slack else None
    match name:
        case "change-log":
            return start_enrichment(
                changes, read_star(spark, source), target, every, watermark
            )
        case "tracker":
            return start_tracker(changes, target, every, watermark)
        case "activity":
            return start_hourly_activity(changes, target, every, watermark)
        case "mart":
            return start_live_mart(
                changes, read_table(spark, source, "shipments"), target, every
            )
        case "deliveries":
            return start_delivery_pairing(changes, target, every)
        case "alerts":
            return start_overdue_alerts(changes, target, every)
    raise ValueError(f"no such stream: {name}")
