"""Clean, enrich and compute measures for incoming changes, appending each to a log exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.functions import delivery
from waybill.functions.changes import is_delete
from waybill.plans.enrichment import NAME_COLUMNS, join_dimension_attributes
from waybill.sources.tables import Star, read_star
from waybill.sources.versions import VersionedTable
from waybill.streaming.repeats import WatermarkSpec, start_deduplicated_batches
from waybill.streaming.replay import replay_changes
from waybill.workspace import resolve_output_folder


def enriched_log_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the log table that :func:`start_enrichment` appends to. Read it with ``read_all``."""
    schema = (
        "change_id bigint, shipment_id string, changed_at timestamp_ntz, status string, "
        "customer_name string, warehouse_name string, carrier_name string, delivery_days int, "
        "delay_days int, on_time_flag int, shipping_cost_per_kg decimal(25,13)"
    )
    return VersionedTable(spark, join_path(target, "enriched_changes"), schema)


def start_enrichment(
    changes: DataFrame,
    dimensions: Star,
    target: str,
    every: str | None = None,
    ordering: WatermarkSpec | None = None,
) -> list[StreamingQuery]:
    """Log each valid non-delete change, enriched with dimension names and the ETL job's measures.

    Dimensions are joined per micro-batch, where a skewed customer key can be split if necessary.
    """
    log_table = enriched_log_table(changes.sparkSession, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_dimension_attributes(
            dimensions._replace(shipments=batch_df.filter("is_new")), NAME_COLUMNS
        )
        log_table.write(enriched_df.withColumns(delivery.shipment_measures()), batch_id)

    valid_df = changes.filter(~is_delete() & delivery.has_valid_amounts())
    projected_df = valid_df.drop("op", "destination_region")
    return start_deduplicated_batches(
        projected_df, "change_id", write_batch, target, "change_log", every, ordering
    )


def stream_enrich_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored change feed into the enriched log and return the log."""
    target = resolve_output_folder(spark, target, "change-log")
    star = read_star(spark, source, shipments="shipment_changes")
    replay_changes(
        spark, source, target, partial(start_enrichment, dimensions=star, target=target)
    )
    return enriched_log_table(spark, target).read_all()
