"""Incrementally maintain the regional performance mart from the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.functions import performance
from waybill.functions.changes import is_delete
from waybill.functions.conditions import is_false_or_null
from waybill.operators.checks import union_by_name
from waybill.operators.joins import sift
from waybill.sources.buckets import get_or_create_bucketed_copy
from waybill.sources.tables import read_table
from waybill.sources.versions import VersionedTable
from waybill.streaming.keyed_table import KeyedTable
from waybill.streaming.replay import replay_changes
from waybill.streaming.runtime import start_foreach_batch
from waybill.workspace import resolve_output_folder

_SHIPMENT_KEY = "shipment_id"

# The only shipment attributes that the mart depends on.
_FACT_COLUMN_TYPES = {
    "destination_region": "string",
    "status": "string",
    "expected_delivery_date": "date",
    "actual_delivery_date": "date",
    "shipping_cost": "decimal(12,2)",
}
_FACTS_STRUCT_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _FACT_COLUMN_TYPES.items())}>"


def _aggregates_table(spark: SparkSession, target: str) -> VersionedTable:
    """Return the aggregates table. Version 0 is the initial load; batch n writes version n + 1."""
    column_types = dict.fromkeys(performance.TALLIES, "bigint") | {
        "total_shipping_cost": "decimal(22,2)"
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return VersionedTable(
        spark, join_path(target, "live_mart"), f"destination_region string, {schema}"
    )


def _applied_changes_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of each shipment's latest change, with its new and ``replaced`` facts."""
    schema = f"shipment_id string, change_id bigint, facts {_FACTS_STRUCT_TYPE}, replaced {_FACTS_STRUCT_TYPE}"
    return KeyedTable(
        spark, join_path(target, "live_mart_changes"), schema, _SHIPMENT_KEY
    )


def _get_changes_to_apply(
    changes: DataFrame, stored: DataFrame, applied_df: DataFrame
) -> DataFrame:
    """Return the batch's latest change per shipment, with the facts it replaces.

    Changes that are not newer than the last applied change are dropped.
    """
    facts = F.struct(*_FACT_COLUMN_TYPES)
    version = F.struct("change_id", "facts")
    # Only the ids are shuffled, to match the bucketed table. The buckets are sorted, so filtering
    # on the id range skips row groups.
    min_id, max_id = changes.agg(F.min(_SHIPMENT_KEY), F.max(_SHIPMENT_KEY)).first()
    changed_ids_df = changes.select(_SHIPMENT_KEY).distinct().hint("shuffle_hash")
    affected_df = stored.filter(F.col(_SHIPMENT_KEY).between(min_id, max_id)).join(
        changed_ids_df, _SHIPMENT_KEY, "left_semi"
    )
    # A stored row has a null change id, so it sorts before every change.
    baseline_df = affected_df.select(
        _SHIPMENT_KEY, F.lit(None).alias("change_id"), facts.alias("facts")
    )
    old_df = baseline_df.unionByName(applied_df.drop("replaced"))
    new_df = changes.withColumn("facts", F.when(~is_delete(), facts))
    is_newer = F.col("new").isNotNull() & is_false_or_null(
        F.col("old.change_id") >= F.col("new.change_id")
    )
    return (
        new_df.select(_SHIPMENT_KEY, version.alias("new"))
        .unionByName(
            old_df.select(_SHIPMENT_KEY, version.alias("old")), allowMissingColumns=True
        )
        .groupBy(_SHIPMENT_KEY)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(is_newer)
        .select(_SHIPMENT_KEY, "new.*", F.col("old.facts").alias("replaced"))
    )


def _tally(shipments: DataFrame, multiplier: Column | None = None) -> DataFrame:
    flagged_df = shipments.withColumns(performance.model_flags())
    return flagged_df.groupBy("destination_region").agg(
        *performance.tallies(multiplier)
    )


def _compute_aggregate_deltas(accepted_df: DataFrame) -> DataFrame:
    """Return aggregate deltas that retract the replaced facts and add the new ones."""
    exploded_df = accepted_df.select(
        F.posexplode(F.array("replaced", "facts")).alias("is_new", "row")
    )
    facts_df = exploded_df.filter(F.col("row").isNotNull()).select("is_new", "row.*")
    return _tally(facts_df, 2 * F.col("is_new") - 1)


def start_live_mart(
    changes: DataFrame, stored: DataFrame, target: str, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the mart of the ``stored`` shipments as ``changes`` arrive.

    The shipments are aggregated once, and the six required columns are copied to a table bucketed
    by id. Each batch then only applies deltas, retracting the previous contribution of any updated
    or deleted shipment. Only the stored rows affected by the batch are shuffled.
    """
    spark = changes.sparkSession
    aggregates_table = _aggregates_table(spark, target)
    applied_table = _applied_changes_table(spark, target)
    facts_df = get_or_create_bucketed_copy(
        stored.select(_SHIPMENT_KEY, *_FACT_COLUMN_TYPES),
        _SHIPMENT_KEY,
        join_path(target, "live_mart_shipments"),
    )

    def write_merged_aggregates(version: int, *partial_aggregates: DataFrame) -> None:
        merged_df = (
            union_by_name(partial_aggregates)
            .groupBy("destination_region")
            .agg(*performance.merged_tallies())
        )
        aggregates_table.write(merged_df.filter(F.col("total_shipments") > 0), version)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        applied_df = applied_table.read(
            batch_id, partial(sift, wanted=batch_df, key=_SHIPMENT_KEY)
        )
        accepted_df = applied_table.upsert(
            _get_changes_to_apply(batch_df, facts_df, applied_df), batch_id
        )
        write_merged_aggregates(
            batch_id + 1,
            aggregates_table.read([batch_id]),
            _compute_aggregate_deltas(accepted_df),
        )

    if not aggregates_table.has(0):
        write_merged_aggregates(0, _tally(facts_df))
    return start_foreach_batch(changes, write_batch, target, "live_mart", every)


def read_live_mart(spark: SparkSession, target: str) -> DataFrame:
    """Return the mart as of the last completed batch of :func:`start_live_mart`."""
    latest_df = _aggregates_table(spark, target).read_last()
    return latest_df.select("destination_region", *performance.mart_measures())


def stream_performance_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the stored change feed into the live performance mart and return the mart."""
    target = resolve_output_folder(spark, target, "live-mart")
    job = partial(
        start_live_mart, stored=read_table(spark, source, "shipments"), target=target
    )
    replay_changes(spark, source, target, job, stateful=False)
    return read_live_mart(spark, target)
