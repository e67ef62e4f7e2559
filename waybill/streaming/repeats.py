"""Deduplicate a stream, regardless of how many duplicates there are or how late they arrive.

Streaming ``dropDuplicates`` would shuffle every copy of a record to the same task. Counting the
copies instead allows partial aggregation before the shuffle. The query state is the cumulative
count per id, and a record is new if its count in the current batch equals that cumulative count.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.files import join_path
from waybill.sources.versions import VersionedTable
from waybill.streaming.runtime import BatchWriter, start_foreach_batch

_BEHIND_WATERMARK_TABLE = "behind_watermark"


class WatermarkSpec(NamedTuple):
    """A watermark that assumes records first arrive in ``column`` order, to within ``slack``.

    Older ids are evicted, which bounds the state. A duplicate has the same timestamp as its
    original, so it is either still in state or behind the watermark, and is never treated as new.
    Behind the watermark, a new record that violates the assumption is indistinguishable from a
    duplicate. All such records are therefore written to a side table, which
    :func:`read_behind_watermark` reads.
    """

    column: str
    slack: str


def _count_cumulative_occurrences(
    stream: DataFrame, key: str, ordering: WatermarkSpec | None
) -> DataFrame:
    if ordering is None:
        return stream.groupBy(key).count()
    # The watermark starts at the epoch, so clamp earlier timestamps or they would count as late.
    event_time = F.greatest(
        F.col(ordering.column).cast("timestamp"), F.timestamp_seconds(F.lit(1))
    )
    watermarked_df = stream.select(key, event_time.alias("_time")).withWatermark(
        "_time", ordering.slack
    )
    return watermarked_df.groupBy(key, "_time").count().drop("_time")


def start_deduplicated_batches(
    stream: DataFrame,
    key: str,
    batch_writer: BatchWriter,
    target: str,
    query_name: str,
    every: str | None,
    ordering: WatermarkSpec | None = None,
) -> list[StreamingQuery]:
    """Start a query that passes each micro-batch, deduplicated by ``key``, to ``batch_writer``.

    Adds the columns ``copies`` (occurrences in this batch) and ``is_new`` (first seen in this
    batch). Records with the same ``key`` must be equal in all columns.
    """
    value_columns = [column for column in stream.columns if column != key]
    records_df = stream.select(key, F.struct(*value_columns).alias("_record"))
    combined_df = records_df.unionByName(
        _count_cumulative_occurrences(stream, key, ordering), allowMissingColumns=True
    )

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        counted_df = batch_df.groupBy(key).agg(
            F.any_value("_record", True).alias("_record"),
            F.count("_record").alias("copies"),
            F.count("_record").eqNullSafe(F.max("count")).alias("is_new"),
            F.isnull(F.max("count")).alias("_behind"),
        )
        return counted_df.select(key, "_record.*", "copies", "is_new", "_behind")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ordering is not None:
            late_records_table = VersionedTable(
                stream.sparkSession,
                join_path(target, _BEHIND_WATERMARK_TABLE, query_name),
                stream.schema,
            )
            late_records_table.write(batch_df.filter("_behind"), batch_id)
        batch_writer(batch_df.drop("_behind"), batch_id)

    return start_foreach_batch(
        combined_df, write_batch, target, query_name, every, prepare=deduplicate_batch
    )


def read_behind_watermark(
    spark: SparkSession, target: str, query_name: str
) -> DataFrame:
    """Return the records that arrived too late for the query to classify as new or duplicate."""
    late_records_table = VersionedTable(
        spark, join_path(target, _BEHIND_WATERMARK_TABLE, query_name), schema=""
    )
    return spark.read.parquet(
        *map(late_records_table.location, late_records_table.numbers())
    )
