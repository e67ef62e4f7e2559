"""Helpers for starting streaming queries and awaiting their termination.

Every job keeps its checkpoint and tables under one ``target``. A batch writes only under its own
batch id (see :mod:`waybill.sources.versions`), so rerunning a batch after a restart is idempotent:
no data is lost or duplicated.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill import files
from waybill.schemas import SCHEMAS

BatchWriter = Callable[[DataFrame, int], object]

MAX_BATCH_BYTES = 32 * 1024**3

# Applied unless the session overrides them. State grows with the feed, so keep it on disk with
# RocksDB, and use changelog checkpointing to upload only what each batch changed.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_QUERY_START_LOCK = threading.RLock()


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Queries started in the block retain them."""
    with _QUERY_START_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    query_name: str,
    every: str | None,
) -> StreamingQuery:
    """Start the query, or resume it from its checkpoint.

    With a trigger interval ``every``, such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", files.join_path(target, "_checkpoints", query_name)
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STREAM_DEFAULTS.items()
    }
    with starting_with(spark, settings):
        return writer.trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    batch_writer: BatchWriter,
    target: str,
    query_name: str,
    every: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> list[StreamingQuery]:
    """Start an update-mode query that passes each batch through ``prepare`` to ``batch_writer``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot cache the sorted output of an aggregation unless a column is added.
        cached_df = prepare(batch_df).withColumn("_cached", F.lit(True)).persist()
        try:
            # Fully materialize the batch exactly once: the query state must advance even if a
            # retry has nothing left to write, and must not be reloaded for each later action.
            cached_df.select("_cached").write.format("noop").mode("append").save()
            batch_writer(cached_df.drop("_cached"), batch_id)
        finally:
            cached_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return [_start_query(stream.sparkSession, writer, target, query_name, every)]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def read_parquet_landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that land anywhere in ``folder``, with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(folder, recursiveFileLookup=True)
