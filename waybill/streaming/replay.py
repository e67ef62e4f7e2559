"""Replay stored feeds through a streaming job to rebuild its tables from scratch."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill import files
from waybill.errors import DataCheckError
from waybill.operators.search import count_at_most
from waybill.operators.sizes import estimate_size_bytes
from waybill.session import get_shuffle_partitions
from waybill.sources.releases import replacing
from waybill.sources.tables import read_table
from waybill.streaming.runtime import MAX_BATCH_BYTES, starting_with

# Takes one stream per feed, and the trigger interval as ``every``.
StreamingJob = Callable[..., Sequence[StreamingQuery]]

MIN_BATCHES = 3
_BYTES_PER_STATE_STORE = 32 * 1024**2


@dataclass(frozen=True)
class _ReplayFeed:
    """Stored ``rows``, staged as batches in ``folder`` until they move to its landing folder."""

    rows: DataFrame
    arrival: Column
    folder: str

    def _place(self, *path_parts: str) -> str:
        return files.join_path(self.folder, *path_parts)

    def prepare(self) -> None:
        """Split the rows into batches by ``arrival``, unless the same rows were already split."""
        spark = self.rows.sparkSession
        manifest_path = self._place("cut.json")
        num_batches = max(
            MIN_BATCHES, math.ceil(estimate_size_bytes(self.rows) / MAX_BATCH_BYTES)
        )
        quantiles = F.percentile_approx(
            self.arrival, [i / num_batches for i in range(1, num_batches)]
        )
        checksum = F.sum(F.xxhash64(*self.rows.columns).cast("decimal(38,0)"))
        fingerprint = F.concat_ws(" rows with the checksum ", F.count("*"), checksum)
        summary_df = self.rows.agg(
            fingerprint.alias("content"), quantiles.alias("starts")
        )
        fingerprint, quantiles = summary_df.select(
            "content", F.to_json("starts")
        ).first()
        if files.exists(spark, manifest_path):
            if files.read_json_record(spark, manifest_path)["content"] != fingerprint:
                raise DataCheckError(
                    f"the feed has changed since it was replayed in {self.folder}"
                )
            return
        boundaries = F.from_json(
            F.lit(quantiles or "[]"), summary_df.schema["starts"].dataType
        )
        batched_df = self.rows.withColumn(
            "batch", count_at_most(boundaries, self.arrival, num_batches - 1)
        )
        with replacing(spark, self._place("waiting")) as staging_path:
            batched_df.write.partitionBy("batch").parquet(staging_path)
        files.make_folder(spark, self._place("landing"))
        files.write_json_record(spark, manifest_path, {"content": fingerprint})

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.parquet(self._place("landing"), recursiveFileLookup=True)

    def waiting(self) -> list[tuple[int, str, str]]:
        """Return the batch number, current path and landing path of each pending batch."""
        names = files.list_folder(self.rows.sparkSession, self._place("waiting"))
        return [
            (
                int(name.split("=")[1]),
                self._place("waiting", name),
                self._place("landing", name),
            )
            for name in names
            if name.startswith("batch=")
        ]


def _estimate_state_partitions(
    spark: SparkSession, feeds: Sequence[_ReplayFeed]
) -> int:
    """Return a shuffle partition count sized to the feeds, capped at the session's setting.

    Each partition is a state store that commits in every batch, and adaptive execution cannot
    coalesce them, so a partition count tuned for the shipments table may be far too high.
    """
    total_bytes = sum(estimate_size_bytes(feed.rows) for feed in feeds)
    desired_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_STATE_STORE
    )
    return min(desired_partitions, get_shuffle_partitions(spark))


def replay_tables(
    spark: SparkSession,
    source: str,
    arrival_columns: Mapping[str, Column],
    target: str,
    job: StreamingJob,
    stateful: bool = True,
) -> None:
    """Replay stored tables through a streaming job, each as several batches in arrival order.

    An interrupted replay resumes where it stopped. If a table has changed in the meantime, this
    raises an error rather than silently omitting the new rows: a changed feed needs a new target.
    The shuffle partition count is sized to the feeds only for a ``stateful`` job.
    """
    feeds = [
        _ReplayFeed(
            read_table(spark, source, table),
            arrival,
            files.join_path(target, "_replay", table),
        )
        for table, arrival in arrival_columns.items()
    ]
    for feed in feeds:
        feed.prepare()
    num_partitions = (
        _estimate_state_partitions(spark, feeds)
        if stateful
        else get_shuffle_partitions(spark)
    )
    with starting_with(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        queries = job(*(feed.stream() for feed in feeds), every="0 seconds")

    def process_all_available() -> None:
        for query in queries:
            query.processAllAvailable()

    try:
        process_all_available()
        for _, pending_path, landing_path in sorted(
            batch for feed in feeds for batch in feed.waiting()
        ):
            files.move(spark, pending_path, landing_path)
            # Wait twice: the first call may return based on a folder listing from before the move.
            process_all_available()
            process_all_available()
    finally:
        for query in queries:
            query.stop()


def replay_changes(
    spark: SparkSession,
    source: str,
    target: str,
    job: StreamingJob,
    stateful: bool = True,
) -> None:
    """Replay the stored changes through a job in ``received_at`` order."""
    replay_tables(
        spark, source, {"shipment_changes": F.col("received_at")}, target, job, stateful
    )
