"""A merge-on-read table for streaming upserts, whose cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.files import join_path
from waybill.operators.records import get_latest_records
from waybill.sources.versions import VersionedTable


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``, stored as a snapshot plus the updates from later batches.

    The latest row for a key replaces older ones, unless ``merge`` is given to reduce them to one.
    Every ``snapshot_every`` batches the updates are compacted into a new snapshot, which bounds
    read amplification.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 32

    @property
    def _updates(self) -> VersionedTable:
        schema = f"{self.schema}, _batch bigint, _present boolean"
        return VersionedTable(self.spark, join_path(self.folder, "updates"), schema)

    @property
    def _snapshots(self) -> VersionedTable:
        return VersionedTable(
            self.spark, join_path(self.folder, "snapshots"), self.schema
        )

    def upsert(
        self, df: DataFrame, batch_id: int, present: Column | bool = True
    ) -> DataFrame:
        """Upsert a batch's rows and return them as written.

        Without ``merge``, ``df`` must have one row per key, and a row for which ``present`` is
        false is a tombstone that deletes its key.
        """
        written_df = self._updates.write(
            df.withColumns(_metadata_columns(batch_id, present)), batch_id
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self._snapshots.write(self.read(before=batch_id + 1), batch_id)
        return written_df

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current table, or its state just before the batch id ``before``.

        ``prefilter`` is applied to the stored rows before any shuffle. It must keep either all or
        none of the rows for a given key.
        """
        snapshot_version = self._snapshots.last(before)
        update_versions = [
            n
            for n in self._updates.numbers(before)
            if snapshot_version is None or n > snapshot_version
        ]
        updates_df = prefilter(self._updates.read(update_versions))
        if snapshot_version is None:
            return self._one_per_key(updates_df)
        snapshot_df = prefilter(self._snapshots.read([snapshot_version]))
        outdated_df = snapshot_df.join(updates_df, self.key, "left_semi").withColumns(
            _metadata_columns(snapshot_version, True)
        )
        merged_df = self._one_per_key(
            updates_df.unionByName(outdated_df) if self.merge else updates_df
        )
        return merged_df.unionByName(
            snapshot_df.join(updates_df, self.key, "left_anti")
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(df.drop("_batch", "_present"))
        return (
            get_latest_records(df, self.key, by="_batch")
            .filter("_present")
            .drop("_batch", "_present")
        )


def _metadata_columns(batch_id: int, present: Column | bool) -> dict[str, Column]:
    return {"_batch": F.lit(batch_id), "_present": F.lit(present)}
