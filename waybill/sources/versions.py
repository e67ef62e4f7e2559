"""Versioned Parquet tables whose versions become visible only once committed.

Overwriting the only copy of a table loses data if the job fails mid-write. These jobs write a new
version instead, and readers ignore any version without Spark's ``_SUCCESS`` marker. Old versions
are never deleted here; expire them with a storage retention policy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill import files
from waybill.schemas import to_struct_type
from waybill.sources.releases import archive_existing_output
from waybill.sources.tables import create_empty_table

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions in ``folder``, all with the same ``schema``."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def location(self, version: int) -> str:
        """Return the directory path of ``version``."""
        return files.join_path(self.folder, f"{version:010d}")

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return files.exists(
            self.spark, files.join_path(self.location(version), "_SUCCESS")
        )

    def numbers(self, below: int | None = None) -> list[int]:
        """List committed versions in ascending order. Versions are written sequentially, so only
        the last one can be incomplete."""
        versions = [
            int(name)
            for name in files.list_folder(self.spark, self.folder)
            if name.isdigit()
        ]
        versions = [version for version in versions if below is None or version < below]
        return versions if not versions or self.has(versions[-1]) else versions[:-1]

    def last(self, below: int | None = None) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.numbers(below), default=None)

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given ``versions``."""
        locations = [self.location(version) for version in versions]
        if not locations:
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*locations)

    def read_all(self, below: int | None = None) -> DataFrame:
        """Read all committed versions as an append-only log."""
        return self.read(self.numbers(below))

    def read_last(self, below: int | None = None) -> DataFrame:
        """Read the latest committed version as a snapshot, which is empty if there is none."""
        return self.read(self.numbers(below)[-1:])

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Conform ``df`` to the table schema, write it as ``version`` and read it back.

        An already committed version is left unchanged; an incomplete one is archived and rewritten.
        """
        if not self.has(version):
            archive_existing_output(self.spark, self.location(version))
            columns = (
                F.col(f.name).cast(f.dataType) for f in to_struct_type(self.schema)
            )
            writer = df.select(*columns).write.option(_MARK_SUCCESS_CONF, "true")
            writer.parquet(self.location(version))
        return self.read([version])

    def write_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the version after the latest committed one and read it back."""
        latest_version = self.last()
        return self.write(df, 0 if latest_version is None else latest_version + 1)
