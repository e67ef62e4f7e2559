"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waybill import files
from waybill.session import is_local_mode


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted, with its contents, when this process exits."""
    return tempfile.TemporaryDirectory(prefix="waybill-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return Path(_get_local_temp_dir().name).as_uri()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def resolve_output_folder(
    spark: SparkSession, target: str | None, job_name: str
) -> str:
    """Return ``target`` if given, otherwise a unique output path under the shared folder."""
    if target:
        return str(target)
    return files.join_path(
        get_shared_folder(spark), f"waybill-{job_name}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = files.ManagedFolder(spark, get_shared_folder(spark), "waybill-scratch")
    folder.discard_at_exit()
    return folder.location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike a cache, the files survive executor loss. They also truncate the lineage, allow column
    pruning downstream, and give the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = files.join_path(create_scratch_folder(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk for the duration of the ``with`` block.

    Unlike :func:`materialize`, this leaves no files behind, so it can be used in every micro-batch.
    Partitions on a lost executor are recomputed, so ``rows`` must be deterministic.
    """
    persisted = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield persisted
    finally:
        persisted.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
