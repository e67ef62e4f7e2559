"""Staged commits for safely overwriting outputs or individual partitions.

New files are written to a staging directory that mirrors the target, where they can be read back
and validated, and are renamed into place only on success. A failure before the commit leaves the
target unchanged, and an interrupted commit is completed by the next writer. Replaced data is
archived under ``_replaced`` rather than deleted, and is left to the storage retention policy.
"""

from __future__ import annotations

import posixpath
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from waybill import files
from waybill.files import join_path

REPLACED_FOLDER = "_replaced"

_STAGING_FOLDER = "_drafts"
_READY_MARKER = "_ready.json"
# Prevents a thread from mistaking another thread's in-progress commit for an interrupted one.
_COMMIT_LOCK = threading.Lock()


def archive_existing_output(spark: SparkSession, location: str) -> None:
    """Move any output left at ``location`` by an interrupted writer to ``_replaced``."""
    if files.exists(spark, location):
        parent_dir, name = posixpath.split(location)
        files.move(
            spark,
            location,
            join_path(parent_dir, REPLACED_FOLDER, f"{name}-{uuid.uuid4().hex}"),
        )


def _list_relative_paths(spark: SparkSession, root: str, depth: int) -> Iterator[str]:
    """Yield relative paths of entries ``depth`` levels below ``root`` and shallower data files."""
    for name in files.list_folder(spark, root):
        if name.startswith(("_", ".")):
            continue
        if depth == 1 or name.startswith("part-"):
            yield name
        else:
            yield from (
                join_path(name, path)
                for path in _list_relative_paths(
                    spark, join_path(root, name), depth - 1
                )
            )


def _commit_staged_release(spark: SparkSession, target: str, release_name: str) -> None:
    """Move the remaining staged paths of a ready release into ``target``. This is idempotent."""
    staging_path = join_path(target, _STAGING_FOLDER, release_name)
    for path in _list_relative_paths(
        spark,
        staging_path,
        files.read_json_record(spark, join_path(staging_path, _READY_MARKER))["depth"],
    ):
        if files.exists(spark, join_path(target, path)):
            files.move(
                spark,
                join_path(target, path),
                join_path(target, REPLACED_FOLDER, release_name, path),
            )
        files.move(spark, join_path(staging_path, path), join_path(target, path))


def _recover_interrupted_release(spark: SparkSession, target: str) -> None:
    """Complete any release to ``target`` that was interrupted during its commit."""
    for release_name in files.list_folder(spark, join_path(target, _STAGING_FOLDER)):
        if files.exists(
            spark, join_path(target, _STAGING_FOLDER, release_name, _READY_MARKER)
        ):
            _commit_staged_release(spark, target, release_name)


@contextmanager
def release(spark: SparkSession, target: str, depth: int = 1) -> Iterator[str]:
    """Yield a staging directory and commit its contents to ``target`` if the block succeeds.

    Each staged directory ``depth`` levels down, even an empty one, fully replaces the matching
    target directory; all others are left untouched. Data files within ``depth`` have unique names,
    so they are appended. Only one application may write to a given target.
    """
    with _COMMIT_LOCK:
        _recover_interrupted_release(spark, target)
    staging_dir = files.ManagedFolder(
        spark, join_path(target, _STAGING_FOLDER), "release"
    )
    try:
        yield staging_dir.location
    except BaseException:
        staging_dir.discard()
        raise
    with _COMMIT_LOCK:
        files.write_json_record(
            spark, join_path(staging_dir.location, _READY_MARKER), {"depth": depth}
        )
        _commit_staged_release(spark, target, staging_dir.name)
        staging_dir.discard()


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path that replaces the output at ``location`` if the block succeeds."""
    target, name = posixpath.split(files.qualify_path(spark, location))
    with release(spark, target) as staging_path:
        yield join_path(staging_path, name)
