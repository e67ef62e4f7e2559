"""File utilities built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join the path segments ``names`` onto ``folder``."""
    return posixpath.join(str(folder), *names)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that equivalent paths compare equal."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path))


def move(spark: SparkSession, location: str, destination: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, src_path = _resolve_hadoop_path(spark, location)
    _, dest_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(dest_path):
        raise FileExistsError(destination)
    fs.mkdirs(dest_path.getParent())
    if not fs.rename(src_path, dest_path):
        raise OSError(f"could not move {location} to {destination}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


class ManagedFolder:
    """A new, uniquely named directory in ``parent``. This library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = join_path(parent, self.name)
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small payload to a new file."""
    folder, name = posixpath.split(location)
    temp_location = join_path(folder, f".{name}.{uuid.uuid4().hex}")
    fs, path = _resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_location, location)


def write_json_record(
    spark: SparkSession, location: str, record: dict[str, Any]
) -> None:
    """Atomically write a small JSON record to a new file."""
    write_bytes(spark, location, json.dumps(record).encode())


def read_json_record(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a record written by :func:`write_json_record`."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
