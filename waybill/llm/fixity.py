"""Audit replicas of WARC archives with Merkle trees and locate corrupt records.

The leaves of an archive's tree are its records. Each internal node covers a fixed range of byte
offsets and hashes its children in order, so a missing record only affects its own ancestors.
An archive is intact if its root hash matches across all replicas. Otherwise the audit descends level
by level, following only mismatched branches, until it reaches the records that differ. Archives are
read once, and records in intact ranges are never shuffled.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from waybill import files
from waybill.llm.tasks import distribute_library
from waybill.llm.warc import WarcRecord, iter_hashed_records
from waybill.operators.checks import union_by_name
from waybill.schemas import to_struct_type
from waybill.session import get_shuffle_partitions
from waybill.workspace import materialize

_RANGES_SCHEMA = """replica string, archive string, node bigint, digest binary,
    records array<struct<offset: bigint, length: bigint, digest: binary, target_uri: string>>"""
_NODE_KEYS = ["archive", "node"]


@dataclass(frozen=True)
class MerkleTreeShape:
    """Tree layout: bottom-level nodes cover ``range_bytes``, and parents have up to ``fanout`` children.

    A task hashes ``ranges_per_split`` ranges at a time, so large archives are processed in parallel.
    """

    range_bytes: int = 64 * 1024
    fanout: int = 16
    ranges_per_split: int = 1024


def _list_archives(spark: SparkSession, replica: str, root: str) -> DataFrame:
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files_df = spark.read.format("binaryFile").options(**options).load(root)
    relative_path = F.substr("path", F.lit(len(root) + 2)).alias("archive")
    return files_df.select(
        F.lit(replica).alias("replica"), relative_path, "path", "length", "content"
    )


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop location (a URI with an unescaped path) to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        quote(location, safe="/:@").replace("s3a://", "s3://", 1)
    )


def _plan_splits(
    archives_df: DataFrame, root: str, shape: MerkleTreeShape
) -> DataFrame:
    """Split archives into ``start``/``stop`` byte ranges that tasks stream from storage and hash.

    If only Spark can read the filesystem, each archive is instead a single split with its ``content``.
    """
    try:
        _resolve_arrow_path(root)
    except (OSError, pa.ArrowException):
        return archives_df.withColumns({"start": F.lit(0), "stop": F.col("length")})
    split_bytes = shape.range_bytes * shape.ranges_per_split
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits_df = archives_df.drop("content").withColumn("start", F.explode(starts))
    repartitioned_df = splits_df.repartition(
        get_shuffle_partitions(archives_df.sparkSession), "path", "start"
    )
    return repartitioned_df.withColumn("stop", F.col("start") + split_bytes)


def _open_split(split: dict) -> pa.NativeFile:
    if split.get("content") is not None:
        return pa.BufferReader(split["content"])
    filesystem, path = _resolve_arrow_path(split["path"])
    return filesystem.open_input_file(path)


def _range_digest(records: Sequence[WarcRecord]) -> bytes:
    leaves = (
        struct.pack(">qq", record.offset, record.length) + record.digest
        for record in records
    )
    return hashlib.sha256(b"\0" + b"".join(leaves)).digest()


def _hash_ranges(splits_df: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    """Compute the bottom-level nodes, each with the records that start in its byte range."""
    schema = to_arrow_schema(to_struct_type(_RANGES_SCHEMA))

    def iter_nodes(split: dict) -> Iterator[tuple]:
        with _open_split(split) as stream:
            hashed_records = iter_hashed_records(stream, split["start"], split["stop"])
            for node, group in itertools.groupby(
                hashed_records, lambda r: r.offset // shape.range_bytes
            ):
                records = list(group)
                yield split["replica"], split["archive"], node, _range_digest(
                    records
                ), records

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in iter_nodes(split)
        )
        for row_batch in itertools.batched(rows, 256):
            yield pa.RecordBatch.from_struct_array(
                pa.array(row_batch, pa.struct(schema))
            )

    return splits_df.mapInArrow(hash_partition, _RANGES_SCHEMA)


def _parent_node(shape: MerkleTreeShape) -> Column:
    return F.floor(F.col("node") / shape.fanout)


def _build_parent_level(level_df: DataFrame, shape: MerkleTreeShape) -> DataFrame:
    child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))["digest"]
    concatenated = F.aggregate(
        child_digests, F.lit(b"\1"), lambda acc, digest: F.concat(acc, digest)
    )
    # Propagate a single child's digest unchanged so a root does not depend on other trees' heights.
    digest = F.when(F.count("*") == 1, child_digests[0]).otherwise(
        F.unhex(F.sha2(concatenated, 256))
    )
    grouped_by_parent = level_df.groupBy(
        "replica", "archive", _parent_node(shape).alias("node")
    )
    return grouped_by_parent.agg(digest.alias("digest"))


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> list[DataFrame]:
    """Build all archives' Merkle trees and return the materialized levels, from bottom to root.

    ``replicas`` maps replica names to folders, and archives are identified by relative path. Each
    level has ``replica``, ``archive``, ``node`` and ``digest``; the bottom one also has ``records``.
    """
    distribute_library(spark)
    root_paths = {
        replica: files.qualify_path(spark, folder)
        for replica, folder in replicas.items()
    }
    split_dfs = (
        _plan_splits(_list_archives(spark, name, root), root, shape)
        for name, root in root_paths.items()
    )
    levels = [materialize(union_by_name(_hash_ranges(df, shape) for df in split_dfs))]
    max_node = levels[0].agg(F.max("node")).first()[0] or 0
    while shape.fanout ** (len(levels) - 1) <= max_node:
        levels.append(materialize(_build_parent_level(levels[-1], shape)))
    return levels


def _find_mismatched_nodes(nodes_df: DataFrame, num_replicas: int) -> DataFrame:
    digests_df = nodes_df.groupBy(*_NODE_KEYS).agg(
        F.collect_list("digest").alias("digests")
    )
    is_mismatched = (F.size("digests") < num_replicas) | (
        F.size(F.array_distinct("digests")) > 1
    )
    return digests_df.where(is_mismatched).select(*_NODE_KEYS)


def find_mismatched_ranges(
    levels: Sequence[DataFrame], num_replicas: int, shape: MerkleTreeShape
) -> DataFrame:
    """Traverse the trees top-down and return the bottom-level nodes that differ across replicas."""
    mismatched_df = materialize(_find_mismatched_nodes(levels[-1], num_replicas))
    for level_df in reversed(levels[:-1]):
        parents_df = mismatched_df.withColumnRenamed("node", "parent")
        children_df = level_df.withColumn("parent", _parent_node(shape)).join(
            parents_df, parents_df.columns, "semi"
        )
        mismatched_df = materialize(_find_mismatched_nodes(children_df, num_replicas))
    return levels[0].join(mismatched_df, _NODE_KEYS, "semi")


def _find_minority_records(
    ranges_df: DataFrame, replica_names: Sequence[str]
) -> DataFrame:
    """Return each offset and replica whose record, or its absence, disagrees with the majority vote."""
    records_df = ranges_df.select(
        "archive", "replica", F.explode("records").alias("record")
    )
    records_by_replica = F.map_from_entries(
        F.collect_list(F.struct("replica", "record"))
    ).alias("held")
    offsets_df = records_df.groupBy(
        "archive", F.col("record.offset").alias("offset")
    ).agg(records_by_replica)
    versions = [F.try_element_at("held", F.lit(name)) for name in replica_names]
    candidates = (
        F.struct(
            sum(version.eqNullSafe(other).cast("int") for other in versions).alias(
                "votes"
            ),
            F.lit(-replica_idx).alias("seniority"),
            version.alias("expected"),
        )
        for replica_idx, version in enumerate(versions)
    )
    observed = (
        F.struct(F.lit(n).alias("replica"), v.alias("found"))
        for n, v in zip(replica_names, versions)
    )
    majority = F.array_max(F.array(*candidates))
    comparison_df = offsets_df.select(
        "archive",
        "offset",
        *(majority[name].alias(name) for name in ("votes", "expected")),
        F.inline(F.array(*observed)),
    )
    return comparison_df.where(~F.col("found").eqNullSafe(F.col("expected")))


def _classify_differences(differences_df: DataFrame) -> DataFrame:
    """Assign a status to each difference. An intact record at another offset is ``shifted``."""
    content_keys = ["archive", "replica", "digest"]
    expected_df, found_df = (
        differences_df.withColumn("digest", F.col(f"{side}.digest")).where(
            F.isnotnull(side)
        )
        for side in ("expected", "found")
    )
    unmatched_df = found_df.join(
        expected_df.select(*content_keys), content_keys, "anti"
    )
    found_digests_df = found_df.select(
        *content_keys, F.lit(True).alias("survives")
    ).distinct()
    flagged_df = expected_df.drop("found").join(found_digests_df, content_keys, "left")
    offset_keys = ["archive", "replica", "offset", "votes"]
    status = (
        F.when(
            F.isnull("expected") | (F.col("survives") & F.isnotnull("found")),
            "unexpected",
        )
        .when(F.col("survives"), "shifted")
        .when(F.isnull("found"), "missing")
        .otherwise("altered")
    )
    return flagged_df.join(
        unmatched_df.select(*offset_keys, "found"), offset_keys, "full"
    ).select(
        *offset_keys,
        status.alias("status"),
        F.when(status == "unexpected", F.col("found.target_uri"))
        .otherwise(F.col("expected.target_uri"))
        .alias("target_uri"),
        F.col("expected.length").alias("expected_length"),
        F.col("found.length").alias("found_length"),
    )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Compare the ``.warc`` and ``.warc.gz`` files across ``replicas``, matched by relative path.

    Returns ``archive``, ``replica``, that copy's ``root`` hash and a ``status``. Each copy has either
    one ``intact`` row or one row per record that is ``altered``, ``missing``, ``unexpected`` or
    ``shifted`` (intact, but at a different offset). Record rows include the ``offset``, the
    ``target_uri`` if it can be parsed, the expected and found lengths, and the number of ``votes``
    for the expected version.

    The expected record at each offset is chosen by majority vote, with ties going to the replica
    listed first. An absent or empty copy has a null root, and all its records are reported missing.
    Identical records are distinguished by offset, records may be of any length, and empty folders
    yield an empty result.
    """
    levels = build_merkle_trees(spark, replicas, shape)
    names = list(replicas)
    differences_df = materialize(
        _find_minority_records(find_mismatched_ranges(levels, len(names), shape), names)
    )
    roots_df = levels[-1].select(
        "archive", "replica", F.lower(F.hex("digest")).alias("root")
    )
    copies_df = (
        roots_df.select("archive")
        .distinct()
        .withColumn("replica", F.explode(F.lit(names)))
    )
    copy_roots_df = copies_df.join(roots_df, copies_df.columns, "left")
    return copy_roots_df.join(
        _classify_differences(differences_df), copies_df.columns, "left"
    ).fillna({"status": "intact"})
