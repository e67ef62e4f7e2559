"""Connect 64-bit fingerprints within a Hamming distance threshold, using the pigeonring principle.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Split
the bits into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``n`` consecutive segments contains at most its
proportional share of the differing bits, ``n * d // (d + 1)``.

A chain of length one allows no differences, so fingerprints are only compared within buckets that
share a segment value. In each bucket, progressively longer chains prune the candidate pairs before
the full distance is computed. Oversized buckets are split recursively rather than truncated: their
members differ only in the remaining bits, which form a new ring to bucket on. No match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tasks import distribute_library
from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize

MAX_BUCKET_ROWS = 4096

# The ring's bitmask, the segment where chains start, and the values of all bits known to be equal.
_BUCKET_KEYS = ["ring", "segment", "shared"]
_MAX_PENDING_EDGES = 200_000


def chain_masks(ring: int, max_distance: int) -> np.ndarray:
    """Split the set bits of ``ring`` into segments and return the bitmask of every chain.

    Entry ``[start, n - 1]`` covers ``n`` consecutive segments beginning at ``start``.
    """
    bits = np.array([1 << bit for bit in range(64) if ring >> bit & 1], np.uint64)
    segments = np.array(
        [part.sum() for part in np.array_split(bits, max_distance + 1)], np.uint64
    )
    return np.array(
        [np.cumsum(np.roll(segments, -start)) for start in range(len(segments))]
    )


def _column_as_uint64(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy().view(np.uint64)


def _masks_by_row(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    rings, ring_indices = np.unique(
        _column_as_uint64(batch, "ring"), return_inverse=True
    )
    return np.array([chain_masks(int(ring), max_distance) for ring in rings])[
        ring_indices
    ]


def _assign_buckets(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one bucket per ring segment; ``rest`` is the next level's ring."""
    column_names = ["fingerprint", *_BUCKET_KEYS, "rest"]

    def explode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _column_as_uint64(batch, "fingerprint")
            rings = _column_as_uint64(batch, "ring")
            for segment, masks in enumerate(
                _masks_by_row(batch, max_distance)[:, :, 0].T
            ):
                next_rings = rings & ~masks
                columns = (
                    fingerprints,
                    rings,
                    np.full_like(rings, segment),
                    fingerprints & ~next_rings,
                    next_rings,
                )
                yield pa.record_batch(
                    [column.view(np.int64) for column in columns], column_names
                )

    return members_df.mapInArrow(
        explode_segments, ", ".join(f"{name} bigint" for name in column_names)
    )


def _bucket_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([batch[name].to_numpy() for name in _BUCKET_KEYS])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_bucket_start = _bucket_start_indices(rows)[-1]
        if last_bucket_start:
            yield rows[:last_bucket_start]
        carryover = [rows[last_bucket_start:]]
    yield from carryover


def _union_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Merge ``edges`` into the union-find ``roots`` and return each row's lowest connected row."""
    endpoints = np.concatenate(edges, axis=1)
    while (
        endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_bucket_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of each bucket's matching pairs, with at most one edge per row."""
    sizes = np.diff(_bucket_start_indices(batch), append=len(batch))
    # Sort the largest buckets first, so the rows to compare at a given offset form a prefix.
    order = np.argsort(-np.repeat(sizes, sizes), kind="stable")
    fingerprints = _column_as_uint64(batch, "fingerprint")[order]
    masks = _masks_by_row(batch, max_distance)[
        order, batch["segment"].to_numpy()[order]
    ].T.copy()
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    cumulative_rows_by_size = np.cumsum(np.bincount(sizes, weights=sizes)).astype(
        np.int64
    )

    roots = np.arange(len(batch))
    pending_edges = [np.zeros((2, 0), np.int64)]
    num_pending = 0
    for offset in range(1, sizes.max()):
        prefix_length = len(batch) - cumulative_rows_by_size[offset]
        left = slice(0, prefix_length - offset)
        right = slice(offset, prefix_length)
        rows = np.flatnonzero(
            (bucket_ids[left] == bucket_ids[right]) & (roots[left] != roots[right])
        )
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        # The last chain covers the whole ring, so it doubles as the full Hamming distance check.
        for length in range(2, max_distance + 2):
            threshold = length * max_distance // (max_distance + 1)
            is_viable = (
                np.bitwise_count(diff_bits & masks[length - 1][rows]) <= threshold
            )
            rows = rows[is_viable]
            diff_bits = diff_bits[is_viable]
        pending_edges.append(np.stack([rows, rows + offset]))
        num_pending += len(rows)
        if num_pending > _MAX_PENDING_EDGES:
            roots = _union_components(roots, pending_edges)
            pending_edges = pending_edges[:1]
            num_pending = 0
    roots = _union_components(roots, pending_edges)
    non_root_rows = np.flatnonzero(roots != np.arange(len(batch)))
    signed = fingerprints.view(np.int64)
    return pa.record_batch(
        {"one": signed[non_root_rows], "other": signed[roots[non_root_rows]]}
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the components of pairs within ``max_distance``.

    ``fingerprints_df`` must have a bigint ``fingerprint`` column. Fingerprints are deduplicated and
    each bucket emits fewer edges than it has rows, so the output scales with the number of rows
    rather than pairs. Buckets larger than ``bucket_rows`` are split before comparison; this limit
    does not affect the resulting components.
    """
    if not 0 <= max_distance < 64 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and bucket_rows at least 2 ** max_distance"
        )
    distribute_library(fingerprints_df.sparkSession)
    members_df = fingerprints_df.select(
        "fingerprint", F.lit(-1).cast("bigint").alias("ring")
    ).distinct()
    level_dfs = []
    while True:
        bucketed_df = materialize(_assign_buckets(members_df, max_distance))
        oversized_df = materialize(
            bucketed_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > bucket_rows)
        )
        if oversized_df.isEmpty():
            level_dfs.append(bucketed_df)
            break
        flagged_df = skew_safe_join(
            bucketed_df, oversized_df, _BUCKET_KEYS, spread_by="fingerprint"
        )
        level_dfs.append(
            flagged_df.filter(F.isnull("count")).select(*bucketed_df.columns)
        )
        members_df = flagged_df.filter(F.isnotnull("count")).selectExpr(
            "fingerprint", "rest AS ring"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_bucket_edges(batch, max_distance)
            for batch in _align_batches_to_buckets(batches)
        )

    partitioned_df = (
        reduce(DataFrame.union, level_dfs).drop("rest").repartition(*_BUCKET_KEYS)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
    return sorted_df.mapInArrow(build_edges, "one bigint, other bigint").distinct()
