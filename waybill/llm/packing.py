"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): split only the documents
that exceed the context window, sort the chunks from longest to shortest, and assign each to the
open window with the least remaining capacity that fits it.

The packing depends only on the number of chunks of each length. Spark therefore computes a length
histogram, the driver plans the windows from it, and each chunk looks up its position by its rank
among chunks of the same length. The result matches a single best-fit pass over the whole corpus,
with no sharding and no extra padding at shard boundaries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from waybill.llm.corpus import read_corpus_table
from waybill.llm.tasks import distribute_library, flat_map_texts
from waybill.llm.vocabularies import TextEncoder, resolve_vocabulary_path
from waybill.llm.words import strings_from_buffer, expand_group_indices, prefix_sums
from waybill.operators.search import constant_array
from waybill.workspace import materialize

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Chunk rows are much wider than per-group count rows, so use more groups than chunks per group.
_RANK_GROUP_FACTOR = 4
_SLICE_BYTES = 4 * 1024**2


class WindowCapacityTree:
    """A segment tree of window id ranges, indexed by remaining capacity."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._roomiest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def add(self, capacity: int, windows: range) -> None:
        """Insert a range of ``windows`` that each have ``capacity`` tokens remaining."""
        if capacity and windows:
            self._ranges[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for ``length`` tokens as (capacity, windows), or return None."""
        if self._roomiest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._roomiest[2 * node] < length)
        capacity = node - self._leaves
        windows = self._ranges[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._roomiest[node] = capacity if self._ranges[capacity] else 0
        while node := node // 2:
            self._roomiest[node] = max(
                self._roomiest[2 * node], self._roomiest[2 * node + 1]
            )


class PackingPlan(NamedTuple):
    """Chunk placements, stored as runs that assign equal-length chunks to equally full windows.

    Each row of ``runs`` holds the position of its first chunk in descending length order, its
    first window, the number of chunks per window, and their starting offset. ``longer[length]`` is
    the number of chunks longer than ``length``. Each length adds at most three window ranges, and
    a run at least halves the remaining capacity of the windows it fills, so the plan size is
    O(window log window) for any corpus.
    """

    longer: np.ndarray
    runs: np.ndarray

    @classmethod
    def best_fit(cls, counts: Mapping[int, int], window: int) -> PackingPlan:
        """Build a best-fit decreasing plan for ``counts[length]`` chunks of each length."""
        open_windows = WindowCapacityTree(window)
        runs = []
        num_longer = np.zeros(window + 1, np.int64)
        num_placed = num_windows = 0
        for length, remaining in sorted(counts.items(), reverse=True):
            num_longer[length] = num_placed
            while remaining:
                best_range = open_windows.take_tightest(length)
                windows_needed = -(-remaining // (window // length))
                capacity, windows = best_range or (
                    window,
                    range(num_windows, num_windows + windows_needed),
                )
                per_window = capacity // length
                run_size = min(remaining, per_window * len(windows))
                runs.append((num_placed, windows.start, per_window, window - capacity))
                num_filled, remainder = divmod(run_size, per_window)
                num_used = num_filled + (remainder > 0)
                open_windows.add(capacity - per_window * length, windows[:num_filled])
                open_windows.add(
                    capacity - remainder * length, windows[num_filled:num_used]
                )
                open_windows.add(capacity, windows[num_used:])
                num_placed = num_placed + run_size
                remaining = remaining - run_size
                num_windows = max(num_windows, windows.stop)
        return cls(num_longer, np.array(runs, np.int64).reshape(-1, 4))

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's window id and offset, given its 0-based rank within its length."""
        positions = self.longer[lengths] + ranks
        chunk_runs = self.runs[
            np.searchsorted(self.runs[:, 0], positions, side="right") - 1
        ]
        first_position, first_window, per_window, first_offset = chunk_runs.T
        window_idx, slot_idx = np.divmod(positions - first_position, per_window)
        return first_window + window_idx, first_offset + slot_idx * lengths


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str | Path,
    window: int = CONTEXT_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows and a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields
    one chunk containing only ``eos_id``. Duplicate rows and null document ids are preserved.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))

    def chunk_batch(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_tokens = np.diff(offsets) + 1
        doc_idx, chunk_idx = expand_group_indices(-(-doc_tokens // window))
        lengths = np.minimum(doc_tokens[doc_idx] - chunk_idx * window, window)
        chunk_bytes = strings_from_buffer(
            ids_with_eos, prefix_sums(lengths) * _TOKEN_ID_DTYPE.itemsize
        )
        return [doc_idx, chunk_idx * window, lengths, doc_tokens[doc_idx], chunk_bytes]

    schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_texts(docs, ["doc_id"], chunk_batch, schema, _SLICE_BYTES)


def rank_group(counts: Mapping[int, int], window: int) -> Column:
    """Return a salt column that hashes the ``counts[length]`` chunks of each length into groups.

    One task ranks each group, and one sums the group sizes for each length. Both workloads grow
    only with the square root of the count: a billion full windows give about 126,000 groups of
    8,000 chunks.
    """
    groups_by_length = (
        _RANK_GROUP_FACTOR * math.isqrt(counts.get(length, 1))
        for length in range(window + 1)
    )
    num_groups = F.get(
        constant_array(map(str, groups_by_length), LongType()),
        F.col("length").cast("int"),
    )
    return F.pmod(F.xxhash64("doc_id", "start"), num_groups).alias("group")


def _rank_within_length(chunks: DataFrame, group: Column) -> DataFrame:
    """Return each row as a ``piece`` struct, with its ``length`` and ``rank`` within that length."""
    salted_df = chunks.select(
        "length", group, "doc_id", "start", F.struct("*").alias("piece")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    sizes_df = salted_df.groupBy("length", "group").count()
    offsets_df = sizes_df.select(
        "length", "group", (running_total - F.col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "start")
    )
    joined_df = salted_df.withColumn("place", row_number - 1).join(
        offsets_df, ["length", "group"]
    )
    return joined_df.select(
        "piece", "length", (F.col("earlier") + F.col("place")).alias("rank")
    )


def pack_chunks(chunks: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the chunks from :func:`tokenize_and_chunk`.

    Sequence ids start at 0, and each sequence's chunks are contiguous from offset 0. Equal-length
    chunks are ordered by a hash of ``doc_id`` and ``start``, so the result does not depend on
    partitioning. All other columns are preserved and shuffled once. Empty input gives empty output.
    """
    spark = chunks.sparkSession
    distribute_library(spark)
    materialized_df = materialize(chunks.drop("sequence_id", "offset"))
    counts = dict(materialized_df.groupBy("length").count().collect())
    if not all(length and 0 < length <= window for length in counts):
        raise ValueError(f"every piece must have between 1 and {window} tokens")
    plan_broadcast = spark.sparkContext.broadcast(PackingPlan.best_fit(counts, window))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        placements = plan_broadcast.value.locate(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    ranked_df = _rank_within_length(materialized_df, rank_group(counts, window))
    return ranked_df.withColumn("found", locate("length", "rank")).select(
        "piece.*", "found.*"
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ordered ``pieces`` and ``ids``.

    The ids are padded to the window length, unless the token count is already a power of two.
    """
    chunk_metadata = F.struct("offset", "doc_id", "start", "length").alias("piece")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(chunk_metadata, "ids"))).alias("parts"),
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded_ids = F.rpad(
        concatenated_ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        padding,
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.piece").alias("pieces"),
        padded_ids.alias("ids"),
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of the ``ids`` column, aliased as ``ids_crc32``."""
    return F.crc32("ids").alias("ids_crc32")


def packing_manifest(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, and its checksum.

    The checksum replaces the token ids to avoid materializing or shuffling them.
    """
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, source),
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    return pack_chunks(
        chunks.select("doc_id", "start", "length", ids_checksum(), "doc_tokens")
    )
