"""Detect near-duplicate documents using SimHash fingerprints of word shingles."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waybill.llm.corpus import (
    mark_canonical_rows,
    keep_canonical_documents,
    read_corpus_table,
    row_identity,
)
from waybill.llm.pigeonring import find_spanning_edges
from waybill.llm.tasks import map_texts
from waybill.llm.words import (
    expand_group_indices,
    to_utf8_buffer,
    prefix_sums,
    split_on_whitespace,
)
from waybill.operators.components import connected_components
from waybill.operators.joins import skew_safe_join
from waybill.workspace import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

_SEED = 42


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of XXH64 shingle hashes and the number of shingles in each text."""
    words, bounds = split_on_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    buffer, offsets = to_utf8_buffer(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_indices, positions = expand_group_indices(shingle_counts)
    starts = bounds[text_indices] + positions
    ends = np.minimum(starts + shingle_words, bounds[text_indices + 1])
    spans = map(slice, memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hashes = map(
        xxh64_intdigest, map(buffer.__getitem__, spans), itertools.repeat(_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), shingle_counts


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> pa.Array:
    """Compute each text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the text's shingle hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. Repeated shingles count each time they occur. A text
    shorter than ``shingle_words`` words is a single shingle; one with no words has fingerprint zero.
    """
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    non_empty = np.flatnonzero(shingle_counts)
    starts = prefix_sums(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns every row with ``doc_id``, ``fingerprint``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_hash``. Each group keeps the row with the smallest id (nulls last), and only one copy if
    that row is duplicated. Null, empty and blank texts have fingerprint zero, which is matched like
    any other. Each text is read once and never truncated. Empty input gives empty output.
    """
    fingerprint = map_texts(
        docs.sparkSession,
        lambda texts: compute_fingerprints(texts, shingle_words),
        "bigint",
    )
    fingerprints_df = materialize(
        docs.select(*row_identity(), fingerprint.alias("fingerprint"))
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    )
    lookup_df = components_df.withColumnRenamed("node", "fingerprint")
    joined_df = skew_safe_join(
        fingerprints_df, lookup_df, "fingerprint", spread_by="row"
    )
    grouped_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    flagged_df = mark_canonical_rows(grouped_df, "component")
    return flagged_df.select(
        "doc_id", "fingerprint", "keep_id", "group_size", "kept", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all their original columns."""
    return keep_canonical_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(read_corpus_table(spark, source)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )
