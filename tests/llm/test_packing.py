"""Tests for sequence packing: parity with a reference best-fit packer and token ID round trips."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    prose,
    read_stored_rows,
)
from waybill.llm import vocabularies
from waybill.llm.packing import (
    TOKENIZER_FILE,
    PackingPlan,
    assemble_sequences,
    tokenize_and_chunk,
    packing_manifest,
    pack_chunks,
    rank_group,
)
from waybill.llm.vocabularies import TextEncoder, resolve_vocabulary_path


@pytest.fixture(scope="module")
def closed_ids():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_best_fit(lengths: list[int], window: int) -> list[int]:
    """Return the sorted window fill sizes from brute-force best-fit decreasing packing."""
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= window), default=None
        )
        if best_fill is None:
            fills.append(length)
        else:
            fills[fills.index(best_fill)] += length
    return sorted(fills)


def get_window_fill_sizes(placements) -> list[int]:
    """Return sorted fill sizes, asserting (window, offset, length) placements are contiguous."""
    fills: Counter = Counter()
    for window, offset, length in sorted(placements):
        assert offset == fills[window]
        fills[window] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_plan_matches_best_fit_decreasing(case):
    window, lengths = case[0], case[1] * 3
    counts = Counter(lengths)
    chunks = [
        (length, rank) for length, count in counts.items() for rank in range(count)
    ]
    sizes, ranks = np.array(chunks, np.int64).reshape(-1, 2).T
    placements = zip(*PackingPlan.best_fit(counts, window).locate(sizes, ranks), sizes)
    assert get_window_fill_sizes(placements) == reference_best_fit(lengths, window)


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**11 // (length + 50) for length in range(1, 4097)}
    assert len(PackingPlan.best_fit(counts, 4096).runs) < 10 * 4096


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 50)
    path = resolve_vocabulary_path(name)
    encoder = TextEncoder(path)
    reference = Tokenizer.from_file(str(path))
    for texts in (
        [text or "" for _, text in EDGE_CASE_ROWS],
        [""],
        [prose(1), "a\x01 \x01 ΟΔΟΣ Σ a ́b"],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip_through_packing(spark, closed_ids):
    window, pad_id = 512, 7
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_documents_df(spark, EDGE_CASE_ROWS),
            resolve_vocabulary_path(TOKENIZER_FILE),
            window,
        ),
        window,
    )
    actual = []
    for sequence in assemble_sequences(packed_df, window, pad_id).collect():
        ids, size = np.frombuffer(sequence.ids, "<u4").tolist(), sequence.n_tokens
        assert ids[size:] == (
            [] if size.bit_count() == 1 else [pad_id] * (window - size)
        )
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    tokenized = [(doc_id, closed_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, i, ids[i : i + window])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), window)
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)


@pytest.mark.parametrize(("count", "most"), [(5_000, 50), (3_000_000, 600)])
def test_skewed_length_is_ranked_in_small_groups(spark, count, most):
    chunks_df = spark.range(count).selectExpr(
        "id AS doc_id", "0 AS start", "4096 AS length"
    )
    sizes = collect_sorted(
        chunks_df.groupBy(rank_group({4096: count}, 4096)).count(), "count"
    )
    assert max(sizes) < (most,)


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    texts = ["one and the same"] * 200 + [prose(seed, seed % 20) for seed in range(200)]
    results = [
        collect_sorted(
            pack_chunks(
                tokenize_and_chunk(
                    make_documents_df(spark, texts, num_partitions),
                    resolve_vocabulary_path(TOKENIZER_FILE),
                    64,
                ),
                64,
            ),
            *("sequence_id", "offset", "length", "doc_id"),
        )
        for num_partitions in (1, 4)
    ]
    assert results[0] == results[1]
    assert get_window_fill_sizes(row[:3] for row in results[0]) == reference_best_fit(
        [r[2] for r in results[0]], 64
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    assert assemble_sequences(
        pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), tokenizer_path))
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(
            tokenize_and_chunk(make_documents_df(spark, [prose(1)]), tokenizer_path),
            window=8,
        )


def test_manifest_covers_all_tokens_with_low_padding(spark, realistic, closed_ids):
    manifest = packing_manifest(spark, realistic).collect()
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(manifest):
        chunks_by_doc[chunk.doc_id].append(
            (chunk.start, chunk.length, chunk.ids_crc32, chunk.doc_tokens)
        )
    for doc_id, text in read_stored_rows(realistic):
        ids = np.array(closed_ids(text), "<u4")
        expected_chunks = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        assert chunks_by_doc.pop(doc_id) == [
            (start, len(c), zlib.crc32(c), len(ids)) for start, c in expected_chunks
        ]
    fills = get_window_fill_sizes(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in manifest
    )
    assert (
        not chunks_by_doc
        and max(fills) == 4096
        and sum(fills) > 0.99 * 4096 * len(fills)
    )
