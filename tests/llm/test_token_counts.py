"""Tests for trie-based token counts against exhaustive search and a reference unigram tokenizer."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    sort_null_safe,
    read_stored_rows,
)
from waybill.llm.token_counts import (
    VOCABULARY_FILE,
    Trie,
    UnigramModel,
    count_tokens,
    read_piece_scores,
    token_counts,
)
from waybill.llm.vocabularies import resolve_vocabulary_path


def reference_pretokenize(text: str | None) -> list[str]:
    return re.findall(r" *[^ \n]+| +|\n", f" {text}") if text else []


@pytest.fixture(scope="module")
def piece_scores():
    return read_piece_scores(resolve_vocabulary_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def independent_count(piece_scores):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", 0.0), *byte_pieces, *piece_scores.items()], 0, byte_fallback=True
    )
    return lambda text: sum(
        len(model.tokenize(word)) for word in reference_pretokenize(text)
    )


@settings(deadline=None)
@given(
    st.sets(
        st.binary(min_size=1, max_size=6).map(lambda raw: bytes(b % 3 for b in raw))
    )
)
def test_trie_has_one_node_per_distinct_prefix(words):
    trie = Trie.of(pa.array(list(words), pa.binary()))
    path = b""
    prefixes = []
    for depth, byte in zip(trie.depths, trie.signs):
        prefixes.append(path := path[: depth - 1] + bytes([byte]))
    assert prefixes == sorted(
        {word[: size + 1] for word in words for size in range(len(word))}
    )
    assert [prefixes[node] for node in trie.terminals] == list(words)


@settings(deadline=None)
@given(
    st.dictionaries(st.text(" abé", min_size=2, max_size=4), st.integers(-6, -1)),
    st.lists(st.text(" ab\né", max_size=9), max_size=5),
)
def test_finds_best_segmentation_and_breaks_ties_by_fewest_tokens(pieces, texts):
    scores = dict.fromkeys(" ab\né", -3) | pieces

    def score_segmentations(word: str) -> list[tuple[int, int]]:
        prefixes = (
            word[:size] for size in range(1, len(word) + 1) if word[:size] in scores
        )
        candidates = [
            (scores[p] + s, n - 1)
            for p in prefixes
            for s, n in score_segmentations(word[len(p) :])
        ]
        return candidates or [(0, 0)]

    best_per_text = [
        [max(score_segmentations(word)) for word in reference_pretokenize(text)]
        for text in texts
    ]
    expected = [
        (len(best), -sum(n for _, n in best), sum(s for s, _ in best))
        for best in best_per_text
    ]
    counts = UnigramModel(scores).count(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in counts] == expected


def test_unknown_character_falls_back_to_one_token_per_byte():
    counts = UnigramModel({" a": -1.0}).count(pa.array(["a\U0001f69a"]))
    assert counts.field("n_tokens").to_pylist() == [5]


def test_edge_case_counts_match_reference(spark, piece_scores, independent_count):
    actual = collect_sorted(
        count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), piece_scores),
        "doc_id",
        "n_tokens",
    )
    assert actual == sort_null_safe(
        (doc_id, independent_count(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(make_documents_df(spark, []), piece_scores).isEmpty()


def test_report_matches_reference_and_approximates_bpe(
    spark, realistic, independent_count
):
    rows = read_stored_rows(realistic)
    actual = collect_sorted(token_counts(spark, realistic), "doc_id", "n_tokens")
    assert actual == sort_null_safe(
        (doc_id, independent_count(text)) for doc_id, text in rows
    )
    bpe_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(VOCABULARY_FILE))
    )
    bpe_total = sum(len(bpe_tokenizer.encode(text)) for _, text in rows)
    assert sum(count for _, count in actual) == pytest.approx(bpe_total, rel=0.03)
