"""Test the distributed SVD against a dense SVD, and leak detection against a brute-force search.

The benchmark questions are synthetic.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_sorted,
    make_documents_df,
    replace_random_words,
    sort_null_safe,
    prose,
    read_stored_rows,
)
from waybill.llm.decontamination import (
    LeakSearchConfig,
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
)
from waybill.llm.latent import (
    CorpusFrequencies,
    LatentIndex,
    Passages,
    randomised_svd,
    lookup_term_indices,
)
from waybill.llm.subsequences import SubsequenceMatcher


def make_benchmark_df(spark, items):
    rows = [
        (item_id, item, None) if isinstance(item, str) else item
        for item_id, item in enumerate(items)
    ]
    return spark.createDataFrame(
        rows, "item_id bigint, text string, answer string"
    ).coalesce(1)


def reference_lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


@settings(deadline=None)
@given(st.text("abc", max_size=20), st.text("abcd", max_size=50), st.integers(1, 30))
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words, width):
    matcher = SubsequenceMatcher(pattern)
    assert matcher.common(words) == reference_lcs_length(pattern, words)
    lcs_length, span = matcher.best_span(words, width, at_least=0)
    assert (
        lcs_length == reference_lcs_length(pattern, words[span.start : span.stop])
        and len(span) <= width * 9 / 8
    )
    assert all(
        lcs_length >= matcher.common(words[start : start + width])
        for start in range(len(words))
    )


def test_distributed_svd_finds_leading_singular_values(spark):
    topics = [prose(seed, 30) for seed in range(6)]
    texts = [replace_random_words(topics[seed % 6], seed, 2) for seed in range(300)]
    docs = make_documents_df(spark, texts).select("text", F.lit(1.0).alias("weight"))
    frequencies = CorpusFrequencies.count(docs)
    passages = Passages.of(pa.array(texts))
    rows, codes, values, norms = frequencies.weigh(passages)
    dense = np.zeros((len(texts), len(passages.words.distinct)))
    dense[rows, codes] = values / norms[rows]
    _, expected_values, right_vectors = np.linalg.svd(dense, full_matrices=False)

    singular_values, basis = randomised_svd(
        docs, frequencies, passages.words.distinct, rank=6
    )
    assert frequencies.passages == 300 and singular_values == pytest.approx(
        expected_values[:6], rel=0.01
    )
    assert np.linalg.norm(right_vectors[:6] @ basis, axis=1) == pytest.approx(
        np.ones(6), abs=0.01
    )


def test_svd_is_fitted_on_every_passage_of_large_corpus(spark, monkeypatch):
    item = prose(9000, 30)
    texts = [prose(seed, 1000) for seed in range(700)]
    svd_results = []

    def svd_spy(*args):
        svd_results.append(randomised_svd(*args))
        return svd_results[-1]

    monkeypatch.setattr("waybill.llm.latent.randomised_svd", svd_spy)
    docs = make_documents_df(spark, texts)
    find_leaks(docs, make_benchmark_df(spark, [item]))
    frequencies = CorpusFrequencies.count(docs)
    terms = Passages.of(pa.array([item])).words.distinct

    def compute_mean_gram(input_texts: list[str]) -> np.ndarray:
        passages = Passages.of(pa.array(input_texts))
        rows, codes, values, norms = frequencies.weigh(passages)
        dense = np.zeros((len(norms), len(terms) + 1))
        dense[rows, lookup_term_indices(passages.words.distinct, terms)[codes]] = (
            values / norms[rows]
        )
        return dense[:, :-1].T @ dense[:, :-1] / len(norms)

    ((singular_values, basis),) = svd_results
    expected = compute_mean_gram(texts) + compute_mean_gram([item])
    assert frequencies.passages == 43_400
    assert basis * singular_values**2 @ basis.T == pytest.approx(expected, abs=2e-6)


def paraphrase(text: str, rng: random.Random) -> str:
    """Replace a fifth of the words, delete one and insert two."""
    words = replace_random_words(
        text, rng.getrandbits(32), len(text.split()) // 5
    ).split()
    del words[rng.randrange(len(words))]
    words.insert(rng.randrange(len(words)), "quite indeed")
    return " ".join(words)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(rank=48, block_words=3000)],
    ids=repr,
)
def test_finds_copies_and_paraphrases_with_high_recall_against_brute_force(
    spark, search
):
    rng = random.Random(0)
    items = [prose(seed, rng.randint(15, 60)) for seed in range(1000, 1120)]
    injected_texts = [
        *items[:30],
        *(paraphrase(item, rng) for item in items[30:100]),
        *[""] * 100,
    ]
    texts = [
        f"{prose(i, rng.randint(0, 90))} {injected} {prose(-i, 60)}"
        for i, injected in enumerate(injected_texts)
    ]
    brute_force_pairs = set()
    for item_id, words in enumerate(map(str.split, items)):
        matcher = SubsequenceMatcher(words)
        min_words = search.words_needed(len(words), False)
        for doc_id, text in enumerate(texts):
            if (
                matcher.best_span(text.split(), len(words) * 3 // 2, min_words)[0]
                >= min_words
            ):
                brute_force_pairs.add((doc_id, item_id))

    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), search
    )
    actual_pairs = set(collect_sorted(leaks_df, "doc_id", "item_id"))
    assert brute_force_pairs == {(i, i) for i in range(100)} >= actual_pairs
    assert actual_pairs >= {(i, i) for i in range(30)} and len(actual_pairs) >= 97


def test_false_positive_rate_is_low_when_benchmark_size_far_exceeds_rank(spark):
    items = [prose(seed, 32) for seed in range(1000, 3000)]
    texts = list(map(prose, range(300)))
    docs = make_documents_df(spark, texts)
    frequencies = CorpusFrequencies.count(docs)
    index = LatentIndex.build(pa.array(items), docs, frequencies, rank=256)
    self_matches = index.search(Passages.of(pa.array(items)), min_cosine=0.9)
    assert list(self_matches) == [
        (i, i, pytest.approx(1, abs=1e-4)) for i in range(len(items))
    ]

    passages = Passages.of(pa.array(texts))
    rows, codes, counts = passages.term_counts()
    vectors = np.zeros((len(passages.first), 256))
    term_indices = lookup_term_indices(passages.words.distinct, index.terms)[codes]
    np.add.at(vectors, rows, counts[:, None] * index.embedding[term_indices])
    cosines = vectors @ index.probes.T / frequencies.weigh(passages)[-1][:, None]
    assert (cosines > LeakSearchConfig.min_cosine).mean() < 1e-3


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which river did the seven glass blowers of tarn cross before the long winter set in"
    loose_paraphrase = (
        "Which stream had seven glass blowers from Tarn to cross before winter set in?"
    )
    texts = [
        f"{loose_paraphrase} It was the Upper Mell.",
        f"{loose_paraphrase} Nobody knows.",
        "The Upper Mell is wide.",
    ]
    docs = make_documents_df(spark, [*texts, *map(prose, range(50))])
    leaks_df = find_leaks(docs, make_benchmark_df(spark, [(7, question, "Upper Mell")]))
    assert collect_sorted(
        leaks_df, "doc_id", "item_id", "common_words", "answer_found"
    ) == [(0, 7, 10, True)]


def test_drops_only_contaminated_rows_with_edge_case_inputs(spark, without_broadcasts):
    item, long_item = prose(77, 20), prose(78, 1000)
    items = [
        (1, item, None),
        (1, item, None),
        (None, long_item, ""),
        (2, None, None),
        (3, "One", ""),
    ]
    contaminated_rows = [
        (8, item.upper().replace(" ", ",\n")),
        (None, f"{prose(5, 20_000)} {item}"),
        (30, " ".join(long_item.split()[400:800])),
        *[(31, f"{prose(4)} {item}")] * 12,
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert (
        collect_sorted(clean_df, "doc_id", "text") == sort_null_safe(EDGE_CASE_ROWS)
        and clean_df.columns == docs.columns
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert drop_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [prose(1)])
    ).isEmpty()
    empty_benchmark_df = make_benchmark_df(spark, []).drop("answer")
    assert (
        drop_contaminated(
            make_documents_df(spark, [prose(1)]), empty_benchmark_df
        ).count()
        == 1
    )


def test_report_flags_documents_containing_benchmark_items(spark, realistic):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize_text(text)
        for (text,) in read_stored_rows(realistic, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text)) for doc_id, text in read_stored_rows(realistic)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    actual = collect_sorted(
        benchmark_contamination(spark, realistic), "doc_id", "contaminated"
    )
    assert actual == sort_null_safe(expected) and any(
        is_contaminated for _, is_contaminated in actual
    )
