"""Tests for word tokenization, batch slicing and array aggregation across tasks."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_documents_df
from waybill.llm.tasks import iter_text_slices, aggregate_array
from waybill.llm.words import tokenize_words, split_on_whitespace


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c é")), st.integers(0, 2))
def test_splits_only_on_ascii_whitespace(texts, slice_start):
    words, offsets = split_on_whitespace(pa.array(texts, pa.string())[slice_start:])
    actual = [
        words[start:stop].to_pylist() for start, stop in itertools.pairwise(offsets)
    ]
    assert actual == [
        re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts[slice_start:]
    ]


def test_tokenize_words_ignores_case_and_punctuation_in_any_script():
    words = tokenize_words(pa.array(["“Ärger”—IT'S a_1", "", "日本語。"]))
    assert (
        words.distinct.take(words.codes).to_pylist()
        == "ärger it s a 1 日 本 語".split()
    )
    assert words.bounds.tolist() == [0, 5, 5, 8]


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["a" * size for size in (3, 3, 3, 50, 0, 0, 4)])
    assert [(part.start, part.stop) for part in iter_text_slices(texts, 5)] == [
        (0, 2),
        (2, 3),
        (3, 7),
    ]


def test_aggregate_array_sums_across_tasks(spark):
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(acc, (batch["doc_id"].to_numpy() % 2, -1), 1)

    total = aggregate_array(
        make_documents_df(spark, ["a"] * 9).select("doc_id", "text"),
        accumulate,
        (2, 5000),
    )
    assert total[:, -1].tolist() == [5, 4] and total.sum() == 9
