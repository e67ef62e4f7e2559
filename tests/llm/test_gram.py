"""Test the stored Gram matrix against a dense NumPy reference."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.texts import make_documents_df
from waybill.llm.gram import multiply_gram, stored_gram


@pytest.mark.parametrize(("height", "width"), [(0, 40), (300, 40), (9000, 20_000)])
def test_gram_product_matches_reference_for_any_column_count(spark, height, width):
    def make_sparse_row(row_index: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(row_index)
        return rng.choice(width, row_index % 33, replace=False), rng.random(
            row_index % 33
        )

    def to_coo_entries(batch):
        columns, values = zip(
            *(make_sparse_row(int(text)) for text in batch["text"].to_pylist())
        )
        rows = np.repeat(np.arange(len(batch)), list(map(len, columns)))
        return rows, np.concatenate(columns), np.concatenate(values)

    factor = np.random.default_rng(0).random((width, 3), np.float32)
    expected = np.zeros(factor.shape)
    for columns, values in map(make_sparse_row, range(height)):
        expected[columns] += np.outer(values, values) @ factor[columns]

    texts_df = make_documents_df(spark, map(str, range(height)), parts=2).select("text")
    with stored_gram(texts_df, to_coo_entries) as gram:
        np.testing.assert_allclose(multiply_gram(gram, factor), expected, rtol=1e-5)
