"""Compute the Gram matrix of a tall sparse matrix in one pass, for repeated multiplication.

Each task sums the pairwise products of entries in the same row and writes out its partial sums.
These are never collected: multiplying by the Gram matrix is equivalent to multiplying by each
partial matrix and summing the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.files import ManagedFolder, join_path
from waybill.llm.tasks import configure_text_processing, split_batches, aggregate_array
from waybill.llm.words import (
    strings_from_buffer,
    expand_group_indices,
    to_utf8_buffer,
    prefix_sums,
)
from waybill.sources.datasets import write_unpartitioned
from waybill.workspace import get_shared_folder

# A sparse matrix in coordinate (COO) format: row indices, column indices and values.
CooEntries = tuple[np.ndarray, np.ndarray, np.ndarray]

# Products among the leading columns accumulate in a dense table; the rest use sort-based aggregation.
_TABLE_COLUMNS = 2560
_PRODUCTS_PER_BATCH = 2**18
_TEXT_BYTES_PER_BATCH = 1024**2
_ROWS_PER_BATCH = 128
_MATRIX_ROW_SCHEMA = "line bigint, entries binary"
_ENTRY_DTYPE = np.dtype([("partner", "<i4"), ("value", "<f4")])


def _iter_pairwise_products(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Iterator[CooEntries]:
    """For each k, yield the column of every row's k-th entry, the columns up to it, and the products.

    Diagonal terms are halved so that this lower triangle plus its transpose equals the full matrix.
    """
    row_sizes = np.bincount(rows)
    sort_order = np.argsort(rows << 32 | columns, kind="stable")
    starts_by_size_desc = prefix_sums(row_sizes)[np.argsort(-row_sizes)]
    shape = row_sizes.max(initial=0), len(row_sizes)
    padded_cols = np.empty(shape, np.int64)
    padded_values = np.empty(shape)
    for k in range(len(padded_cols)):
        num_rows = np.count_nonzero(row_sizes > k)
        entry_indices = sort_order[starts_by_size_desc[:num_rows] + k]
        padded_cols[k, :num_rows], padded_values[k, :num_rows] = (
            columns[entry_indices],
            values[entry_indices],
        )
        products = padded_values[: k + 1, :num_rows] * padded_values[k, :num_rows]
        products[k] /= 2
        yield padded_cols[k, :num_rows], padded_cols[: k + 1, :num_rows], products


def _to_row_batch(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack COO entries, which must be sorted by row, into one record per matrix row."""
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["partner"], entries["value"] = columns, values
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    packed = strings_from_buffer(
        entries.tobytes(), np.append(row_starts, len(rows)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch({"line": rows[row_starts], "entries": packed})


def _sum_buffered_products(
    buffer: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    pair_keys, products = map(np.concatenate, zip(*buffer))
    unique_keys, inverse_indices = np.unique(pair_keys, return_inverse=True)
    return _to_row_batch(
        *np.divmod(unique_keys, 2**32), np.bincount(inverse_indices, products)
    )


def _accumulate_lower_triangle(
    matrices: Iterable[CooEntries],
) -> Iterator[pa.RecordBatch]:
    """Sum all :func:`_iter_pairwise_products` in bounded memory. A row may span several records."""
    row_starts = prefix_sums(np.arange(1, _TABLE_COLUMNS + 1))
    table = np.zeros(row_starts[-1] + 1)
    buffer = []
    num_buffered = 0
    for matrix in matrices:
        for rows, columns, products in _iter_pairwise_products(*matrix):
            overflow = np.flatnonzero(rows >= _TABLE_COLUMNS)
            pair_keys = (rows[overflow] << 32 | columns[:, overflow]).ravel()
            buffer.append((pair_keys, products[:, overflow].ravel()))
            num_buffered += len(pair_keys)
            if num_buffered >= _PRODUCTS_PER_BATCH:
                yield _sum_buffered_products(buffer)
                buffer, num_buffered = [], 0
            flat_indices = row_starts.take(rows, mode="clip") + columns
            # Route already buffered products to a dummy slot, which is cheaper than filtering them out.
            flat_indices[:, overflow] = row_starts[-1]
            np.add.at(table, flat_indices.ravel(), products.ravel())
    if num_buffered:
        yield _sum_buffered_products(buffer)
    for first_row in range(0, _TABLE_COLUMNS, _ROWS_PER_BATCH):
        bounds = row_starts[first_row : first_row + _ROWS_PER_BATCH + 1]
        sums = table[bounds[0] : bounds[-1]]
        if len(nonzero := np.flatnonzero(sums)):
            rows, columns = expand_group_indices(np.diff(bounds))
            yield _to_row_batch(
                first_row + rows[nonzero], columns[nonzero], sums[nonzero]
            )


@contextmanager
def stored_gram(
    texts: DataFrame, cells_of: Callable[[pa.RecordBatch], CooEntries]
) -> Iterator[DataFrame]:
    """Materialize the Gram matrix of the rows ``cells_of`` builds from ``texts``; delete it on exit.

    ``cells_of`` must return COO entries sorted by row, without duplicates. Rows should be sparse.
    """
    spark = texts.sparkSession
    configure_text_processing(spark)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _accumulate_lower_triangle(
            map(cells_of, split_batches(batches, _TEXT_BYTES_PER_BATCH))
        )

    folder = ManagedFolder(spark, get_shared_folder(spark), "waybill-gram")
    try:
        yield write_unpartitioned(
            texts.mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA),
            join_path(folder.location, "rows"),
        )
    finally:
        folder.discard()


def multiply_gram(gram_df: DataFrame, factor: np.ndarray) -> np.ndarray:
    """Multiply a Gram matrix from :func:`stored_gram` by the dense matrix ``factor``."""
    broadcast_factor = gram_df.sparkSession.sparkContext.broadcast(factor)

    def accumulate_batch(product: np.ndarray, batch: pa.RecordBatch) -> None:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            batch_slice = batch[start : start + _ROWS_PER_BATCH]
            buffer, offsets = to_utf8_buffer(batch_slice["entries"])
            entries = np.frombuffer(buffer, _ENTRY_DTYPE)
            rows, local_rows = np.unique(
                batch_slice["line"].to_numpy(), return_inverse=True
            )
            column_mask = np.bincount(entries["partner"]) > 0
            columns = np.flatnonzero(column_mask)
            flat_indices = prefix_sums(column_mask)[entries["partner"]]
            flat_indices += np.repeat(
                local_rows * len(columns), np.diff(offsets) // _ENTRY_DTYPE.itemsize
            )
            sums = np.bincount(flat_indices, entries["value"], len(rows) * len(columns))
            block = sums.astype(np.float32).reshape(len(rows), len(columns))
            product[rows] += block @ broadcast_factor.value[columns]
            product[columns] += block.T @ broadcast_factor.value[rows]

    return aggregate_array(gram_df, accumulate_batch, factor.shape).astype(np.float32)
