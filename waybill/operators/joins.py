"""Joins from a large DataFrame to a table that may be small or may grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.blocks import BlockPartitioner
from waybill.operators.sizes import can_broadcast

# Log2 of the number of 64-bit words in the Bloom filter; only non-zero words are broadcast. The
# false positive rate is about 2% at 25 million keys, and rises gradually beyond that.
_SIEVE_WORD_BITS = 22


def join_in_blocks(
    rows: DataFrame, table: DataFrame, partitioner: BlockPartitioner, how: str = "left"
) -> DataFrame:
    """Join on ``partitioner.keys``, plus the block id unless ``table`` can be broadcast.

    After a scan over the same block-partitioned rows, this join reuses the scan's shuffle.
    """
    if can_broadcast(table):
        return rows.join(table, list(partitioner.keys), how)
    joined = partitioner.scatter(rows).join(
        partitioner.replicate(table), [*partitioner.keys, partitioner.column], how
    )
    return (
        joined
        if partitioner.column in rows.columns
        else joined.drop(partitioner.column)
    )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` (left, inner, semi or anti), salting hot keys to avoid skew.

    Spark broadcasts ``table`` if it is small enough. Otherwise the hot keys in ``rows`` are salted
    with a hash of the ``spread_by`` column, and only the matching rows of ``table`` are replicated.
    Pass ``like`` to sample the hot keys from a DataFrame that is cheaper to read than ``rows``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if rows.isStreaming or can_broadcast(table):
        return rows.join(table, join_keys, how)
    partitioner = BlockPartitioner.plan(
        rows if like is None else like, join_keys, [spread_by]
    )
    return join_in_blocks(rows, table, partitioner, how)


def _join_key_filter(
    table: DataFrame, wanted: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = F.xxhash64(F.col(key).try_cast(table.schema[key].dataType))
    word_index = F.shiftrightunsigned(key_hash, 64 - _SIEVE_WORD_BITS)

    def bit_mask(hash_index: int) -> Column:
        bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    mask = bit_mask(0).bitwiseOR(bit_mask(1)).bitwiseOR(bit_mask(2))
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, how)


def sift(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter a large ``table`` with a Bloom filter before a shuffle join with ``wanted``.

    Every row whose ``key`` occurs in ``wanted`` is kept. False positives are possible, so an exact
    join must follow. The filter has a fixed maximum size, regardless of the number of keys.
    """
    return _join_key_filter(table, wanted, key, "left_semi")


def rows_rejected_by_key_filter(
    table: DataFrame, wanted: DataFrame, key: str
) -> DataFrame:
    """Return the rows that :func:`sift` drops. Their ``key`` is definitely not in ``wanted``."""
    return _join_key_filter(table, wanted, key, "left_anti")
