"""Skew-safe window functions over groups of any size.

Each block of a group (see :mod:`waybill.operators.blocks`) is windowed independently. A second,
narrow pass over the hot groups aggregates every block to one summary row, and a window over
those few rows computes each block's carry-in from the other blocks in its group. The input rows
are shuffled once, as with a plain window, and the results are identical.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.operators.blocks import BlockPartitioner


class BlockWindowFunction(NamedTuple):
    """A window function split into the four steps needed to compute it block by block."""

    within_block: Callable[[WindowSpec], Column]
    summarize_block: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return F.coalesce(own + inherited, own, inherited)


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing adjacent row."""
    return F.struct((F.col(value) if isinstance(value, str) else value).alias("value"))


def _coalesce_and_unwrap(own: Column, inherited: Column) -> Column:
    return F.coalesce(own, inherited)["value"]


def row_number() -> BlockWindowFunction:
    """Compute the 1-based row number within the group, as a bigint."""
    return BlockWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        lambda sort_key: F.count("*"),
        lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        _null_safe_add,
    )


def running_sum(value: Column | str) -> BlockWindowFunction:
    """Compute the sum of ``value`` up to and including the current row."""
    return BlockWindowFunction(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_rows(window)),
        _null_safe_add,
    )


def lag(value: Column | str) -> BlockWindowFunction:
    """Get ``value`` from the previous row, or null for the first row."""
    return BlockWindowFunction(
        lambda window: F.lag(_wrap_in_struct(value)).over(window),
        lambda sort_key: F.max_by(_wrap_in_struct(value), sort_key),
        lambda summary, window: F.lag(summary).over(window),
        _coalesce_and_unwrap,
    )


def lead(value: Column | str) -> BlockWindowFunction:
    """Get ``value`` from the next row, or null for the last row."""
    return BlockWindowFunction(
        lambda window: F.lead(_wrap_in_struct(value)).over(window),
        lambda sort_key: F.min_by(_wrap_in_struct(value), sort_key),
        lambda summary, window: F.lead(summary).over(window),
        _coalesce_and_unwrap,
    )


def preceding_max(value: Column | str) -> BlockWindowFunction:
    """Compute the maximum non-null ``value`` over all preceding rows."""
    return BlockWindowFunction(
        lambda window: F.max(value).over(_preceding_rows(window)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_rows(window)),
        F.greatest,
    )


def _compute_block_carry_in(
    labelled_df: DataFrame,
    partitioner: BlockPartitioner,
    window_funcs: dict[str, BlockWindowFunction],
) -> DataFrame:
    """Return one row per block of a hot group, with its carry-in for each window function."""
    sort_key = F.struct(*partitioner.order)
    summary_exprs = (
        func.summarize_block(sort_key).alias(f"_from_{name}")
        for name, func in window_funcs.items()
    )
    summaries_df = (
        labelled_df.filter(partitioner.is_hot())
        .groupBy(
            *(
                F.col(name).alias(f"_of_{name}")
                for name in (*partitioner.keys, partitioner.column)
            )
        )
        .agg(F.max(partitioner.fingerprint).alias("_group"), *summary_exprs)
    )
    # Partition by fingerprint to avoid Spark's single-partition warning when there are no keys.
    summary_window = Window.partitionBy(
        "_group", *(f"_of_{key}" for key in partitioner.keys)
    )
    summary_window = summary_window.orderBy(f"_of_{partitioner.column}")
    return summaries_df.withColumns(
        {
            f"_from_{name}": func.inherit(F.col(f"_from_{name}"), summary_window)
            for name, func in window_funcs.items()
        }
    )


def scan(
    rows: DataFrame, partitioner: BlockPartitioner, **window_funcs: BlockWindowFunction
) -> DataFrame:
    """Add one column per window function, using the partitioner's keys and sort order.

    The sort order must have no ties within a group. Rows that already have a block label keep
    it, so a later step on the same blocks needs no additional shuffle.
    """
    labelled_df = partitioner.label(rows)
    block_keys = (*partitioner.keys, partitioner.column)
    window = Window.partitionBy(*block_keys).orderBy(*partitioner.order)
    windowed_df = labelled_df.withColumns(
        {
            f"_own_{name}": func.within_block(window)
            for name, func in window_funcs.items()
        }
    )

    if partitioner.hot:
        # Safe to broadcast: at most two rows per block boundary, regardless of table size.
        carry_in_df = F.broadcast(
            _compute_block_carry_in(labelled_df, partitioner, window_funcs)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in block_keys
        ]
        windowed_df = windowed_df.join(carry_in_df, join_condition, "left")
    else:
        windowed_df = windowed_df.withColumns(
            {f"_from_{name}": F.lit(None) for name in window_funcs}
        )

    result_columns = (
        func.combine(F.col(f"_own_{name}"), F.col(f"_from_{name}")).alias(name)
        for name, func in window_funcs.items()
    )
    return windowed_df.select(*rows.columns, *result_columns)
