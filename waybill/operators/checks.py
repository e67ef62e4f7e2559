"""Data quality checks that return counts. The calling job decides whether to fail on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from waybill.functions.numbers import null_to_zero


class ColumnRule(NamedTuple):
    """A row-level validation rule on a single column."""

    column: str
    name: str
    broken: Column


def not_null(column: str) -> ColumnRule:
    """Require a non-null value. Empty strings pass."""
    return ColumnRule(column, "not_null", F.col(column).isNull())


def max_length(column: str, max_code_points: int) -> ColumnRule:
    """Require a string length of at most ``max_code_points``, including spaces."""
    return ColumnRule(column, "max_length", F.length(column) > max_code_points)


def precision(column: str, data_type: DecimalType) -> ColumnRule:
    """Require the value to fit the decimal ``data_type`` without overflow."""
    return ColumnRule(
        column,
        "precision",
        F.abs(column) >= 10 ** (data_type.precision - data_type.scale),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_violations(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return ``column_name``, ``rule_name`` and ``failing_rows`` for each rule, in one pass."""
    results = (
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.broken).alias("failing_rows"),
        )
        for rule in rules
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def profile_key(df: DataFrame, column: str) -> DataFrame:
    """Return one row of null and duplicate counts for the candidate key ``column``.

    ``repeated_values`` counts the non-null values that occur more than once, and ``surplus_rows``
    counts their occurrences after the first. The row also has ``row_count`` and ``null_rows``.
    """
    count = F.col("count")
    is_null = F.col(column).isNull()
    value_counts = df.groupBy(column).count()
    return value_counts.agg(
        null_to_zero(F.sum(count)).alias("row_count"),
        null_to_zero(F.sum(F.when(is_null, count))).alias("null_rows"),
        F.count_if(~is_null & (count > 1)).alias("repeated_values"),
        null_to_zero(F.sum(F.when(~is_null, count - 1))).alias("surplus_rows"),
    )
