"""Helpers for mapping named conditions to labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its label if true, otherwise null."""
    return F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def is_false_or_null(condition: Column) -> Column:
    """Return whether ``condition`` is false or null."""
    return ~F.coalesce(condition, F.lit(False))
