"""Exact totals and ratios. Monetary values stay decimal, and division by zero returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_TOTAL_TYPE = "decimal(22,2)"
WEIGHT_TOTAL_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total_cost(cost: Column | str = "shipping_cost") -> Column:
    """Sum costs or pre-aggregated cost subtotals."""
    return F.sum(cost).cast(COST_TOTAL_TYPE)


def total_weight(weight: Column | str = "package_weight_kg") -> Column:
    """Sum weights or pre-aggregated weight subtotals."""
    return F.sum(weight).cast(WEIGHT_TOTAL_TYPE)


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide an amount by a count, rounding once to 2 decimal places, half away from zero.

    Uses decimal division because ``avg`` rounds its intermediate result to 6 places and doubles
    cannot represent a half cent exactly.
    """
    quotient = F.try_divide(
        _to_column(numerator).cast(COST_TOTAL_TYPE),
        _to_column(denominator).cast("decimal(19,0)"),
    )
    return F.round(quotient, 2)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, to 2 decimal places. Not capped at 100."""
    return rounded_ratio(100 * _to_column(part), total).cast("decimal(22,2)")


def ceil_percent_of(count: Column, percent: int) -> Column:
    """Return ``percent`` percent of ``count``, rounded up to an integer."""
    return F.call_function("div", count * percent + 99, F.lit(100))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``. The value must not be null."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
