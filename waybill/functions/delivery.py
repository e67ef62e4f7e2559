"""Row-level metrics and business rules over the standard shipment columns.

Day counts are signed, so an early delivery has a negative delay. On-time performance depends only
on the dates; the status is free text and is compared by exact match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values used by the source system.
DELIVERED = "Delivered"
IN_TRANSIT = "In Transit"
DELAYED = "Delayed"
CANCELLED = "Cancelled"


def has_arrived() -> Column:
    """Return whether the actual delivery date is not null."""
    return F.col("actual_delivery_date").isNotNull()


def delivery_days() -> Column:
    """Return the days from shipment to actual delivery, or null if not yet delivered."""
    return F.datediff("actual_delivery_date", "shipment_date")


def promised_days() -> Column:
    """Return the days from shipment to expected delivery."""
    return F.datediff("expected_delivery_date", "shipment_date")


def delay_days() -> Column:
    """Return the days from expected to actual delivery, or null if not yet delivered."""
    return F.datediff("actual_delivery_date", "expected_delivery_date")


def is_late() -> Column:
    """Return whether delivery was after the expected date, or null if either date is null."""
    return F.col("actual_delivery_date") > F.col("expected_delivery_date")


def on_time_flag() -> Column:
    """Return 1 if delivered by the expected date, 0 for any other delivery, null if undelivered."""
    return F.when(~is_late(), 1).when(has_arrived(), 0)


def has_status(*statuses: str) -> Column:
    """Return whether the status exactly matches one of ``statuses``."""
    return F.col("status").isin(*statuses)


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 otherwise; never null."""
    return F.when(condition, 1).otherwise(0)


def has_valid_weight() -> Column:
    """Return whether the weight is positive."""
    return F.col("package_weight_kg") > 0


def has_valid_cost() -> Column:
    """Return whether the cost is non-negative, or null if missing. Free shipments are valid."""
    return F.col("shipping_cost") >= 0


def has_valid_amounts() -> Column:
    """Return whether both weight and cost are valid for reporting."""
    return has_valid_weight() & has_valid_cost()


def cost_per_kg() -> Column:
    """Return cost divided by weight as a decimal, or null unless the weight is positive."""
    return F.when(
        has_valid_weight(), F.col("shipping_cost") / F.col("package_weight_kg")
    )


def month_start(date_col: str = "shipment_date") -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return F.trunc(date_col, "month")


def shipment_measures() -> dict[str, Column]:
    """Return the derived metric columns added to each shipment during processing."""
    return {
        "delivery_days": delivery_days(),
        "delay_days": delay_days(),
        "on_time_flag": on_time_flag(),
        "shipping_cost_per_kg": cost_per_kg(),
    }


def shipment_calendar() -> dict[str, Column]:
    """Return the year and month partition columns derived from the shipment date."""
    return {
        "shipment_year": F.year("shipment_date"),
        "shipment_month": F.month("shipment_date"),
    }
