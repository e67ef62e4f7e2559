"""Column expressions for the operation type and ingestion lag of CDC events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions import clock

MAX_LAG_HOURS = 24


def is_insert() -> Column:
    """Return whether the change event inserts a shipment."""
    return F.col("op") == "I"


def is_update() -> Column:
    """Return whether the change event updates a shipment."""
    return F.col("op") == "U"


def is_delete() -> Column:
    """Return whether the change event deletes a shipment. All others carry a full row image."""
    return F.col("op") == "D"


def lag_seconds() -> Column:
    """Return the signed ingestion lag in seconds, from ``changed_at`` to ``received_at``."""
    return clock.seconds_between("changed_at", "received_at")


def is_late_arriving() -> Column:
    """Return whether the ingestion lag exceeds ``MAX_LAG_HOURS``."""
    return lag_seconds() > MAX_LAG_HOURS * clock.SECONDS_PER_HOUR
