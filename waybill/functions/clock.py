"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and give wrong
results around daylight saving time transitions. These expressions are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def date_of(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(timestamp_col).cast("date")


def start_of_day(date: Column) -> Column:
    """Return midnight at the start of ``date`` as a ``timestamp_ntz``."""
    return date.cast("timestamp_ntz")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(date_of(timestamp_col)) + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of seconds from ``start`` to ``end`` as an exact decimal."""
    start, end = (
        F.col(value) if isinstance(value, str) else value for value in (start, end)
    )
    return (end - start).cast("decimal(20,6)")
