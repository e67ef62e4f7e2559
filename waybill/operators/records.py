"""Deduplicate and upsert versioned records.

Deduplication uses aggregations, so Spark combines heavily duplicated records before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import skew_safe_join


def get_latest_records(df: DataFrame, *keys: str, by: str | None) -> DataFrame:
    """Return the row with the highest ``by`` value for each combination of ``keys``.

    If there is no version column, ``by=None`` selects the greatest row, compared column by
    column, so the result is deterministic across reruns and task retries.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest_values = F.max(values) if by is None else F.max_by(values, by)
    latest_df = df.groupBy(*keys).agg(latest_values.alias("_winner"))
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def mark_superseded(df: DataFrame, key: str, by: str) -> DataFrame:
    """Deduplicate with ``copies``, flagging a row ``superseded`` if its key has a higher ``by``."""
    latest_versions_df = df.groupBy(key).agg(F.max(by).alias("_newest"))
    joined_df = skew_safe_join(
        deduplicate_with_counts(df), latest_versions_df, key, spread_by=by, like=df
    )
    is_superseded = F.coalesce(F.col(by) < F.col("_newest"), F.lit(False))
    return joined_df.select(*df.columns, "copies", is_superseded.alias("superseded"))


def upsert(stored: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``stored``. ``key`` must be unique in both inputs."""
    return stored.join(updates_df.select(key), key, "left_anti").unionByName(updates_df)
