"""Forecast daily shipment volume per warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.numbers import clamp, null_to_zero, ratio
from waybill.sources.tables import read_table
from waybill.workspace import materialize

FIRST_DAY = date(2026, 6, 15)

_HALF_LIFE_WEEKS = 2
_TREND_WEEKS = 8
_MAX_WEEKLY_GROWTH = 0.05
# Pseudo-count that smooths each warehouse's weekday distribution towards the network's.
_PRIOR_SHIPMENTS = 5_000


def _estimate_weekly_growth(daily: DataFrame) -> DataFrame:
    """Return one row with the network's recent weekly ``growth`` and the ``weeks`` of history.

    Growth is based on the median week-over-week change, which is robust to a single seasonal peak.
    """
    weekly = daily.groupBy("weeks_ago").agg(F.log(F.sum("count")).alias("size"))
    previous_week = weekly.select(
        (F.col("weeks_ago") - 1).alias("weeks_ago"), F.col("size").alias("was")
    )
    change = F.when(F.col("weeks_ago") < _TREND_WEEKS, F.col("size") - F.col("was"))
    # Shrink growth towards zero when there are few observations.
    growth = (
        null_to_zero(F.median(change))
        * F.count(change)
        / (F.count(change) + _TREND_WEEKS / 2)
    )
    return weekly.join(previous_week, "weeks_ago", "left").agg(
        clamp(growth, -_MAX_WEEKLY_GROWTH, _MAX_WEEKLY_GROWTH).alias("growth"),
        null_to_zero(F.max("weeks_ago") + 1).alias("weeks"),
    )


def forecast_volumes(
    shipments: DataFrame,
    warehouses: DataFrame,
    first_day: date = FIRST_DAY,
    days: int = 14,
) -> DataFrame:
    """Forecast each warehouse's daily shipments for ``days`` days starting at ``first_day``.

    The forecast is the warehouse's smoothed weekly volume, extrapolated at the network growth rate
    and multiplied by the weekday's share. Only shipments sent before ``first_day`` are used.
    """
    weeks_ago = F.floor((F.datediff(F.lit(first_day), "shipment_date") - 1) / 7)
    daily = materialize(
        shipments.filter(F.col("shipment_date") < first_day)
        .groupBy("warehouse_id", "shipment_date")
        .count()
        .withColumns({"weeks_ago": weeks_ago, "weekday": F.dayofweek("shipment_date")})
    )
    growth, history_weeks = _estimate_weekly_growth(daily).first()

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    # Normalize the weights to sum to 1 over the full history, including weeks with no shipments.
    weight = (
        F.pow(decay, "weeks_ago") * (1 - decay) / (1 - decay ** max(history_weeks, 1))
    )
    trend_adjusted_count = F.col("count") * F.exp(
        growth * F.least("weeks_ago", F.lit(_TREND_WEEKS))
    )
    levels = daily.groupBy("warehouse_id").agg(
        F.sum(weight * trend_adjusted_count).alias("level"),
        F.sum("count").alias("sent"),
    )
    weekday_counts = daily.groupBy("warehouse_id", "weekday").agg(
        F.sum("count").alias("sent_on_weekday")
    )
    network_share = ratio(F.sum("count"), daily.select(F.sum("count")).scalar())
    network_profile = daily.groupBy("weekday").agg(network_share.alias("network_share"))

    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
    share = (
        null_to_zero("sent_on_weekday") + _PRIOR_SHIPMENTS * F.col("network_share")
    ) / (F.col("sent") + _PRIOR_SHIPMENTS)
    weeks_ahead = 1 + F.floor(F.datediff("forecast_date", F.lit(first_day)) / 7)
    forecast = null_to_zero(
        F.round(F.col("level") * F.exp(growth * weeks_ahead) * share, 4)
    )
    return (
        warehouses.withColumn("forecast_date", F.explode(horizon))
        .withColumn("weekday", F.dayofweek("forecast_date"))
        .join(levels, "warehouse_id", "left")
        .join(weekday_counts, ["warehouse_id", "weekday"], "left")
        .join(network_profile, "weekday", "left")
        .select("warehouse_id", "forecast_date", forecast.alias("forecast_shipments"))
    )


def warehouse_volume_forecast(
    spark: SparkSession, source: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Forecast daily shipment volume per warehouse for the next two weeks."""
    warehouses = read_table(spark, source, "warehouses")
    return forecast_volumes(
        read_table(spark, source, "shipments"), warehouses, first_day
    )
