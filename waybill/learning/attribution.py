"""Attribute delivery delays to carrier, warehouse, destination and customer effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import ratio
from waybill.operators.checks import union_by_name
from waybill.operators.joins import skew_safe_join
from waybill.sources.tables import read_table
from waybill.workspace import materialize

# The factors that define a route, in update order. The customer factor is updated after these.
_ROUTE_FACTORS = {
    "carrier": "carrier_id",
    "warehouse": "warehouse_id",
    "destination": "destination_region",
}
_ROUTE_KEYS = tuple(_ROUTE_FACTORS.values())


def _partial_residual(factor: str, residual: Column) -> Column:
    """Return ``residual`` days net of the global mean and all route effects except ``factor``."""
    other_effects = sum(
        (F.col(name) for name in _ROUTE_FACTORS if name != factor), F.col("mean")
    )
    return residual - F.col("arrivals") * other_effects


def _sum_arrivals_and_delay() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("arrivals", "delay")]


def attribute_delays(
    shipments: DataFrame, iterations: int = 5, prior_rows: int = 10
) -> DataFrame:
    """Estimate each factor level's effect on delay, in days, using ``iterations`` of backfitting.

    Each factor's effects are set in turn to the mean partial residual, shrunk toward zero by a
    pseudo-count of ``prior_rows`` shipments. Route factors need only per-route totals. Customer
    cardinality is too high for that, so the customer-route totals are partitioned by customer once
    and each iteration reuses that partitioning.
    """
    customer_routes = (
        shipments.filter(delivery.has_arrived())
        .groupBy("customer_id", *_ROUTE_KEYS)
        .agg(
            F.count("*").alias("arrivals"), F.sum(delivery.delay_days()).alias("delay")
        )
        .repartition("customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )

    def fit_route_effects(routes: DataFrame) -> DataFrame:
        # Routes per carrier grow with the number of destinations, so aggregate each effect and
        # join it back instead of using a window.
        residual = F.col("delay") - F.col("customer_days")
        routes = materialized_routes = materialize(routes)
        for factor, key in _ROUTE_FACTORS.items():
            effect = F.sum(_partial_residual(factor, residual)) / (
                F.sum("arrivals") + prior_rows
            )
            effects = routes.groupBy(key).agg(effect.alias(factor))
            routes = skew_safe_join(
                routes.drop(factor),
                effects,
                key,
                spread_by=_ROUTE_KEYS[-1],
                like=materialized_routes,
            )
        return materialize(routes)

    def fit_customer_effects(routes: DataFrame) -> DataFrame:
        effects = routes.select(*_ROUTE_KEYS, "mean", *_ROUTE_FACTORS)
        joined = skew_safe_join(
            customer_routes, effects, _ROUTE_KEYS, spread_by="customer_id"
        )
        customer_window = Window.partitionBy("customer_id")
        residual_sum = F.sum(_partial_residual("customer", F.col("delay"))).over(
            customer_window
        )
        return joined.withColumn(
            "customer",
            residual_sum / (F.sum("arrivals").over(customer_window) + prior_rows),
        )

    try:
        mean_delay = (
            customer_routes.agg(ratio(F.sum("delay"), F.sum("arrivals"))).first()[0]
            or 0.0
        )
        initial_values = {
            "mean": mean_delay,
            "customer_days": 0.0,
            **dict.fromkeys(_ROUTE_FACTORS, 0.0),
        }
        route_totals = customer_routes.groupBy(*_ROUTE_KEYS).agg(
            *_sum_arrivals_and_delay()
        )
        routes = fit_route_effects(
            route_totals.withColumns(
                {name: F.lit(v) for name, v in initial_values.items()}
            )
        )
        customer_days = F.sum(F.col("arrivals") * F.col("customer")).alias(
            "customer_days"
        )
        for _ in range(iterations - 1):
            by_route = fit_customer_effects(routes).groupBy(
                *_ROUTE_KEYS, "mean", *_ROUTE_FACTORS
            )
            routes = fit_route_effects(
                by_route.agg(*_sum_arrivals_and_delay(), customer_days)
            )
        customer_effects = materialize(
            _summarize_factor_effects(
                fit_customer_effects(routes), "customer", "customer_id"
            )
        )
    finally:
        customer_routes.unpersist()
    return union_by_name(
        [
            *(
                _summarize_factor_effects(routes, *factor)
                for factor in _ROUTE_FACTORS.items()
            ),
            customer_effects,
        ]
    )


def _summarize_factor_effects(df: DataFrame, factor: str, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.sum("arrivals").alias("arrivals"), F.max(factor).alias("effect_days"))
        .select(
            F.lit(factor).alias("factor"),
            F.col(key).cast("string").alias("factor_value"),
            "arrivals",
            "effect_days",
        )
    )


def delay_driver_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the delay in days attributable to carrier, warehouse, destination and customer."""
    return attribute_delays(read_table(spark, source, "shipments"))
