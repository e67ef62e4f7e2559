"""Predict a shipment's transit time and late-delivery risk as of its ship date.

Both predictions use one model of the delay relative to the promised date. A regression estimates
the effects of carrier, warehouse, weekday, weight and promise type. Its residuals are explained by
destination, lane and route effects, and then by a customer effect. These groups have unbounded
cardinality, so their effects are stored in tables and joined.

Delays are not clipped. Instead, each stage down-weights shipments with large residuals, so an
outlier such as a lost parcel has little influence while a consistently late lane is still learned.
The model trains only on shipments sent and delivered before the cutoff, and never uses the status.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import null_to_zero, ratio
from waybill.learning.fitting import (
    PRIOR_ROWS,
    fit_additive,
    fit_logistic,
    predict_probability,
)
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join, join_in_blocks
from waybill.plans.enrichment import join_dimension_attributes
from waybill.sources.tables import Star, read_star
from waybill.workspace import run_concurrently, materialize

CUTOFF = date(2026, 6, 1)

_FACTORS = ("carrier_name", "known_warehouse", "weekday", "heft", "promise")
# Each prefix of these keys is a grouping level with its own effect: destination, lane and route.
_ROUTE_KEYS = ("destination_region", "warehouse_id", "carrier_id")
# A group's mean residual is applied only if it is more than this many standard errors from zero.
_MIN_Z_SCORE = 3
# The residual, in days, beyond which a shipment is substantially down-weighted.
_OUTLIER_DAYS = 6


def _build_features(star: Star) -> DataFrame:
    """Return the shipments with the model's features, all of which are known on the ship date."""
    is_same_region = F.col("warehouse_region").eqNullSafe(F.col("destination_region"))
    # Short promises get one bucket per day; longer ones share progressively wider buckets.
    promised_days_bucket = F.round(8 * F.asinh(delivery.promised_days()))
    return join_dimension_attributes(
        star, ("carrier_name", "warehouse_region", "service_level")
    ).withColumns(
        {
            "known_warehouse": F.when(
                F.isnotnull("warehouse_region"), F.col("warehouse_id")
            ),
            "weekday": F.dayofweek("shipment_date"),
            "heft": F.floor(F.log2(F.greatest("package_weight_kg", F.lit(1)))),
            "promise": F.concat_ws(
                "/", "service_level", is_same_region, promised_days_bucket
            ),
        }
    )


def _exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum ``value`` as decimals so that scores do not depend on row order."""
    total = F.sum(value.cast("decimal(28,5)"))
    return (total.over(window) if window else total).cast("double")


def _robust_weight(residual: Column) -> Column:
    return 1 / F.hypot(residual / _OUTLIER_DAYS, F.lit(1))


def _estimate_route_effects(
    label_counts: DataFrame, base_prediction: Column
) -> DataFrame:
    """Estimate each route's ``route_effect``, a correction in days to ``base_prediction``.

    Each grouping level adds the weighted mean of its remaining residuals, if that mean is
    statistically significant.
    """
    residual = F.col("label") - base_prediction
    weight = _robust_weight(residual)
    weighted_residual = _robust_weight(residual) * residual
    terms = {"trust": weight, "pull": weighted_residual}
    terms |= {
        "trust_squared": weight**2,
        "product": weight * weighted_residual,
        "pull_squared": weighted_residual**2,
    }
    totals = (
        _exact_sum(F.col("count") * value).alias(name) for name, value in terms.items()
    )
    routes = label_counts.groupBy(*_ROUTE_KEYS).agg(
        *totals, F.lit(0.0).alias("route_effect")
    )

    effect = F.col("route_effect")
    remaining_residual = F.col("pull") - effect * F.col("trust")
    remaining_sum_squares = (
        F.col("pull_squared")
        - 2 * effect * F.col("product")
        + effect**2 * F.col("trust_squared")
    )
    for prefix_length in range(1, len(_ROUTE_KEYS) + 1):
        group_window = Window.partitionBy(*_ROUTE_KEYS[:prefix_length])
        residual_sum, sum_squares, weight_sum = (
            _exact_sum(v, group_window)
            for v in (remaining_residual, remaining_sum_squares, F.col("trust"))
        )
        significant_mean = F.when(
            residual_sum * residual_sum > _MIN_Z_SCORE**2 * sum_squares,
            ratio(residual_sum, weight_sum),
        )
        routes = routes.withColumn(
            "route_effect", effect + null_to_zero(significant_mean)
        )
    return materialize(routes.select(*_ROUTE_KEYS, effect).filter(effect != 0))


def _customer_history_contributions() -> dict[str, Column]:
    """Return the weighted residual and weight that a training row adds to its customer's totals."""
    residual = delivery.delay_days() - F.col("typical_delay")
    return {
        "excess": _robust_weight(residual) * residual,
        "seen": _robust_weight(residual),
    }


class DelayModel(NamedTuple):
    """A fitted delay model with its training (``past``) and scoring (``new``) shipments.

    Both sets, split at the cutoff, include ``typical_delay``. ``customers`` holds each customer's
    residual totals relative to that prediction.
    """

    customers: DataFrame
    blocks: BlockPartitioner
    past: DataFrame
    new: DataFrame

    @classmethod
    def fit(cls, star: Star, cutoff: date) -> DelayModel:
        """Fit the model on shipments that were sent and delivered before ``cutoff``."""
        features = _build_features(star)
        delay = delivery.delay_days()
        sent_before_cutoff = F.col("shipment_date") < cutoff
        is_training_row = sent_before_cutoff & (F.col("actual_delivery_date") < cutoff)
        label_counts = (
            features.filter(is_training_row)
            .groupBy(*_FACTORS, *_ROUTE_KEYS, delay.alias("label"))
            .count()
        )
        label_counts, partitioner = run_concurrently(
            features.sparkSession,
            partial(materialize, label_counts),
            partial(
                BlockPartitioner.plan, star.shipments, ["customer_id"], ["shipment_id"]
            ),
        )
        weighted = label_counts.withColumn(
            "weight", F.col("count") * _robust_weight(F.col("label"))
        )
        base_prediction = fit_additive(weighted, _FACTORS)
        route_effects = _estimate_route_effects(label_counts, base_prediction)
        with_route_effects = skew_safe_join(
            features,
            route_effects,
            _ROUTE_KEYS,
            spread_by="shipment_id",
            like=star.shipments,
        )
        predictions = with_route_effects.withColumn(
            "typical_delay", base_prediction + null_to_zero("route_effect")
        )
        training_rows = predictions.filter(is_training_row)
        totals = (
            _exact_sum(contribution).alias(name)
            for name, contribution in _customer_history_contributions().items()
        )
        customer_totals = training_rows.groupBy("customer_id").agg(*totals)
        return cls(
            materialize(customer_totals),
            partitioner,
            training_rows,
            predictions.filter(~sent_before_cutoff),
        )

    def _with_expected_delay(
        self, rows: DataFrame, excess: Column, seen: Column
    ) -> DataFrame:
        joined = join_in_blocks(rows, self.customers, self.blocks)
        customer_effect = null_to_zero(excess / (seen + PRIOR_ROWS))
        return joined.withColumn(
            "expected_delay", F.col("typical_delay") + customer_effect
        )

    def forecast(self) -> DataFrame:
        """Return the new shipments with their ``expected_delay`` in days."""
        return self._with_expected_delay(self.new, F.col("excess"), F.col("seen"))

    def hindcast(self) -> DataFrame:
        """Predict ``expected_delay`` for the training rows, using leave-one-out customer effects."""
        leave_one_out = {
            name: F.col(name) - contribution
            for name, contribution in _customer_history_contributions().items()
        }
        return self._with_expected_delay(self.past, **leave_one_out)


def score_lateness(star: Star, cutoff: date = CUTOFF) -> DataFrame:
    """Predict the probability of late delivery for each shipment sent on or after ``cutoff``.

    A logistic regression fitted on the training rows calibrates expected delay to a probability.
    """
    model = DelayModel.fit(star, cutoff)
    coefficients = fit_logistic(
        model.hindcast(), [F.round("expected_delay", 1)], delivery.is_late()
    )
    late_probability = predict_probability(coefficients, [F.col("expected_delay")])
    return model.forecast().select(
        "shipment_id", late_probability.alias("late_probability")
    )


def predict_transit(star: Star, cutoff: date = CUTOFF) -> DataFrame:
    """Return promised and predicted transit days for each shipment sent on or after ``cutoff``."""
    predicted_days = F.greatest(
        delivery.promised_days() + F.col("expected_delay"), F.lit(0.0)
    )
    return (
        DelayModel.fit(star, cutoff)
        .forecast()
        .select(
            "shipment_id",
            delivery.promised_days().alias("promised_days"),
            predicted_days.alias("predicted_days"),
        )
    )


def late_delivery_risk(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score each new shipment's late-delivery risk based on past deliveries."""
    return score_lateness(read_star(spark, source), cutoff)


def transit_days_prediction(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new shipment's transit days by adding its expected delay to the promised days."""
    return predict_transit(read_star(spark, source), cutoff)
