"""Rank shipments by a combined anomaly score over weight, cost, lane and transit time.

Each feature gets a *surprisal*: roughly the negative log-likelihood of the shipment relative to a
typical one. Surprisals share a scale, so when summed, several mild anomalies can outrank a single
larger one.

* Weight and lane are compared with the customer's *other* shipments (leave-one-out). For customers
  with little history, the estimates shrink toward the global ones, so a customer is not flagged
  just for being new.
* Cost is compared with the carrier's charges for similar weights, and transit time with the
  carrier's times on the same lane. These baselines use quantiles, which are robust to the outliers
  being detected.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.conditions import first_matching_label
from waybill.functions.numbers import null_to_zero, ratio
from waybill.operators import ordered
from waybill.operators.blocks import BlockPartitioner
from waybill.operators.joins import skew_safe_join
from waybill.reports.lanes import LANE_KEYS
from waybill.sources.tables import read_table
from waybill.workspace import run_concurrently, materialize

# Pseudo-counts, in shipments, that shrink each group's estimates toward the global ones.
_SPREAD_PRIOR_WEIGHT = 10
_LANE_PRIOR_WEIGHT = 10
# Deviations are scored with a Student's t distribution, whose heavy tails keep one extreme feature
# from dominating the others.
_DEGREES_OF_FREEDOM = 6
# Lower bound on a baseline's standard deviation, in _log_bucket units (about 1% each).
_MIN_SPREAD = 5.0
_INTERDECILE_RANGE_IN_SIGMAS = 2 * NormalDist().inv_cdf(0.9)


class _Baseline(NamedTuple):
    """Baseline statistics per ``keys``, and the surprisal of a shipment joined to them."""

    keys: Sequence[str]
    table: DataFrame
    surprise: Column


def _log_bucket(value: Column) -> Column:
    """Bucket ``value`` in steps of about 1%, using asinh to support zero and negative values."""
    return F.floor(100 * F.asinh(value))


def _student_t_surprisal(deviation: Column, variance: Column) -> Column:
    z_squared = deviation * deviation / F.greatest(variance, F.lit(_MIN_SPREAD**2))
    return null_to_zero(
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(z_squared / _DEGREES_OF_FREEDOM)
    )


def _build_peer_baseline(
    df: DataFrame, keys: Sequence[str], value: Column
) -> _Baseline:
    """Estimate the median and spread of ``value`` per ``keys`` from its histogram."""
    group_window = Window.partitionBy(*keys)
    cumulative_share = F.sum("count").over(group_window.orderBy("value")) / F.sum(
        "count"
    ).over(group_window)
    p10, median, p90 = (
        F.min(F.when(F.col("share") >= quantile, F.col("value")))
        for quantile in (0.1, 0.5, 0.9)
    )
    peer_count = F.sum("count")
    robust_stddev = (p90 - p10) / _INTERDECILE_RANGE_IN_SIGMAS
    group_stats = materialize(
        df.groupBy(*keys, value.alias("value"))
        .count()
        .filter(F.col("value").isNotNull())
        .withColumn("share", cumulative_share)
        .groupBy(*keys)
        .agg(
            median.alias("median"),
            peer_count.alias("peers"),
            (peer_count * robust_stddev**2).alias("scatter"),
        )
    )
    pooled_variance = (
        group_stats.agg(ratio(F.sum("scatter"), F.sum("peers"))).first()[0] or 0.0
    )
    prior_sum_sq_dev = round(_SPREAD_PRIOR_WEIGHT * pooled_variance)
    variance = (F.col("scatter") + prior_sum_sq_dev) / (
        F.col("peers") + _SPREAD_PRIOR_WEIGHT
    )
    return _Baseline(
        keys, group_stats, _student_t_surprisal(value - F.col("median"), variance)
    )


def _build_customer_profiles(df: DataFrame) -> DataFrame:
    """Compute ``rarity`` per customer and lane, plus the customer's overall weight moments."""
    customer_window = Window.partitionBy("customer_id")
    lane_totals = materialize(
        df.groupBy(*LANE_KEYS).agg(F.count("*").alias("lane_total"))
    )
    weight = F.col("weight")
    moments = {
        "sent": F.count("*"),
        "total": F.sum(weight),
        "squares": F.sum(weight * weight),
    }
    customer_lanes = (
        df.groupBy("customer_id", *LANE_KEYS)
        .agg(
            F.count("*").alias("on_lane"),
            *(m.alias(name) for name, m in moments.items()),
        )
        .withColumns(
            {name: F.sum(name).over(customer_window).cast("double") for name in moments}
        )
    )
    lane_prior = F.col("lane_total") / lane_totals.select(F.sum("lane_total")).scalar()
    likelihood = ratio(
        F.col("on_lane") - 1 + _LANE_PRIOR_WEIGHT * lane_prior,
        F.col("sent") - 1 + _LANE_PRIOR_WEIGHT,
    )
    with_totals = skew_safe_join(
        customer_lanes, lane_totals, LANE_KEYS, spread_by="customer_id", like=df
    )
    return materialize(with_totals.withColumn("rarity", -F.log(likelihood)))


def _customer_profile_surprisals(profiles: DataFrame) -> dict[str, Column]:
    """Return weight and lane surprisals for shipments joined to :func:`_build_customer_profiles`."""
    count, total, sum_squares, weight = map(
        F.col, ("sent", "total", "squares", "weight")
    )

    def shipment_weighted_mean(value: Column) -> Column:
        return ratio(F.sum(F.col("on_lane") * value), F.sum("on_lane"))

    mean = shipment_weighted_mean(total / count)
    total_variance = shipment_weighted_mean(sum_squares / count) - mean * mean
    within_variance = ratio(
        shipment_weighted_mean(sum_squares / count - (total / count) ** 2),
        shipment_weighted_mean(1 - 1 / count),
    )
    global_stats = profiles.agg(
        mean,
        total_variance,
        F.coalesce(within_variance, total_variance),
        shipment_weighted_mean(F.col("rarity")),
    )
    mean, total_variance, within_variance, mean_rarity = (
        round(value or 0.0, 2) for value in global_stats.first()
    )

    # The lower the between-customer variance, the stronger the shrinkage toward the global mean.
    prior_weight = max(within_variance, 1.0) / max(
        total_variance - within_variance, 1.0
    )
    other_count = count - 1
    other_total = total - weight
    expected = (other_total + prior_weight * mean) / (other_count + prior_weight)
    sum_sq_dev = null_to_zero(
        sum_squares - weight * weight - ratio(other_total * other_total, other_count)
    )
    variance = (sum_sq_dev + _SPREAD_PRIOR_WEIGHT * within_variance) / (
        other_count + _SPREAD_PRIOR_WEIGHT - 1
    )
    return {
        "weight_surprise": _student_t_surprisal(
            weight - expected, variance * (1 + 1 / (other_count + prior_weight))
        ),
        "lane_surprise": F.greatest(F.col("rarity") - mean_rarity, F.lit(0.0)),
    }


def _add_surprisals(shipments: DataFrame) -> DataFrame:
    """Add a ``<feature>_surprise`` column for each of weight, lane, cost and transit time."""
    log_weight = _log_bucket(10 * F.col("package_weight_kg").cast("double"))
    bucketed = shipments.withColumn("weight", log_weight).withColumn(
        "heft", F.floor(F.col("weight") / 20)
    )
    log_cost = _log_bucket(F.col("shipping_cost").cast("double"))
    profiles, *baselines = run_concurrently(
        shipments.sparkSession,
        lambda: _build_customer_profiles(bucketed),
        lambda: _build_peer_baseline(bucketed, ("carrier_id", "heft"), log_cost),
        lambda: _build_peer_baseline(
            bucketed,
            ("carrier_id", *LANE_KEYS),
            _log_bucket(delivery.delivery_days() / 4),
        ),
    )
    scored = skew_safe_join(
        bucketed, profiles, ("customer_id", *LANE_KEYS), spread_by="shipment_id"
    )
    scored = scored.withColumns(_customer_profile_surprisals(profiles))
    for name, baseline in zip(("cost_surprise", "transit_surprise"), baselines):
        joined = skew_safe_join(
            scored,
            baseline.table,
            baseline.keys,
            spread_by="shipment_id",
            like=bucketed,
        )
        scored = joined.select(*scored.columns, baseline.surprise.alias(name))
    return scored


def score_anomalies(shipments: DataFrame) -> DataFrame:
    """Return each shipment's four surprisals, total score, top contributing feature and rank."""
    surprisal_columns = {
        feature: f"{feature}_surprise"
        for feature in ("weight", "cost", "lane", "transit")
    }
    surprisals = _add_surprisals(shipments).select(
        "shipment_id", "customer_id", *surprisal_columns.values()
    )
    score = sum(map(F.col, surprisal_columns.values()))
    scored = materialize(surprisals).withColumn("falling_score", -score)

    partitioner = BlockPartitioner.plan(scored, [], ["falling_score", "shipment_id"])
    max_surprisal = F.greatest(*surprisal_columns.values())
    reason = first_matching_label(
        {
            feature: F.col(name) == max_surprisal
            for feature, name in surprisal_columns.items()
        }
    )
    return ordered.scan(scored, partitioner, anomaly_rank=ordered.row_number()).select(
        "shipment_id",
        "customer_id",
        "anomaly_rank",
        score.alias("anomaly_score"),
        reason.alias("main_reason"),
        *surprisal_columns.values(),
    )


def shipment_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all shipments for review by anomaly score, taking customer history into account."""
    return score_anomalies(read_table(spark, source, "shipments"))
