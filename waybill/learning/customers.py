"""Customer segmentation and churn prediction models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import ratio, total_cost, total_weight
from waybill.learning.fitting import fit_logistic, predict_probability
from waybill.operators import kmeans
from waybill.sources.tables import read_table
from waybill.workspace import materialize

CUTOFF = date(2026, 6, 1)


def _standardise_features(df: DataFrame, features: list[Column]) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over ``df``; constant features become 0."""
    stddevs = (F.when(F.min(f) < F.max(f), F.stddev_pop(f)) for f in features)
    moments = df.agg(
        *(F.array(F.avg(f), stddev) for f, stddev in zip(features, stddevs))
    ).first()
    return {
        f"_z{index}": (feature - mean) / stddev if stddev else F.lit(0.0)
        for index, (feature, (mean, stddev)) in enumerate(zip(features, moments))
    }


def segment_customers(shipments: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a k-means ``segment`` from volume, mean weight, mean cost and recency.

    The first three features are log-transformed. Segments are numbered by ascending volume.
    """
    customer_stats = materialize(
        shipments.groupBy("customer_id").agg(
            F.count("*").alias("shipment_count"),
            ratio(total_weight(), F.count("*")).alias("avg_weight_kg"),
            ratio(total_cost(), F.count("*")).alias("avg_shipping_cost"),
            F.max("shipment_date").alias("last_sent"),
        )
    )
    as_of_date = F.lit(customer_stats.agg(F.max("last_sent")).first()[0])
    profiles = customer_stats.withColumn(
        "recency_days", F.datediff(as_of_date, "last_sent")
    ).drop("last_sent")
    log_columns = ("shipment_count", "avg_weight_kg", "avg_shipping_cost")
    # Cast to float so that means differing only by rounding error map to the same point.
    features = [
        *(F.log1p(name).cast("float") for name in log_columns[1:]),
        F.col("recency_days"),
    ]
    scaled_features = _standardise_features(
        profiles, [F.log(log_columns[0]), *features]
    )
    points = profiles.withColumns(scaled_features)
    centroids = kmeans.fit_centroids(points, list(scaled_features), num_segments)
    return points.select(
        *profiles.columns,
        kmeans.nearest_centroid(list(scaled_features), centroids).alias("segment"),
    )


def _customer_history_as_of(as_of_date: date, period_days: int) -> Column:
    """Aggregate a customer's shipments before ``as_of_date`` into a struct of counts and recency."""
    age_days = F.datediff(F.lit(as_of_date), "shipment_date")
    return F.struct(
        F.count_if(age_days > 0).alias("shipment_count"),
        F.min(F.when(age_days > 0, age_days)).alias("recency_days"),
        F.count_if(age_days.between(1, period_days)).alias("last_period"),
        F.count_if(age_days.between(1, 2 * period_days)).alias("last_two_periods"),
        F.count_if(age_days.between(1, 4 * period_days)).alias("last_four_periods"),
    )


def _churn_features(history_column: str, period_days: int) -> list[Column]:
    """Build the churn model's features, using fixed lookback windows to avoid drift over time."""
    count_fields = ("last_period", "last_two_periods", "last_four_periods")
    inactive_periods = F.least(
        F.col(f"{history_column}.recency_days") / period_days, F.lit(4.0)
    )
    return [
        inactive_periods,
        *(F.log1p(f"{history_column}.{name}") for name in count_fields),
    ]


def score_churn(
    shipments: DataFrame, cutoff: date = CUTOFF, period_days: int = 30
) -> DataFrame:
    """Predict each existing customer's probability of not shipping in the period from ``cutoff``.

    A logistic regression is trained on features as of ``period_days`` before the cutoff, for which
    the labels are already known. A single aggregation computes the history as of both dates.
    """
    histories = materialize(
        shipments.filter(F.col("shipment_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            _customer_history_as_of(cutoff - timedelta(period_days), period_days).alias(
                "earlier"
            ),
            _customer_history_as_of(cutoff, period_days).alias("now"),
        )
    )
    coefficients = fit_logistic(
        histories.filter(F.col("earlier.shipment_count") > 0),
        [F.round(feature, 1) for feature in _churn_features("earlier", period_days)],
        F.col("now.last_period") == 0,
    )
    churn_probability = predict_probability(
        coefficients, _churn_features("now", period_days)
    ).alias("lapse_probability")
    return histories.select(
        "customer_id", "now.shipment_count", "now.recency_days", churn_probability
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments by shipment volume, weight, cost and recency."""
    shipments = read_table(spark, source, "shipments").filter(
        delivery.has_valid_amounts()
    )
    return segment_customers(shipments)


def customer_lapse_risk(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each customer's probability of sending no shipments in the next month."""
    return score_churn(read_table(spark, source, "shipments"), cutoff)
