"""Carrier billing reports: pricing, cost outliers and audit sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import ratio, ceil_percent_of, total_cost, total_weight
from waybill.operators.joins import skew_safe_join
from waybill.operators.ranks import find_rank_bucket, value_at_rank
from waybill.sources.tables import read_table
from waybill.workspace import materialize

WEIGHT_BANDS_KG = (0, 1, 5, 10, 25, 50)
_DIGEST_BUCKETS = 16**4


def weight_band(bands: Sequence[int] = WEIGHT_BANDS_KG) -> Column:
    """Return the largest lower bound in ``bands`` that does not exceed the package weight."""
    return F.greatest(
        *(F.when(F.col("package_weight_kg") >= band, band) for band in bands)
    )


def summarize_weight_bands(shipments: DataFrame) -> DataFrame:
    """Compute totals, cost per shipment and cost per kilogram by carrier and weight band."""
    return shipments.groupBy("carrier_id", weight_band().alias("band_from_kg")).agg(
        F.count("*").alias("shipment_count"),
        total_weight().alias("total_weight_kg"),
        total_cost().alias("total_shipping_cost"),
        ratio(total_cost(), F.count("*")).alias("avg_shipping_cost"),
        ratio(total_cost(), total_weight()).alias("cost_per_kg"),
    )


def fit_tariffs(shipments: DataFrame) -> DataFrame:
    """Fit a least squares regression of cost on weight per carrier in a single aggregation."""
    # Scaling by 100 makes both values integers, which doubles represent exactly.
    cost, weight = (
        (F.col(c) * 100).cast("double") for c in ("shipping_cost", "package_weight_kg")
    )
    weights_vary, costs_vary = (F.min(value) < F.max(value) for value in (weight, cost))
    return shipments.groupBy("carrier_id").agg(
        F.count("*").alias("shipment_count"),
        F.when(weights_vary, F.regr_intercept(cost, weight) / 100).alias("base_fee"),
        F.when(weights_vary, F.regr_slope(cost, weight)).alias("fee_per_kg"),
        F.when(weights_vary & costs_vary, F.regr_r2(cost, weight)).alias("r_squared"),
    )


def find_overbilled(shipments: DataFrame, factor: int = 2) -> DataFrame:
    """Return shipments that cost more than ``factor`` times their peer group's median.

    Peers share a carrier and a weight rounded down to whole kilograms. The median is exact, taking
    the lower middle value in even-sized groups. It is computed from histograms to avoid sorting
    peer groups or shuffling shipments.
    """
    peer_keys = ("carrier_id", "kilograms")
    cost = F.col("shipping_cost")
    bucketed = shipments.withColumns(
        {
            "kilograms": F.floor("package_weight_kg"),
            "cost_step": F.floor(100 * F.log1p(cost)),
        }
    )
    medians = value_at_rank(
        bucketed,
        peer_keys,
        "shipping_cost",
        "cost_step",
        lambda count: ceil_percent_of(count, 50),
        spread_by="shipment_id",
    ).toDF(*peer_keys, "peer_count", "median_cost")
    excess_cost = (cost - F.col("median_cost")).cast(
        shipments.schema["shipping_cost"].dataType
    )
    return (
        skew_safe_join(
            bucketed, materialize(medians), peer_keys, "inner", spread_by="shipment_id"
        )
        .filter(cost > factor * F.col("median_cost"))
        .withColumn("excess_cost", excess_cost)
        .select(
            "shipment_id",
            "carrier_id",
            cost,
            "peer_count",
            "median_cost",
            "excess_cost",
        )
    )


def draw_audit_sample(shipments: DataFrame, percent: int = 1) -> DataFrame:
    """Sample the ``percent`` of shipments with the lowest SHA-256 id hash per carrier and month.

    The sample is deterministic, and its size is rounded up so that every stratum is represented.
    A histogram of the digests locates the cutoff bucket. Only rows up to and including that bucket
    are shuffled, and each bucket is ranked independently.
    """
    stratum_keys = ("carrier_id", "month_start")
    # Merge buckets far above the sampling fraction into one; only tiny strata ever reach them.
    max_bucket = 2 * percent * _DIGEST_BUCKETS // 100
    bucket = F.least(
        F.conv(F.left("digest", F.lit(4)), 16, 10).cast("int"), F.lit(max_bucket)
    )
    bucketed = shipments.withColumns(
        {"month_start": delivery.month_start(), "digest": F.sha2("shipment_id", 256)}
    ).withColumn("bucket", bucket)

    cutoffs = find_rank_bucket(
        bucketed, stratum_keys, "bucket", lambda count: ceil_percent_of(count, percent)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*stratum_keys, "bucket").orderBy("digest")
    )
    return (
        skew_safe_join(
            bucketed, cutoffs, stratum_keys, "inner", spread_by="shipment_id"
        )
        .filter(F.col("bucket") <= F.col("rank_bucket"))
        .withColumn("place", rank_in_bucket)
        .filter(
            (F.col("bucket") < F.col("rank_bucket"))
            | (F.col("place") <= F.col("rank_within"))
        )
        .withColumnsRenamed({"group_rows": "stratum_rows", "rank": "sample_rows"})
        .select(
            "shipment_id", *stratum_keys, "shipping_cost", "stratum_rows", "sample_rows"
        )
    )


def _read_valid_shipments(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "shipments").filter(delivery.has_valid_amounts())


def cost_by_weight_band(spark: SparkSession, source: str) -> DataFrame:
    """Compare carrier costs per shipment and per kilogram in each weight band."""
    return summarize_weight_bands(_read_valid_shipments(spark, source))


def carrier_tariff_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each carrier's base fee and price per kilogram from its billed costs."""
    return fit_tariffs(_read_valid_shipments(spark, source))


def shipping_cost_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find shipments that cost more than twice the carrier's median for that weight."""
    return find_overbilled(_read_valid_shipments(spark, source))


def stratified_audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a reproducible 1% sample of each carrier's monthly shipments for a billing audit."""
    return draw_audit_sample(read_table(spark, source, "shipments"))
