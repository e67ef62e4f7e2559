"""Detect periods in which carrier, warehouse or network-wide delays deviated from their baseline.

Detection runs on aggregates per carrier, warehouse and shipment date, so window sizes are bounded
by the calendar and the two dimensions.

1. Give every due shipment a *score* that increases with its delay. Overdue shipments score well
   above the typical arrival, so a stoppage is detected the same way as a slowdown.
2. Subtract the baseline score for the carrier, warehouse and weekday, so that a change in shipment
   mix is not mistaken for a disruption.
3. Decompose each day's residuals into carrier effects, warehouse effects and a shared ``network``
   effect, so that one entity's disruption is not attributed to another.
4. Flag the days of each week whose effect is both statistically and practically significant. Within
   each run of flagged days, report the interval with the largest deviation.

Scores are only used for detection. All reported delays are in days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.functions.numbers import clamp, null_to_zero, ratio, total_cost
from waybill.functions.text import normalize_text
from waybill.operators.joins import skew_safe_join
from waybill.operators.records import get_latest_records
from waybill.sources.tables import read_table
from waybill.workspace import materialize

MIN_SCORE_SHIFT = 0.25
MIN_Z_SCORE = 4.5

# Equivalent to arriving four days late. Without a fixed score, records that were never closed would
# dominate, since their accrued delay grows without bound.
_OVERDUE_SCORE = 2.0
_MIN_VARIANCE = 0.05
_DAYS_EACH_SIDE = 3
_BACKFIT_ITERATIONS = 6
_ENTITY_KEYS = ("entity_type", "entity_id")
_ENTITY_TYPES = ("carrier", "warehouse")
_TOTAL_COLUMNS = (
    "sent",
    "cost",
    "due",
    "late",
    "overdue",
    "arrived_days",
    "overdue_days",
)


def _explode_entities(**extra_columns: dict[str, Column]) -> Column:
    """Explode a row into carrier, warehouse and network rows, with per-entity ``extra_columns``."""
    ids = {dim: F.col(f"{dim}_id").cast("string") for dim in _ENTITY_TYPES} | {
        "network": F.lit("all")
    }
    columns = {
        "entity_type": {kind: F.lit(kind) for kind in ids},
        "entity_id": ids,
        **extra_columns,
    }
    rows = (
        F.struct(*(exprs[kind].alias(name) for name, exprs in columns.items()))
        for kind in ids
    )
    return F.inline(F.array(*rows))


def _with_delays(shipments: DataFrame) -> DataFrame:
    """Add ``delay`` for shipments whose expected delivery date has passed.

    Undelivered shipments use the delay accrued so far, unless cancelled. Shipments not yet due get
    null: only their early arrivals have been observed, which would look like a recovery.
    """
    today = F.lit(shipments.agg(F.max(F.unix_date("shipment_date"))).first()[0]).cast(
        "int"
    )
    days_past_due = today - F.unix_date("expected_delivery_date")
    is_open = normalize_text("status") != delivery.CANCELLED.lower()
    delay = F.coalesce(delivery.delay_days(), F.when(is_open, days_past_due))
    return shipments.withColumn("delay", F.when(days_past_due > 0, delay))


def _aggregate_daily_residuals(shipments: DataFrame) -> DataFrame:
    """Aggregate by carrier, warehouse and day, adding the score ``residual`` over the baseline."""
    # asinh is roughly linear near zero but dampens outliers such as lost parcels.
    score = F.when(delivery.has_arrived(), F.asinh("delay"))
    delay = F.col("delay")
    arrived = delivery.has_arrived()
    daily_totals = (
        _with_delays(shipments)
        .groupBy("carrier_id", "warehouse_id", F.col("shipment_date").alias("day"))
        .agg(
            F.count("*").alias("sent"),
            F.sum("shipping_cost").alias("cost"),
            F.count(delay).alias("due"),
            F.count_if(delay > 0).alias("late"),
            F.count(F.when(~arrived, delay)).alias("overdue"),
            null_to_zero(F.sum(F.when(arrived, delay))).alias("arrived_days"),
            null_to_zero(F.sum(F.when(~arrived, delay))).alias("overdue_days"),
            null_to_zero(F.sum(score)).alias("score"),
            null_to_zero(F.sum(score * score)).alias("squares"),
        )
    )
    due, overdue = F.col("due"), F.col("overdue")
    baseline_window = Window.partitionBy(
        "carrier_id", "warehouse_id", F.dayofweek("day")
    )

    def baseline_mean(total: Column, count: Column) -> Column:
        return null_to_zero(
            ratio(
                F.sum(total).over(baseline_window), F.sum(count).over(baseline_window)
            )
        )

    score, squares = F.col("score"), F.col("squares")
    imputed_score = baseline_mean(score, due - overdue) + _OVERDUE_SCORE
    with_overdue = daily_totals.withColumns(
        {
            "score": score + overdue * imputed_score,
            "squares": squares + overdue * imputed_score**2,
        }
    )
    baseline = baseline_mean(score, due)
    return with_overdue.withColumns(
        {
            "residual": score - due * baseline,
            "scatter": squares - 2 * baseline * score + due * baseline * baseline,
            "freedom": due - null_to_zero(ratio(due, F.sum(due).over(baseline_window))),
        }
    )


def _decompose_residuals(residuals: DataFrame) -> DataFrame:
    """Backfit each day's residuals as the sum of a ``carrier`` and a ``warehouse`` effect."""
    fitted = residuals.repartition("day").withColumn("warehouse", F.lit(0.0))
    for dim, other_dim in (_ENTITY_TYPES, _ENTITY_TYPES[::-1]) * _BACKFIT_ITERATIONS:
        window = Window.partitionBy("day", f"{dim}_id")
        partial_residual = F.sum(
            F.col("residual") - F.col("due") * F.col(other_dim)
        ).over(window)
        fitted = fitted.withColumn(
            dim, null_to_zero(ratio(partial_residual, F.sum("due").over(window)))
        )
    return fitted


def _compute_daily_excess(shipments: DataFrame) -> DataFrame:
    """Return daily totals per entity, with the ``excess`` score attributable to that entity."""
    effects = {dim: F.col(dim) for dim in _ENTITY_TYPES} | {"network": F.lit(0.0)}
    sums = (
        F.sum(name).alias(name)
        for name in (*_TOTAL_COLUMNS, "residual", "scatter", "freedom")
    )
    days = (
        _decompose_residuals(_aggregate_daily_residuals(shipments))
        .select("*", _explode_entities(effect=effects))
        .groupBy(*_ENTITY_KEYS, "day")
        .agg(*sums, F.max("effect").alias("effect"))
    )

    # The fit does not identify the network-wide effect. Estimate it from the median carrier and
    # warehouse effects; where the lower and upper medians differ, use the value closest to zero.
    due = F.col("due")
    entity_type = F.col("entity_type")
    day_window = Window.partitionBy("day")
    low, high = {}, {}
    for dim in _ENTITY_TYPES:
        effect = F.when((entity_type == dim) & (due > 0), F.col("effect"))
        ranked = F.sort_array(F.collect_list(effect).over(day_window))
        count = F.count(effect).over(day_window)
        low[dim] = null_to_zero(F.get(ranked, ((count - 1) / 2).cast("int")))
        high[dim] = null_to_zero(F.get(ranked, (count / 2).cast("int")))
    lower_bound = sum(low.values())
    upper_bound = sum(high.values())
    fraction = clamp(null_to_zero(ratio(-lower_bound, upper_bound - lower_bound)), 0, 1)
    carrier, warehouse = (
        low[dim] + fraction * (high[dim] - low[dim]) for dim in _ENTITY_TYPES
    )
    shared_effect = F.when(entity_type == "carrier", carrier).when(
        entity_type == "warehouse", warehouse
    )
    entity_effect = F.when(
        due > 0, F.coalesce(F.col("effect") - shared_effect, carrier + warehouse)
    )

    # The baselines include disrupted days. Center on the median day to remove that bias.
    entity_window = Window.partitionBy(*_ENTITY_KEYS)

    def excess_over_median(value: Column) -> Column:
        return F.round(
            null_to_zero(due * (value - F.median(value).over(entity_window))), 6
        )

    variance = ratio(
        F.sum("scatter").over(entity_window), F.sum("freedom").over(entity_window)
    )
    return days.withColumns(
        {"part": entity_effect, "arrivals": due - F.col("overdue")}
    ).withColumns(
        {
            "excess": excess_over_median(F.col("part")),
            "total_excess": excess_over_median(ratio("residual", due)),
            "variance": F.greatest(variance, F.lit(_MIN_VARIANCE)),
            "usual_days": null_to_zero(
                F.median(ratio("arrived_days", "arrivals")).over(entity_window)
            ),
        }
    )


def _with_peer_totals(days: DataFrame) -> DataFrame:
    """Add daily leave-one-out totals over the other entities of the same type."""
    peer_window = Window.partitionBy("entity_type", "day")
    metrics = {
        "others_days": F.col("arrived_days") - F.col("arrivals") * F.col("usual_days"),
        "others_arrivals": F.col("arrivals"),
    }
    return days.withColumns(
        {
            name: F.sum(value).over(peer_window) - value
            for name, value in metrics.items()
        }
    )


def _is_significant_shift(
    excess: Column, total_excess: Column, due: Column, variance: Column
) -> Column:
    """Check that the excess is large, significant and explains much of the entity's total shift."""
    return (
        (F.abs(excess) >= MIN_SCORE_SHIFT * due)
        & (F.abs(excess) > MIN_Z_SCORE * F.sqrt(due * variance))
        & ratio(excess, total_excess).between(0.25, 2)
    )


def _find_anomalous_runs(days: DataFrame) -> DataFrame:
    """Return the days in anomalous weeks, with their shift ``sign`` and ``run`` number."""
    by_day = Window.partitionBy(*_ENTITY_KEYS).orderBy(F.unix_date("day"))
    week_window = by_day.rangeBetween(-_DAYS_EACH_SIDE, _DAYS_EACH_SIDE)
    excess, *other_sums = (
        F.sum(name).over(week_window) for name in ("excess", "total_excess", "due")
    )
    significant_excess = F.when(
        _is_significant_shift(excess, *other_sums, F.col("variance")), excess
    )
    starts_run = ~F.col("sign").eqNullSafe(F.lag("sign").over(by_day))
    return (
        days.withColumn("alarm", significant_excess)
        .withColumn("sign", F.signum(F.sum("alarm").over(week_window)))
        .withColumn("starts_run", starts_run.cast("int"))
        .withColumn("run", F.sum("starts_run").over(by_day))
        .filter(F.col("sign") != 0)
    )


def _trim_runs(runs: DataFrame) -> DataFrame:
    """Trim each run to the interval with the most excess above half the run's mean shift."""
    run_window = Window.partitionBy(*_ENTITY_KEYS, "run")
    cumulative_window = run_window.orderBy("day")
    half_shift = ratio(
        F.sum("excess").over(run_window), 2 * F.sum("due").over(run_window)
    )
    gain = F.col("sign") * (F.col("excess") - F.col("due") * half_shift)
    # Maximum subarray: the best interval ending on a day starts at the lowest preceding prefix sum.
    total_before = (F.col("total") - F.col("gain")).alias("total")
    start_candidate = F.struct(total_before, -F.unix_date("day"), "day")
    interval = F.struct(F.col("start.day").alias("first"), F.col("day").alias("last"))
    sort_key = F.struct(F.col("total") - F.col("start.total"), -F.unix_date("day"))
    return (
        runs.withColumn("gain", gain.cast("decimal(24,4)"))
        .withColumn("total", F.sum("gain").over(cumulative_window))
        .withColumn("start", F.min(start_candidate).over(cumulative_window))
        .withColumn("best", F.max_by(interval, sort_key).over(run_window))
        .filter(F.col("day").between(F.col("best.first"), F.col("best.last")))
    )


def find_disruptions(shipments: DataFrame) -> DataFrame:
    """Return one row per entity (carrier, warehouse or network) and period of shifted delays.

    Periods are ranges of shipment dates. ``avg_delay_days`` is the mean delay of the period's
    arrivals; in a stoppage, where most have not arrived, it also includes ``overdue_shipments`` at
    their accrued delay. ``usual_delay_days`` is the median of the entity's daily mean delays, and
    ``shift_days`` is the difference between the two. ``others_shift_days`` is the shift for its
    peers on the same days, and ``z_score`` is the excess score in standard errors.
    """
    excess = F.sum("excess")
    due = F.sum("due")
    overdue = F.sum("overdue")
    variance = F.max("variance")
    baseline_delay = F.max("usual_days")
    stoppage_delay = F.when(
        2 * overdue > due, ratio(F.sum("arrived_days") + F.sum("overdue_days"), due)
    )
    avg_delay = stoppage_delay.otherwise(
        ratio(F.sum("arrived_days"), F.sum("arrivals"))
    )
    metrics = {
        "avg_delay_days": avg_delay,
        "usual_delay_days": baseline_delay,
        "shift_days": avg_delay - baseline_delay,
        "others_shift_days": ratio(F.sum("others_days"), F.sum("others_arrivals")),
        "z_score": ratio(excess, F.sqrt(due * variance)),
    }
    return (
        _compute_daily_excess(shipments)
        .transform(_with_peer_totals)
        .transform(_find_anomalous_runs)
        .transform(_trim_runs)
        .groupBy(*_ENTITY_KEYS, "run")
        .agg(
            F.min("day").alias("period_start"),
            F.max("day").alias("period_end"),
            F.when(excess > 0, "slower").otherwise("faster").alias("direction"),
            *(F.round(value, 4).alias(name) for name, value in metrics.items()),
            F.sum("sent").alias("affected_shipments"),
            F.sum("late").alias("late_shipments"),
            overdue.alias("overdue_shipments"),
            total_cost("cost").alias("affected_cost"),
            _is_significant_shift(excess, F.sum("total_excess"), due, variance).alias(
                "stands_out"
            ),
        )
        .filter("stands_out")
        .drop("run", "stands_out")
    )


def find_disrupted_shipments(periods: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return late or overdue shipments sent during a slower period from :func:`find_disruptions`.

    A shipment that matches several periods is deduplicated to the one with the largest shift.
    """
    period_cols = ("shift_days", *_ENTITY_KEYS, "period_start", "period_end")
    day = F.explode(F.sequence("period_start", "period_end")).alias("shipment_date")
    days = materialize(
        periods.filter(F.col("direction") == "slower").select(*period_cols, day)
    )
    delay = F.coalesce(delivery.delay_days(), "delay")
    late = (
        _with_delays(shipments)
        .withColumn("delay_days", delay)
        .filter(F.col("delay_days") > 0)
    )
    shipment_cols = ("customer_id", "shipment_date", "delay_days", "has_arrived")
    rows = late.select(
        "*", delivery.has_arrived().alias("has_arrived"), _explode_entities()
    )
    matches = skew_safe_join(
        rows, days, [*_ENTITY_KEYS, "shipment_date"], "inner", spread_by="shipment_id"
    )
    return get_latest_records(
        matches.select("shipment_id", *shipment_cols, *period_cols),
        "shipment_id",
        by=None,
    )


def delivery_disruption_periods(spark: SparkSession, source: str) -> DataFrame:
    """Detect periods in which a carrier's or warehouse's delays shifted from their baseline."""
    return find_disruptions(read_table(spark, source, "shipments"))


def archived_disruption_periods(spark: SparkSession, source: str) -> DataFrame:
    """Detect carrier and warehouse disruption periods in the six-month shipment archive."""
    return find_disruptions(read_table(spark, source, "shipment_archive"))


def disrupted_shipments(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct shipments that are late or overdue because of a disruption."""
    shipments = read_table(spark, source, "shipments")
    return find_disrupted_shipments(find_disruptions(shipments), shipments)
