"""Fit MLlib regressions on weighted aggregates and expose them as column expressions.

Callers first aggregate to one row per feature combination, so solver iterations never scan the
shipments. Scoring is then inline arithmetic, with no model object or UDF. Coefficients are rounded
so that floating-point summation order does not change the results between runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from waybill.workspace import materialize

# Regularization strength: effects are shrunk as if this many extra rows had shown no effect.
PRIOR_ROWS = 10
_DECIMAL_PLACES = 5


def _feature_token(factor: str) -> Column:
    return F.concat(F.lit(f"{factor}="), F.col(factor).cast("string"))


def fit_additive(aggregates: DataFrame, factors: Sequence[str]) -> Column:
    """Fit ``label`` as an intercept plus one effect per factor level and return the prediction.

    ``aggregates`` must contain the ``factors``, a ``label`` and a ``weight``. Every level is inlined
    in the expression, so use a lookup table for factors whose cardinality grows with the data.
    """
    aggregates = aggregates.withColumn(
        "levels", F.array_compact(F.array(*map(_feature_token, factors)))
    )
    total_weight, min_label, max_label = aggregates.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(float(min_label or 0))

    levels = sorted(
        level
        for (level,) in aggregates.select(F.explode("levels")).distinct().collect()
    )
    encoded = CountVectorizerModel.from_vocabulary(
        levels, "levels", "features"
    ).transform(aggregates)
    ridge = LinearRegression(
        weightCol="weight", regParam=PRIOR_ROWS / total_weight, standardization=False
    )
    model = ridge.fit(encoded)

    effects: dict[str, dict[str, float]] = {}
    for token, effect in sorted(zip(levels, model.coefficients.toArray().tolist())):
        factor, _, level = token.partition("=")
        effects.setdefault(factor, {})[level] = round(effect, _DECIMAL_PLACES)
    prediction = F.lit(round(model.intercept, _DECIMAL_PLACES))
    for factor, level_effects in effects.items():
        level_keys = F.lit(list(level_effects)).cast(
            ArrayType(aggregates.schema[factor].dataType)
        )
        effect_map = F.map_from_arrays(level_keys, F.lit(list(level_effects.values())))
        prediction += F.coalesce(effect_map[F.col(factor)], F.lit(0.0))
    return prediction


def fit_logistic(
    df: DataFrame, features: Sequence[Column], event: Column
) -> Sequence[float]:
    """Fit a logistic regression for ``event`` and return the intercept followed by the slopes.

    ``features`` should have low cardinality, such as rounded scores, to keep the aggregate small.
    Unless both classes are present, the slopes are 0 and the intercept gives the smoothed base rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features)).alias(
        "point"
    )
    aggregates = materialize(
        df.groupBy(feature_array, event.cast("double").alias("label")).count()
    )
    counts = {0: 0, 1: 0} | dict(aggregates.groupBy("label").sum("count").collect())
    if min(counts.values()) == 0:
        return [math.log((counts[1] + 1) / (counts[0] + 1))] + [0.0] * len(features)

    penalty = 1 / sum(counts.values())
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, maxIter=50, tol=1e-5
    )
    model = regression.fit(
        aggregates.withColumn("features", array_to_vector(F.col("point")))
    )
    return [
        round(float(value), _DECIMAL_PLACES)
        for value in (model.intercept, *model.coefficients)
    ]


def predict_probability(
    coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    """Return the predicted probability for ``features`` using :func:`fit_logistic` coefficients."""
    intercept, *slopes = coefficients
    log_odds = sum(
        (slope * value for slope, value in zip(slopes, features)), F.lit(intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
