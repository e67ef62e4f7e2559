"""Held-out model evaluation metrics, computed in pandas from the source files."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the probability that a random positive scores higher than a random negative."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def _join_actuals(predictions: pd.DataFrame, shipments: pd.DataFrame) -> pd.DataFrame:
    return predictions.merge(
        shipments.dropna(subset="actual_delivery_date"), on="shipment_id"
    )


def evaluate_lateness_scores(
    scores: pd.DataFrame, shipments: pd.DataFrame
) -> tuple[float, float]:
    """Return the ROC AUC and calibration bias (mean score minus observed late rate)."""
    labelled = _join_actuals(scores, shipments)
    is_late = labelled.actual_delivery_date > labelled.expected_delivery_date
    probabilities = labelled.late_probability
    return roc_auc(probabilities, is_late), probabilities.mean() - is_late.mean()


def transit_error_ratio(predictions: pd.DataFrame, shipments: pd.DataFrame) -> float:
    """Return the MSE of the predicted transit days divided by that of the promised days."""
    labelled = _join_actuals(predictions, shipments)
    actual_days = (labelled.actual_delivery_date - labelled.shipment_date).map(
        lambda delta: delta.days
    )
    return ((labelled.predicted_days - actual_days) ** 2).mean() / (
        (labelled.promised_days - actual_days) ** 2
    ).mean()


def evaluate_churn_scores(
    scores: pd.DataFrame, shipments: pd.DataFrame, cutoff: date
) -> tuple[float, float]:
    """Return the ROC AUC and calibration bias (mean score minus observed churn rate)."""
    in_label_window = shipments.shipment_date.between(cutoff, cutoff + timedelta(29))
    churned = ~scores.customer_id.isin(shipments.customer_id[in_label_window])
    probabilities = scores.lapse_probability
    return roc_auc(probabilities, churned), probabilities.mean() - churned.mean()


def forecast_error_ratio(
    forecast: pd.DataFrame, shipments: pd.DataFrame, start_date: date
) -> float:
    """Return the forecast's MAE divided by that of each warehouse's trailing 28-day mean."""
    daily_counts = shipments.groupby(["warehouse_id", "shipment_date"]).size()
    actuals = np.array(
        [
            daily_counts.get(k, 0)
            for k in zip(forecast.warehouse_id, forecast.forecast_date)
        ]
    )
    in_lookback = shipments.shipment_date.between(
        start_date - timedelta(28), start_date - timedelta(1)
    )
    baseline = forecast.warehouse_id.map(
        shipments[in_lookback].groupby("warehouse_id").size() / 28
    )
    return (forecast.forecast_shipments - actuals).abs().sum() / (
        baseline.fillna(0) - actuals
    ).abs().sum()


def evaluate_segments(segments: pd.DataFrame) -> tuple[float, float]:
    """Return the within-cluster variance ratio and share of customers nearest their own centroid."""
    features = np.column_stack(
        [
            np.log(segments.shipment_count),
            np.log1p(segments.avg_weight_kg),
            np.log1p(segments.avg_shipping_cost),
            segments.recency_days,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, assignments = np.unique(segments.segment, return_inverse=True)
    centroids = np.array(
        [features[assignments == index].mean(axis=0) for index in range(len(labels))]
    )
    sq_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    inertia = sq_distances[np.arange(len(features)), assignments].sum()
    return (
        inertia / (features**2).sum(),
        (sq_distances.argmin(axis=1) == assignments).mean(),
    )
