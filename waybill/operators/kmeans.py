"""K-means for a few standardised features, with the same result on any cluster.

MLlib seeds its centres from each partition's own random stream, so its clusters change with the
partitioning. Here the seeds come from a histogram of the points, which does not.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.numbers import clamp

# The histogram covers this many standard deviations each way, in at most this many cells.
_GRID_RADIUS = 4
_MAX_CELLS = 100_000
_NUM_RESTARTS = 8
_SEEDING_ITERATIONS = 50
# Rounding the means removes the noise of summing in another order on a rerun.
_DECIMAL_PLACES = 4


def nearest_centroid(features: Sequence[str], centres: np.ndarray) -> Column:
    """The index of the centre nearest to each point; the lowest on a tie."""
    distances = F.array(
        *(
            sum(-2 * x * F.col(name) for name, x in zip(features, centre.tolist()))
            + float(centre @ centre)
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _compute_group_means(
    points: DataFrame, features: Sequence[str], group: Column
) -> np.ndarray:
    """One row per group, in order: its number, its size, and the mean of each feature."""
    means = (F.round(F.avg(name), _DECIMAL_PLACES) for name in features)
    table = points.groupBy(group.alias("_group")).agg(F.count("*"), *means).toArrow()
    return np.column_stack(
        [column.to_numpy() for column in table.sort_by("_group").columns]
    )


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _weighted_kmeans(
    cells: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Weighted k-means++ on the histogram: the cost, and up to ``k`` centres."""
    random = np.random.default_rng(seed)
    centres, appeal = cells[:0], sizes
    while len(centres) < k and appeal.any():
        centres = np.vstack([centres, random.choice(cells, p=appeal / appeal.sum())])
        appeal = sizes * _squared_distances(cells, centres).min(axis=1)
    for _ in range(_SEEDING_ITERATIONS):
        owners = _squared_distances(cells, centres).argmin(axis=1)
        before = centres.copy()
        for owner in np.unique(owners):
            members = owners == owner
            centres[owner] = np.average(cells[members], axis=0, weights=sizes[members])
        if np.array_equal(centres, before):
            break
    return float(sizes @ _squared_distances(cells, centres).min(axis=1)), centres


def _init_centroids(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    steps = int(_MAX_CELLS ** (1 / len(features)))
    cell = F.lit(0)
    for name in features:
        step = F.floor((F.col(name) + _GRID_RADIUS) * steps / (2 * _GRID_RADIUS))
        cell = cell * steps + clamp(step, 0, steps - 1)
    histogram = _compute_group_means(points, features, cell)
    if len(histogram) == 0:
        return np.zeros((1, len(features)))
    trials = (
        _weighted_kmeans(histogram[:, 2:], histogram[:, 1], k, n)
        for n in range(_NUM_RESTARTS)
    )
    return min(trials, key=lambda trial: trial[0])[1]


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    max_passes: int = 20,
    tolerance: float = 0.02,
) -> np.ndarray:
    """Up to ``k`` centres, refined by Lloyd's passes over all ``points`` until they settle.

    They are ordered by the first feature. Good seeds keep the passes to a handful.
    """
    centres = _init_centroids(points, features, k)
    for _ in range(max_passes):
        clusters = _compute_group_means(
            points, features, nearest_centroid(features, centres)
        )
        before = centres.copy()
        centres[clusters[:, 0].astype(int)] = clusters[:, 2:]
        if np.abs(centres - before).max() < tolerance:
            break
    return centres[np.argsort(centres[:, 0], kind="stable")]
