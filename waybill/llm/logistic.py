"""Sparse logistic regression with non-negative weights and a penalty on paired differences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NUM_STEPS = 800
_INITIAL_LEARNING_RATE = 0.3
_L2_PENALTY = 0.02
_BIAS_L2_PENALTY = 0.01


class SparseMatrix(NamedTuple):
    """A sparse matrix in COO format. Row ``i`` represents ``counts[i]`` identical examples."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> SparseMatrix:
        """Build a matrix from the ``features`` and ``values`` list columns and ``count``."""
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        coo_arrays = (
            pc.list_parent_indices(features),
            features.flatten(),
            values.flatten(),
        )
        return cls(*(array.to_numpy() for array in (*coo_arrays, table["count"])))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.counts)
        )

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the column sums, scaling each row by its weight and its example count."""
        return np.bincount(
            self.columns,
            self.values * (row_weights * self.counts)[self.rows],
            num_columns,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    examples: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    pair_penalty: float,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with projected Adam.

    Minimises the L2-regularised log loss, plus ``l1_penalties`` times the weights, plus
    ``pair_penalty`` times the squared logit difference for each row of ``pair_diffs``. Those rows
    are the feature differences between examples that should get the same prediction.
    """
    num_features = len(l1_penalties)
    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    for step in range(1, _NUM_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        errors = sigmoid(examples.times(weights) + bias) - labels
        weight_grad = (
            examples.column_sums(errors, num_features)
            + l1_penalties
            + _L2_PENALTY * weights
        )
        weight_grad += (
            2
            * pair_penalty
            * pair_diffs.column_sums(pair_diffs.times(weights), num_features)
        )
        gradient = np.append(
            weight_grad, errors @ examples.counts + _BIAS_L2_PENALTY * bias
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        params = params - _INITIAL_LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
