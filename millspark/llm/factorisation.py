"""A second-order factorisation machine (Rendle, 2010) over sparse rows."""

from dataclasses import dataclass

import numpy as np

from millspark.llm.arrays import lengths_to_offsets, ranges
from millspark.llm.boosting import prior_margin, sigmoid

_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_DECAY = 0.02


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row `i` is the slice `offsets[i]:offsets[i + 1]` of `features` and `values`.

    Rows must be non-empty and must not contain duplicate features.
    """

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with linear coefficients in `weights[0]` and latent factors in `weights[1:]`."""

    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int = 4
    ) -> "FactorisationMachine":
        """Minimise logistic loss using Adam with a fixed seed. Empty input gives zero margins."""
        rng = np.random.default_rng(0)
        weights = np.zeros((1 + rank, n_features))
        model = cls(prior_margin(labels), weights)
        if not len(labels):
            return model
        weights[1:] = rng.normal(0, 0.01, (rank, n_features))
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, _TRAINING_STEPS + 1):
            batch = rng.choice(
                len(labels), min(len(labels), _BATCH_SIZE), replace=False
            )
            gradient = model._gradient(rows.take(batch), labels[batch])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            # The epsilon term keeps rare words from being updated as fast as common features.
            update = first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            weights -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (update + _DECAY * weights)
            )
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Pairwise interactions total (squared sum - sum of squares) / 2."""
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = rows.sums(terms)
        pairwise = 0.5 * (sums[1:] ** 2 - rows.sums(terms[1:] ** 2)).sum(axis=0)
        return self.bias + sums[0] + pairwise, terms, sums

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        margins, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= (
            np.repeat(sigmoid(margins) - labels, lengths) * rows.values / len(labels)
        )
        return np.array(
            [np.bincount(rows.features, row, self.weights.shape[1]) for row in grads]
        )
