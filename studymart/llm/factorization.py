"""A second-order factorisation machine with logistic loss (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from studymart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass
class FactorizationMachine:
    """A model that weights each pairwise feature interaction by the dot product of the features' ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return margins and factor sums in linear time, summing pairs as (square of sum - sum of squares) / 2."""
        terms = self.factors.take(features.columns, axis=0) * features.values[:, None]
        sums = row_sums(terms, features.offsets)
        unary_terms = self.weights[
            features.columns
        ] * features.values - 0.5 * np.einsum("ij,ij->i", terms, terms)
        return (
            self.bias
            + row_sums(unary_terms, features.offsets)
            + 0.5 * np.square(sums).sum(axis=1),
            sums,
        )

    def _gradient(
        self, features: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss gradients for the bias and for each feature's ``[weight, *factors]``."""
        margins, sums = self._forward(features)
        errors = (sigmoid(margins) - labels) / len(labels)
        row_indices = offsets_to_row_indices(features.offsets)
        entry_grads = errors[row_indices] * features.values
        columns = features.columns.astype(np.intp)

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(columns, values, len(self.weights))

        gradient = np.stack(
            [
                sum_by_feature(entry_grads),
                *(sum_by_feature(entry_grads * total[row_indices]) for total in sums.T),
            ],
            axis=1,
        )
        gradient[:, 1:] -= (
            sum_by_feature(entry_grads * features.values)[:, None] * self.factors
        )
        return float(errors.sum()), gradient.astype(np.float32)

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 6,
        steps: int = 300,
        batch_size: int = 128,
        learning_rate: float = 0.1,
        weight_decay: float = 1e-3,
    ) -> "FactorizationMachine":
        """Fit by seeded mini-batch SGD with momentum and learning rate decay. With no examples, all margins are 0."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((n_features, 1 + rank), np.float32)
        prior = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(
            float(np.log(prior / (1 - prior))), parameters[:, 0], parameters[:, 1:]
        )
        if len(labels):
            model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
            velocity = np.zeros_like(parameters)
            for step_size in np.linspace(
                learning_rate, learning_rate / 10, steps
            ).tolist():
                batch_indices = rng.choice(
                    len(labels), min(batch_size, len(labels)), replace=False
                )
                bias_gradient, gradient = model._gradient(
                    features.take(batch_indices), labels[batch_indices]
                )
                velocity *= 0.9
                velocity += (
                    gradient / max(1.0, float(np.linalg.norm(gradient)))
                    + weight_decay * parameters
                )
                parameters -= step_size * velocity
                model.bias -= 10 * step_size * bias_gradient
        return cls(model.bias, model.weights.copy(), model.factors.copy())
