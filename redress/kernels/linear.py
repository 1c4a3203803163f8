"""Scores and gradients of a linear model on a batch of sparse feature vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUANTIZATION_SCALE = 2.0**20


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def quantize(values: np.ndarray) -> np.ndarray:
    """Round to binary fixed-point precision so that sums are exact and order-independent."""
    return np.round(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


class SparseRows(NamedTuple):
    """A batch of sparse feature vectors in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray) -> "SparseRows":
        """Build a batch from the Arrow representation of sparse MLlib vectors."""
        indices = features.field("indices")
        return cls(
            len(features),
            np.repeat(np.arange(len(features)), indices.value_lengths().to_numpy()),
            indices.flatten().to_numpy(),
            features.field("values").flatten().to_numpy(),
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "SparseRows":
        """Build a batch from the non-zero entries of a dense matrix."""
        rows, columns = matrix.nonzero()
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    def to_vectors(self, n_features: int) -> pa.StructArray:
        """Convert to the Arrow representation of sparse MLlib vectors of size ``n_features``."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        fields = {
            "type": np.zeros(self.n_rows, np.int8),
            "size": np.full(self.n_rows, n_features, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values),
        }
        return pa.record_batch(fields).to_struct_array()

    def weighted(self, feature_weights: np.ndarray) -> "SparseRows":
        """Multiply each feature by its weight, then L2-normalize each row."""
        values = self.values * feature_weights[self.columns]
        norms = np.sqrt(np.bincount(self.rows, values**2))
        return self._replace(values=values / norms[self.rows])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        outputs = [
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
            for weights in np.ascontiguousarray(matrix.T)
        ]
        return np.stack(outputs, axis=1).astype(np.float64)

    def transposed_times(self, matrix: np.ndarray, n_features: int) -> np.ndarray:
        """Compute ``matrix.T @ self``, applying ``quantize`` to each term before summing."""
        terms = (quantize(self.values * column[self.rows]) for column in matrix.T)
        return np.stack(
            [np.bincount(self.columns, term, n_features) for term in terms]
        ).astype(float)
