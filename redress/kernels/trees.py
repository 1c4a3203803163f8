"""Decision tree inference and training on a batch of sparse feature vectors."""

from typing import NamedTuple

import numpy as np

from redress.kernels.linear import SparseRows, quantize

# Candidate split thresholds. A node tests whether a TF-IDF weight (0 to 1) exceeds one of them.
THRESHOLDS = np.array([0.0, 0.1, 0.2])
NO_SPLIT = -1


class Trees(NamedTuple):
    """Trees of equal depth, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def seedlings(cls, values: np.ndarray) -> "Trees":
        """Create a single-leaf tree for each value."""
        return cls(
            np.empty((len(values), 0), int), np.empty((len(values), 0)), values[:, None]
        )

    def deepened(
        self, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
    ) -> "Trees":
        """Return trees one level deeper, with every leaf split into two new ``leaves``."""
        splits = np.hstack([self.features, features]), np.hstack(
            [self.thresholds, thresholds]
        )
        return Trees(*splits, leaves)

    def leaf_numbers(self, batch: SparseRows) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        entry_keys = np.append(batch.rows << 32 | batch.columns, np.iinfo(np.int64).max)
        values = np.append(batch.values, 0.0)
        rows, trees = np.ogrid[: batch.n_rows, : len(self.leaves)]
        nodes = np.zeros((batch.n_rows, len(self.leaves)), int)
        for _ in range(self.features.shape[1].bit_length()):
            lookup_keys = (rows << 32) + self.features[trees, nodes]
            positions = np.searchsorted(entry_keys, lookup_keys)
            is_above = (entry_keys[positions] == lookup_keys) & (
                values[positions] > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + is_above
        return nodes - self.features.shape[1]

    def outputs(self, batch: SparseRows) -> np.ndarray:
        """Return each tree's prediction for each row."""
        return self.leaves[np.arange(len(self.leaves)), self.leaf_numbers(batch)]


def histogram_width(n_features: int) -> int:
    """Return the length of a leaf histogram: two sums per feature and bin, plus two totals."""
    return 2 * (n_features * len(THRESHOLDS) + 1)


def build_histograms(
    batch: SparseRows,
    n_features: int,
    leaf_indices: np.ndarray,
    n_leaves: int,
    *stats: np.ndarray
) -> SparseRows:
    """Sum gradients and Hessians by leaf and bin, skipping zero-valued features."""
    n_bins = histogram_width(n_features) // 2
    bins = (
        batch.columns * len(THRESHOLDS) + np.searchsorted(THRESHOLDS, batch.values) - 1
    )
    rows = np.append(batch.rows, np.arange(batch.n_rows))
    flat_indices = leaf_indices[rows] * n_bins + np.append(
        bins, np.full(batch.n_rows, n_bins - 1)
    )
    sums = [
        np.bincount(flat_indices, quantize(stat)[rows], n_leaves * n_bins)
        for stat in stats
    ]
    return SparseRows.of_matrix(
        np.hstack([part.reshape(n_leaves, n_bins) for part in sums])
    )


def find_best_split(
    histogram: np.ndarray, l2_penalty: float
) -> tuple[int, float, float, float]:
    """Return the highest-gain feature and threshold, and the left and right Newton steps."""
    sums = quantize(histogram).reshape(2, -1)
    total = sums[:, -1:]
    right = (
        sums[:, :-1]
        .reshape(2, -1, len(THRESHOLDS))[..., ::-1]
        .cumsum(axis=2)[..., ::-1]
    )
    right = right.reshape(2, -1)

    def newton_step(stats: np.ndarray) -> np.ndarray:
        return -stats[0] / (stats[1] + l2_penalty)

    left = total - right
    gains = (
        total[0] * newton_step(total)
        - left[0] * newton_step(left)
        - right[0] * newton_step(right)
    )
    best = int(gains.argmax())
    if gains[best] <= 1e-9:
        return NO_SPLIT, 0.0, newton_step(total)[0], 0.0
    feature, threshold_index = divmod(best, len(THRESHOLDS))
    return (
        feature,
        THRESHOLDS[threshold_index],
        newton_step(left)[best],
        newton_step(right)[best],
    )
