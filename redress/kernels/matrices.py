"""Conversions between Arrow list arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null, equal-length Arrow lists to the rows of a float64 matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().astype(np.float64).reshape(-1, width)


def to_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow lists, optionally keeping only elements selected by ``mask``."""
    mask = np.ones(matrix.shape, dtype=bool) if mask is None else mask
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])


def true_column_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true values in each row."""
    return to_lists(np.broadcast_to(np.arange(mask.shape[1]), mask.shape), mask)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
