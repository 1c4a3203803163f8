"""P-stable LSH tables with Gaussian projections, multi-probe lookup and exact candidate ranking."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from redress.llm.kernels.arrays import lengths_to_offsets, run_bounds, concat_ranges

_MATRIX_ENTRIES = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class HashTables:
    """LSH tables in which each hash has a Gaussian direction, a shift and an odd bucket ID multiplier.

    Rows are scaled into the unit ball by ``max_norm`` and mapped onto the unit sphere with an extra
    coordinate, and queries are normalised. A larger inner product then means a smaller distance.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    max_norm: float
    width: float

    @classmethod
    def draw(
        cls,
        shape: tuple[int, int],
        dimension: int,
        max_norm: float,
        width: float,
        seed: int,
    ) -> "HashTables":
        """Generate random tables; ``shape`` is (number of tables, hashes per table)."""
        rng = np.random.default_rng(seed)
        factors = rng.integers(1 << 63, size=shape) | 1
        directions = rng.standard_normal((dimension + 1, *shape))
        return cls(directions, rng.random(shape), factors, max_norm, width)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each row in each table."""
        scaled = rows / self.max_norm
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return self._number(self._project(np.hstack([scaled, extra_coord])))

    def probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets to probe per query and table, most likely to contain a neighbour first.

        Each probe perturbs some hashes of the query's own bucket by one. Probes are ordered by the
        sum of squared distances from the query to the slot boundaries crossed (Lv et al., 2007).
        """
        batch_size = max(1, _MATRIX_ENTRIES // (3 * n_probes * len(self.shifts)))
        batches = (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        )
        return np.concatenate([self._probes(batch, n_probes) for batch in batches])

    def _probes(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        queries = queries / abs(queries).max(axis=1, keepdims=True)
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        projections = self._project(np.pad(unit_queries, ((0, 0), (0, 1))))
        buckets = self._number(projections)[..., None]
        costs = np.zeros(buckets.shape)
        # Costs are additive, so pruning to the lowest costs after each hash keeps the lowest overall.
        for frac, factor in zip(
            np.moveaxis(projections % 1, 2, 0)[..., None], self.factors.T[..., None]
        ):
            costs = np.concatenate(
                [costs, costs + frac**2, costs + (1 - frac) ** 2], axis=2
            )
            buckets = np.concatenate(
                [buckets, buckets - factor, buckets + factor], axis=2
            )
            best_idx = np.argsort(costs, axis=2, kind="stable")[..., :n_probes]
            costs, buckets = (
                np.take_along_axis(a, best_idx, axis=2) for a in (costs, buckets)
            )
        return buckets

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) / self.width + self.shifts

    def _number(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.factors).sum(axis=2)


class TopKAccumulator:
    """Tracks the top ``k`` rows by inner product for each query among the candidates seen so far."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        row_ids: np.ndarray,
        rows: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._row_ids = row_ids
        self._rows = rows
        self._k, self._n_pending = k, 0
        self._pending = [np.empty((2, 0), np.int64)]
        self._bar = np.full(len(queries), -np.inf)
        # Upper bound on the rounding difference between a matrix product and a sequential sum.
        score_bound = abs(queries).sum(axis=1) * abs(rows).max(initial=0)
        self._rounding = 4 * rows.shape[1] * np.finfo(float).eps * score_bound

    def consider(self, query_indices: np.ndarray, candidates: slice) -> None:
        """Score a slice of candidate rows against the queries at ``query_indices``."""
        rows = self._rows[candidates]
        row_ids = self._row_ids[candidates]
        batch_size = max(1, _MATRIX_ENTRIES // max(len(rows), 1))
        for batch in (
            query_indices[i : i + batch_size]
            for i in range(0, len(query_indices), batch_size)
        ):
            scores = self._queries[batch] @ rows.T
            is_not_self = self._query_ids[batch, None] != row_ids
            if len(rows) > self._k:
                kth_score = np.partition(
                    np.where(is_not_self, scores, -np.inf), -self._k
                )[:, -self._k]
                self._bar[batch] = np.maximum(self._bar[batch], kth_score)
            meets_threshold = (
                scores >= (self._bar[batch] - self._rounding[batch])[:, None]
            )
            query_idx, row_idx = (meets_threshold & is_not_self).nonzero()
            self._pending.append(
                np.stack([batch[query_idx], row_idx + candidates.start])
            )
            self._n_pending += len(row_idx)
            if self._n_pending > 8 * self._k * len(self._queries):
                self._settle()

    def lists(self) -> pa.RecordBatch:
        """Return each ``query_id`` with its ``nearest`` rows; ``loss`` is the negated inner product."""
        query_idx, row_idx, scores = self._settle()
        matches = pa.StructArray.from_arrays(
            [-scores, self._row_ids[row_idx]], ["loss", "id"]
        )
        offsets = lengths_to_offsets(
            np.bincount(query_idx, minlength=len(self._queries))
        ).astype(np.int32)
        nearest = pa.ListArray.from_arrays(offsets, matches)
        return pa.record_batch({"query_id": self._query_ids, "nearest": nearest})

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune pending candidates to the top k, summing in coordinate order so all tasks round alike."""
        query_idx, row_idx = np.concatenate(self._pending, axis=1)
        batch_size = max(1, _MATRIX_ENTRIES // 16 // self._rows.shape[1])
        scores = np.empty(len(row_idx))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_idx), batch_size)
        ):
            scores[batch] = (
                self._queries[query_idx[batch]] * self._rows[row_idx[batch]]
            ).cumsum(axis=1)[:, -1]
        order = np.lexsort((self._row_ids[row_idx], -scores, query_idx))
        offsets = run_bounds(query_idx[order])
        n_best = np.minimum(np.diff(offsets), self._k)
        kth_idx = order[offsets[:-1][n_best == self._k] + self._k - 1]
        self._bar[query_idx[kth_idx]] = scores[kth_idx]
        top_k = order[concat_ranges(offsets[:-1], n_best)]
        self._pending, self._n_pending = [
            np.stack([query_idx[top_k], row_idx[top_k]])
        ], 0
        return query_idx[top_k], row_idx[top_k], scores[top_k] + 0.0
