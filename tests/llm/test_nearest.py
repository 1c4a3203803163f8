"""Tests for multiprobe LSH search against brute-force inner product search."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from redress.llm import nearest
from redress.llm.kernels.pstable import HashTables
from redress.llm.nearest import SearchSettings, nearest_neighbours
from redress.llm.queries import nearest_embeddings
from tests.helpers import make_df, read_records
from tests.llm.corpus import with_conflicting_columns

VECTOR_DDL = "vec_id long, embedding array<float>"


def measure_recall(rows, vectors: np.ndarray, k: int = 20) -> float:
    """Validate result order and scores, and return recall@k. Expects every twentieth vector as a query."""
    matches_by_query = defaultdict(list)
    for row in sorted(rows):
        matches_by_query[row.query_id].append(row)
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    n_hits = 0
    for query_id, matches in matches_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        ids = [match.vec_id for match in matches]
        assert [match.rank for match in matches] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [match.score for match in matches] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=lambda n: (-scores[n], n))
        scores[query_id] = -np.inf
        n_hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return n_hits / (k * len(matches_by_query))


def test_probes_are_ordered_by_perturbation_cost():
    tables = HashTables.draw((1, 4), 3, 1.0, 0.7, seed=0)
    query = np.array([[0.6, 0.0, 0.8]])
    projection = (np.append(query, 0) @ tables.directions[:, 0]) / 0.7 + tables.shifts[
        0
    ]
    costs = {-1: (projection % 1) ** 2, 0: np.zeros(4), 1: (1 - projection % 1) ** 2}
    perturbations = sorted(
        product(costs, repeat=4),
        key=lambda deltas: sum(costs[d][i] for i, d in enumerate(deltas)),
    )
    expected = (
        (np.floor(projection).astype(int) + perturbations) * tables.factors[0]
    ).sum(axis=1)
    assert tables.probes(query, 25)[0, 0].tolist() == expected[:25].tolist()


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.array(
        [row["embedding"] for row in read_records(large_dir, "embeddings")]
    )
    assert (
        measure_recall(nearest_embeddings(spark, large_dir).collect(), vectors) >= 0.9
    )


def test_recall_with_varying_norms_and_dense_cluster(spark, monkeypatch):
    for name, limit in (
        ("CELL_ROWS", 200),
        ("CELL_QUERIES", 30),
        ("_LISTS_PER_MERGE", 30),
    ):
        monkeypatch.setattr(nearest, name, limit)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 12)) * rng.lognormal(0, 0.5, (1_500, 1))
    vectors[0::6] = vectors[1]
    vectors[3::6] = vectors[1] + rng.normal(0, 1e-3, (250, 12))
    vectors = vectors.astype(np.float32)
    vectors_df = make_df(spark, VECTOR_DDL, enumerate(vectors.tolist()))
    assert (
        measure_recall(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0")
            ).collect(),
            vectors,
        )
        >= 0.9
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (4, [2, 5]),
        (4, [2, 5]),
        (3, [2, -5]),
        (5, [-1, 0]),
        (6, [0.5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    vectors_df = make_df(
        spark,
        VECTOR_DDL,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0 OR vec_id > 9"),
        SearchSettings(recall=0.1),
    )
    expected = [(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 6, 0.5), (0, 4, 5, -1.0)]
    assert sorted(result_df.drop("sampled_recall").collect()) == expected


def test_preserves_double_precision_with_float_queries(spark):
    vectors_df = make_df(
        spark, "vec_id long, embedding array<double>", [(1, [1.0]), (2, [1 + 1e-12])]
    )
    result_df = nearest_neighbours(vectors_df, make_df(spark, VECTOR_DDL, [(0, [1.0])]))
    assert sorted(result_df.drop("sampled_recall").collect()) == [
        (0, 1, 2, 1 + 1e-12),
        (0, 2, 1, 1.0),
    ]


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 1), (1, 0)])
def test_empty_corpus_or_query_set_returns_no_rows(spark, n_rows, n_queries):
    vectors_df, queries_df = (
        make_df(spark, VECTOR_DDL, [(n, [1.0])] * n) for n in (n_rows, n_queries)
    )
    assert nearest_neighbours(vectors_df, queries_df).collect() == []
