"""Approximate maximum inner product search using multi-probe p-stable LSH.

Each row is hashed to one bucket in each of several hash tables. A query probes its own bucket and
nearby buckets in every table, and the candidates are merged and ranked using the original vectors.
Buckets are hash-partitioned into *cells* of bounded size, and each query is shuffled only to the
cells it probes. The number of probes is tuned against brute-force results for a sample of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.functions.core import let
from redress.llm.kernels.arrays import run_bounds, mix64
from redress.llm.kernels.pstable import HashTables, TopKAccumulator, to_matrix
from redress.llm.tables import as_vector, store
from redress.operators.partitioning import broadcast_if_small, skew_aware_join
from redress.sources.workspace import checkpoint

CELL_ROWS = 16_384
CELL_QUERIES = 2_048
ROWS_PER_BUCKET = 256
# Bucket width as a multiple of the distance to a far neighbour. At this width, each additional hash
# function retains about 60% of the unrelated rows in a bucket.
WIDTH_PER_DISTANCE = 2.5
_RECALL_PER_HASH = 0.6
_MIN_HASHES = 6
_LISTS_PER_MERGE = 1_024
_NEIGHBOURS_SCHEMA = "query_id long, nearest array<struct<loss: double, id: long>>"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. The index is tuned to reach ``recall`` on ``sample_queries`` queries."""

    k: int = 20
    recall: float = 0.97
    n_tables: int = 6
    max_probes: int = 1_024
    sample_queries: int = 200
    seed: int = 42


@dataclass(frozen=True)
class Index:
    """A tuned LSH index: hash tables, probes per table, and recall measured on the query sample."""

    tables: HashTables
    n_probes: int
    recall: float


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``key`` and ``score``.

    The score is the exact double-precision inner product, with ties broken by the smaller key. A row
    with the same key as the query is excluded. Queries with fewer than ``k`` matches fall back to
    brute force. Vectors that are null, empty or zero, contain a null or non-finite value, or have a
    null key are dropped. Shorter vectors are zero-padded. Rows are deduplicated by key, keeping the
    lexicographically smallest vector. Other columns are ignored. The result is empty if either input
    is empty. Every output row includes the measured recall as ``sampled_recall``.
    """
    k = settings.k
    vectors = store(
        _limit_duplicates(_select_valid_vectors(rows, key, vector), k + 1), "vectors"
    )
    query_vectors = store(_select_valid_vectors(queries, key, vector), "query-vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    n_rows, max_length, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    dimension = max(
        max_length or 1, query_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    )

    index = _tune_index(
        vectors, query_vectors, settings, n_rows, dimension, max_norm or 1.0
    )
    n_cells = n_rows * 2 // CELL_ROWS + 1
    probes = _probes(query_vectors, index, dimension, n_cells)
    results = checkpoint(
        _search_buckets(
            _build_index_entries(vectors, index, dimension, n_cells),
            probes,
            dimension,
            k,
        )
    )

    complete_query_ids = results.filter(F.size("nearest") >= k).select(
        F.col("query_id").alias("id")
    )
    fallback_queries = checkpoint(
        query_vectors.join(complete_query_ids, "id", "left_anti")
    )
    if not fallback_queries.isEmpty():
        single_bucket = {
            "cell": F.lit(0).cast("long"),
            "buckets": F.array(F.lit(0).cast("long")),
        }
        exact_results = _search_buckets(
            vectors.withColumns(single_bucket),
            fallback_queries.withColumns(single_bucket),
            dimension,
            k,
        )
        results = results.filter(F.size("nearest") >= k).unionByName(exact_results)
    return results.select(
        "query_id", F.posexplode("nearest").alias("place", "match")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("match.id").alias(key),
        (-F.col("match.loss")).alias("score"),
        F.lit(index.recall).alias("sampled_recall"),
    )


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < math.inf)

    projected = rows.select(
        rows[key].cast("long").alias("id"), as_vector(rows, vector).alias("vector")
    )
    is_valid = F.forall("vector", is_finite) & F.exists("vector", lambda x: x != 0)
    valid_vectors = projected.filter(F.col("id").isNotNull() & is_valid)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` rows with the smallest IDs for each distinct vector.

    Ties are broken by the smaller ID, so later duplicates cannot appear in any result. Spark applies
    the limit in each task before the shuffle, so a heavily duplicated vector does not cause skew.
    """
    window = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    numbered = vectors.withColumn("copy_no", F.row_number().over(window))
    return numbered.filter(F.col("copy_no") <= max_copies).drop("copy_no")


def _tune_index(
    vectors: DataFrame,
    query_vectors: DataFrame,
    settings: SearchSettings,
    n_rows: int,
    dimension: int,
    max_norm: float,
) -> Index:
    """Find the fewest probes that reach the target recall, increasing the bucket width if needed."""
    queries, query_indices, neighbours = _sample_ground_truth(
        vectors, query_vectors, settings, dimension
    )
    n_hashes = round(math.log(max(n_rows / ROWS_PER_BUCKET, 1), 1 / _RECALL_PER_HASH))
    shape = settings.n_tables, max(n_hashes, _MIN_HASHES)
    if not len(query_indices):
        return Index(
            HashTables.draw(shape, dimension, max_norm, 1.0, settings.seed), 1, 1.0
        )

    unit_queries = queries / np.hypot.reduce(queries, axis=1, keepdims=True, initial=0)
    cosines = (unit_queries[query_indices] * (neighbours / max_norm)).sum(axis=1)
    width = WIDTH_PER_DISTANCE * math.sqrt(max(2 - 2 * np.quantile(cosines, 0.1), 1e-6))
    while True:
        tables = HashTables.draw(shape, dimension, max_norm, width, settings.seed)
        probe_sequences, neighbour_buckets = tables.probes(
            queries, settings.max_probes
        ), tables.buckets(neighbours)
        hits = np.array(
            [
                (probe_sequences[q] == b[:, None]).any(axis=0)
                for q, b in zip(query_indices, neighbour_buckets)
            ]
        )
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= min(settings.recall, 1):
            last_probe = int(np.argmax(recalls >= min(settings.recall, 1)))
            return Index(tables, last_probe + 1, float(recalls[last_probe]))
        width *= 1.25


def _sample_ground_truth(
    vectors: DataFrame,
    query_vectors: DataFrame,
    settings: SearchSettings,
    dimension: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sampled queries, the query index of each exact neighbour, and the neighbour vectors."""
    sampling_hash = F.xxhash64(F.lit(settings.seed), "id")
    sample = (
        query_vectors.orderBy(sampling_hash, "id")
        .limit(settings.sample_queries)
        .toArrow()
        .sort_by("id")
    )
    query_ids = sample["id"].to_numpy()
    queries = to_matrix(sample["vector"], dimension)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["vector"], dimension)
            accumulator = TopKAccumulator(
                query_ids, queries, batch["id"].to_numpy(), rows, settings.k
            )
            accumulator.consider(np.arange(len(query_ids)), slice(0, len(rows)))
            yield accumulator.lists()

    top_k = _merge_top_k(
        vectors.mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA),
        settings.k,
        _LISTS_PER_MERGE,
    )
    pairs = checkpoint(top_k.select("query_id", F.explode("nearest.id").alias("id")))
    ground_truth = vectors.join(broadcast_if_small(pairs), "id").toArrow()
    query_indices = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
    return queries, query_indices, to_matrix(ground_truth["vector"], dimension)


def _build_index_entries(
    vectors: DataFrame, index: Index, dimension: int, n_cells: int
) -> DataFrame:
    def get_row_buckets(rows: np.ndarray) -> np.ndarray:
        return index.tables.buckets(rows)[..., None]

    return _assign_to_cells(vectors, get_row_buckets, dimension, n_cells)


def _probes(
    query_vectors: DataFrame, index: Index, dimension: int, n_cells: int
) -> DataFrame:
    def get_probe_buckets(queries: np.ndarray) -> np.ndarray:
        return index.tables.probes(queries, index.n_probes)

    return checkpoint(
        _assign_to_cells(query_vectors, get_probe_buckets, dimension, n_cells)
    )


def _assign_to_cells(
    vectors: DataFrame, bucket_fn, dimension: int, n_cells: int
) -> DataFrame:
    """Return one row per vector and ``cell``, listing the vector's ``buckets`` in that cell."""

    def assign_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        buckets = bucket_fn(to_matrix(chunk["vector"], dimension))
        n_tables = buckets.shape[1]
        cell_offsets = (mix64(buckets.view(np.uint64)) % np.uint64(n_cells)).astype(
            np.int64
        )
        row_cell_keys = (
            np.arange(len(chunk) * n_tables).reshape(-1, n_tables, 1) * n_cells
            + cell_offsets
        )
        order = np.argsort(row_cell_keys, axis=None, kind="stable")
        bounds = run_bounds(row_cell_keys.ravel()[order])
        row_indices, cells = np.divmod(
            row_cell_keys.ravel()[order[bounds[:-1]]], n_tables * n_cells
        )
        bucket_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), buckets.ravel()[order]
        )
        return (
            chunk.take(row_indices)
            .append_column("cell", pa.array(cells))
            .append_column("buckets", bucket_lists)
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                assign_chunk(batch[start : start + 128])
                for start in range(0, len(batch), 128)
            )

    schema = StructType(
        [*vectors.schema, *StructType.fromDDL("cell long, buckets array<long>")]
    )
    return vectors.mapInArrow(assign_partition, schema)


def _search_buckets(
    entries: DataFrame, probes: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return the top ``k`` rows for each query from the buckets it probes.

    Oversized cells are split into row and query partitions, and every pair of the two is searched.
    """

    def search_tile(rows: pa.Table, queries: pa.Table) -> pa.Table:
        row_buckets = rows["buckets"].combine_chunks().flatten().to_numpy()
        rows, row_buckets = rows.take(np.argsort(row_buckets)), np.sort(row_buckets)
        accumulator = TopKAccumulator(
            *(queries["id"].to_numpy(), to_matrix(queries["vector"], dimension)),
            *(rows["id"].to_numpy(), to_matrix(rows["vector"], dimension), k),
        )
        probe_buckets = queries["buckets"].combine_chunks()
        order = np.argsort(probe_buckets.flatten().to_numpy())
        buckets = probe_buckets.flatten().to_numpy()[order]
        query_indices = probe_buckets.value_parent_indices().to_numpy()
        for start, stop in pairwise(run_bounds(buckets).tolist()):
            row_start, row_stop = (
                np.searchsorted(row_buckets, buckets[start], side)
                for side in ("left", "right")
            )
            if row_start < row_stop:
                accumulator.consider(
                    query_indices[order[start:stop]], slice(row_start, row_stop)
                )
        return pa.table(accumulator.lists())

    is_row = F.col("is_row")
    cell_assignments = entries.select("cell", F.lit(True).alias("is_row")).union(
        probes.select("cell", F.lit(False))
    )
    cell_stats = cell_assignments.groupBy("cell").agg(
        F.ceil(F.count_if(is_row) / CELL_ROWS).alias("row_parts"),
        F.ceil(F.count_if(~is_row) / CELL_QUERIES).alias("query_parts"),
        F.count("*").alias("load"),
    )
    cell_stats = checkpoint(cell_stats.filter("row_parts > 0 AND query_parts > 0"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return skew_aware_join(df, cell_stats, ["cell"], "load").select(
            *("id", "vector", "buckets", "cell"),
            F.pmod(F.xxhash64("id"), f"{side}_parts").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )

    tile_keys = "cell", "row_part", "query_part"
    rows = assign_tiles(entries, "row", "query")
    queries = assign_tiles(probes, "query", "row")
    partial_results = (
        rows.groupBy(*tile_keys)
        .cogroup(queries.groupBy(*tile_keys))
        .applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)
    )
    max_lists_per_query = cell_stats.agg(F.sum("row_parts")).first()[0] or 0
    return _merge_top_k(partial_results, k, max_lists_per_query // _LISTS_PER_MERGE + 1)


def _merge_top_k(partial_results: DataFrame, k: int, n_salts: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query, with salted pre-aggregation if ``n_salts > 1``."""

    def dedupe_sorted(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda match, i: ~match["id"].eqNullSafe(F.get(ranked, i - 1)["id"])
        )

    matches = let(F.sort_array(F.flatten(F.collect_list("nearest"))), dedupe_sorted)
    top_k = F.slice(matches, 1, k).alias("nearest")
    if n_salts > 1:
        partial_results = partial_results.groupBy(
            "query_id", F.pmod(F.hash("nearest"), F.lit(n_salts))
        ).agg(top_k)
    return partial_results.groupBy("query_id").agg(top_k)
