"""Helpers for preparing and caching labeled feature vectors for iterative training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.operators.sampling import SEED

# Below this many rows per task, scheduling overhead outweighs the gain from parallelism.
MIN_ROWS_PER_SHARD = 5_000
MAX_ROWS_PER_SHARD = 500_000


def get_class_index(label_col: str, labels: Sequence[str]) -> Column:
    """Return the 0-based index of the ``label_col`` value in ``labels``, or -1 if not found."""
    labels_array = F.lit(list(labels)).cast("array<string>")
    return (F.array_position(labels_array, F.col(label_col)) - 1).cast("int")


def repartition_into_shards(
    df: DataFrame, key_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition about ``n_rows`` rows into balanced shards, each in pseudorandom order.

    Partitioning and order both derive from a hash of the unique ``key_cols``, so a lost shard is
    recomputed exactly. Training sums over all shards, so the shard count affects only performance.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        min(n_cores, n_rows // MIN_ROWS_PER_SHARD),
        math.ceil(n_rows / MAX_ROWS_PER_SHARD),
    )
    key_hash = F.xxhash64(*key_cols, F.lit(SEED))
    return df.repartition(max(n_shards, 1), key_hash).sortWithinPartitions(key_hash)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
