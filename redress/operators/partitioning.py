"""Partitioning, join and deduplication helpers that handle data skew."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from redress.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
# Roughly the number of small config rows, such as rules or slices, that fit in a broadcast.
MAX_CONFIG_ROWS = 1_000_000

# Spark's minimum input split size, and the size a file's row groups may reach.
_MIN_SPLIT_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20
_BYTES_PER_FIELD = 16


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    has_few_splits = estimated_bytes < cores * _MIN_SPLIT_BYTES or (
        estimated_bytes < cores * _ROW_GROUP_BYTES
        and 0 < len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if has_few_splits else rows


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect config or model metadata rows to the driver, raising if they exceed ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether a table is within ``MAX_BROADCAST_BYTES``."""
    row_bytes = _estimate_size_bytes(F.struct("*"), rows.schema)
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return base_size + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            base_size * 0,
        )
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return F.coalesce(total, base_size)
    return base_size


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with unique keys whose ``size`` column holds each key's row count.

    A small table is broadcast in full. Otherwise, only the hottest keys that fit are broadcast;
    with ``n`` such keys, each shuffled key holds at most ``1 / n`` of the rows. ``lookup`` is read
    several times and should be materialized or checkpointed.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    skewed = lookup.filter(
        F.col(size) * MAX_HOT_KEYS >= lookup.select(F.sum(size)).scalar()
    )
    hot_lookup = F.broadcast(
        _select_broadcastable_groups(skewed.orderBy(F.desc(size), *keys), MAX_HOT_KEYS)
    )
    hot_rows = rows.join(hot_lookup, keys, "inner" if how == "left" else how)
    return hot_rows.unionByName(
        rows.join(hot_lookup, keys, "left_anti").join(lookup, keys, how)
    )


def _select_broadcastable_groups(ranked: DataFrame, n_groups: int) -> DataFrame:
    top_groups = checkpoint(ranked.limit(n_groups))
    return (
        top_groups
        if fits_broadcast(top_groups)
        else _select_broadcastable_groups(ranked, n_groups // 10)
    )


def deduplicate_by_key(
    rows: DataFrame, key: str, remember_for: str | None = None
) -> DataFrame:
    """Deduplicate a batch or stream on a non-null ``key``; rows sharing a key must be identical.

    Streaming state is unbounded unless ``remember_for`` sets a TTL, such as ``30 days``. The TTL
    starts at a key's first arrival, so late rows are never dropped, but a duplicate that arrives
    after expiry is treated as new.
    """
    if not rows.isStreaming:
        return rows.dropDuplicates([key])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    # Batch queries deduplicate map-side, but a stream would shuffle all of a key's rows to one task.
    locally_deduped = rows.mapInArrow(deduplicate_batches, rows.schema)
    if remember_for is None:
        return locally_deduped.dropDuplicates([key])
    return (
        locally_deduped.withColumn("_arrived", F.current_timestamp())
        .withWatermark("_arrived", remember_for)
        .dropDuplicatesWithinWatermark([key])
        .drop("_arrived")
    )


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Keep the first row per key, ascending by ``order_by`` then the other columns, nulls last.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the
    shuffle. ``totals`` are additional aggregates to compute per key.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name} is null`, `{name}`" for name in sort_cols
    )
    # Group by a hash first so the sort can distinguish long keys by their eight-byte prefix.
    grouped = rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(
        F.expr(f"min(struct({fields}))").alias("_first"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_first.`{name}`" for name in rows.columns
    ]
    return grouped.selectExpr(*select_exprs, *totals)


def keep_first_of_stored(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    repeated_keys: DataFrame | None = None,
) -> DataFrame:
    """Like ``keep_first``, but optimized for a wide table that is cheap to scan three times.

    Counts key hashes first, then sorts and shuffles only rows with a duplicate hash. Falls back to
    a full shuffle if those hashes are too large to broadcast. Callers that already count the keys
    can save one scan by passing ``repeated_keys``, which is evaluated once here.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hashed = rows.select("*", key_hash)
    if repeated_keys is None:
        duplicate_hashes = checkpoint(
            hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
        )
    else:
        duplicate_hashes = checkpoint(repeated_keys.select(key_hash))
    if not fits_broadcast(duplicate_hashes):
        return keep_first(rows, keys, order_by)
    unique_rows, duplicate_candidates = (
        hashed.join(F.broadcast(duplicate_hashes), "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(keep_first(duplicate_candidates, keys, order_by))
