"""Range-partition a table into equally sized shards using sampled splitters.

Records are ordered by *position*: a key, then a tie-breaker. A size-weighted sample provides
quantile splitters for ranges much smaller than a shard. The ranges are measured exactly, and
oversized ones are resampled and split again. Each shard consists of consecutive whole ranges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.core import call_once
from redress.llm.kernels.arrays import lengths_to_offsets, run_bounds
from redress.llm.tables import store, text_or_empty, unnest_columns, nest_columns
from redress.operators.partitioning import broadcast_if_small

RECORD_HEADER_BYTES = 8
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
# A shard boundary may move by this fraction of the shard size to keep a key's records together.
GROUP_SLACK = 0.04

_POSITION = np.dtype([("key", np.int64), ("tie", np.int64)])
_INT64_MIN = np.iinfo(np.int64).min


def record_bytes(text: Column | str) -> Column:
    """Return the stored size of a text record: its UTF-8 byte length (0 for null) plus a header."""
    return F.octet_length(text_or_empty(text)).cast("long") + RECORD_HEADER_BYTES


@dataclass(frozen=True)
class _Ranges:
    """Exact statistics for the non-empty ranges between ``splitters``, in range order."""

    splitters: np.ndarray
    number: np.ndarray
    n_rows: np.ndarray
    size: np.ndarray
    largest: np.ndarray
    first: np.ndarray
    last: np.ndarray


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tie_breaker: Column,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive ``slot`` within it, in position order.

    ``key`` and ``tie_breaker`` are integers, such as an id, timestamp or hash, and nulls sort
    first. Shards have roughly equal total ``size``; a size that is null or below 1 counts as 1.
    Rows with the same key share a shard unless that would cause skew, and rows with the same key
    and tie-breaker always do. With fewer rows than shards, some shards are empty. Other columns
    pass through, but existing ``shard`` and ``slot`` columns are overwritten. Empty input returns
    an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    keyed_df = nest_columns(
        df,
        key=F.coalesce(key.cast("long"), F.lit(_INT64_MIN)),
        tie=F.coalesce(tie_breaker.cast("long"), F.lit(_INT64_MIN)),
        size=F.greatest(size.cast("long"), F.lit(1)),
    )
    ranges = _split_ranges(
        store(keyed_df.drop("row"), "shard-keys"), n_shards * RANGES_PER_SHARD, seed
    )

    shard_ids = _assign_ranges_to_shards(ranges, n_shards)
    row_offsets = lengths_to_offsets(ranges.n_rows)[:-1]
    shard_bounds = run_bounds(shard_ids)
    first_slots = row_offsets - np.repeat(
        row_offsets[shard_bounds[:-1]], np.diff(shard_bounds)
    )
    layout = pa.table(
        {"range": ranges.number, "shard": shard_ids, "first_slot": first_slots}
    )
    range_window = Window.partitionBy("range").orderBy("key", "tie")
    numbered_df = (
        _with_range(keyed_df, ranges.splitters)
        .join(broadcast_if_small(df.sparkSession.createDataFrame(layout)), "range")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(range_window) - 1)
    )
    return unnest_columns(numbered_df, {"shard": F.col("shard"), "slot": F.col("slot")})


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory, with file names in slot order.

    The write is spread across all tasks, even when there are few shards.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _split_ranges(positions_df: DataFrame, n_ranges: int, seed: int) -> _Ranges:
    """Split ranges until none exceeds twice the target size by more than one record."""
    ranges = _measure_ranges(positions_df, np.empty(0, _POSITION))
    target_size = ranges.size.sum() / n_ranges
    while True:
        is_oversized = (ranges.size - ranges.largest > 2 * target_size) & (
            ranges.first != ranges.last
        )
        if not is_oversized.any():
            return ranges
        seed += 1
        quantiles = _sample_quantiles(
            positions_df, ranges, is_oversized, target_size, seed
        )
        # Align each quantile to the first record of its key, unless that key spans whole ranges.
        is_new_key = np.ones(len(quantiles), bool)
        is_new_key[1:] = quantiles["key"][1:] != quantiles["key"][:-1]
        is_new_key &= ~np.isin(quantiles["key"], ranges.first["key"][is_oversized])
        quantiles["tie"][is_new_key] = _INT64_MIN
        splitters = np.union1d(ranges.splitters, quantiles)
        # If sampling did not split a range, split off its last position to guarantee termination.
        is_unsplit = _find_range_indices(
            splitters, ranges.first
        ) == _find_range_indices(splitters, ranges.last)
        ranges = _measure_ranges(
            positions_df, np.union1d(splitters, ranges.last[is_oversized & is_unsplit])
        )


def _sample_quantiles(
    positions_df: DataFrame,
    ranges: _Ranges,
    is_oversized: np.ndarray,
    target_size: float,
    seed: int,
) -> np.ndarray:
    """Return positions roughly ``target_size`` apart within the oversized ranges.

    Records are sampled with probability proportional to size, so the expected sample has at most
    ``SAMPLES_PER_RANGE`` records per target range, regardless of the table size.
    """
    sample_interval = target_size / SAMPLES_PER_RANGE
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "tie"), 11) / 2.0**53
    )
    sampled_df = positions_df.filter(uniform_hash * sample_interval < F.col("size"))
    weight = F.sum(F.greatest("size", F.lit(int(sample_interval)))).alias("weight")
    sample = sampled_df.groupBy("key", "tie").agg(weight).toArrow()
    sample = sample.sort_by([("key", "ascending"), ("tie", "ascending")])
    positions = _to_positions(sample["key"], sample["tie"])
    in_oversized = np.isin(
        _find_range_indices(ranges.splitters, positions), ranges.number[is_oversized]
    )
    quantile_idx = (
        lengths_to_offsets(sample["weight"].to_numpy()[in_oversized])[:-1]
        // target_size
    )
    return positions[in_oversized][run_bounds(quantile_idx)[:-1]]


def _measure_ranges(positions_df: DataFrame, splitters: np.ndarray) -> _Ranges:
    position = F.struct("key", "tie")
    stats_df = (
        _with_range(positions_df, splitters)
        .groupBy("range")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
    )
    table = stats_df.toArrow().sort_by("range").flatten()
    counts = (table[name].to_numpy() for name in ("range", "n_rows", "size", "largest"))
    bounds = (
        _to_positions(table[f"{bound}.key"], table[f"{bound}.tie"])
        for bound in ("first", "last")
    )
    return _Ranges(splitters, *counts, *bounds)


def _assign_ranges_to_shards(ranges: _Ranges, n_shards: int) -> np.ndarray:
    """Return each range's shard, splitting at the nearest key boundary unless it is too far off."""
    if not len(ranges.number):
        return np.empty(0, np.int32)
    offsets = lengths_to_offsets(ranges.size)
    target_offsets = offsets[-1] / n_shards * np.arange(1, n_shards)

    def find_nearest(candidates: np.ndarray) -> np.ndarray:
        return candidates[
            np.searchsorted((candidates[:-1] + candidates[1:]) / 2, target_offsets)
        ]

    is_key_boundary = np.concatenate(
        [[True], ranges.last["key"][:-1] < ranges.first["key"][1:], [True]]
    )
    key_bounds = find_nearest(offsets[is_key_boundary])
    range_bounds = find_nearest(offsets)
    max_record_size = ranges.largest[
        np.searchsorted(offsets, target_offsets, "right") - 1
    ]
    tolerance = np.maximum(GROUP_SLACK * offsets[-1] / n_shards, max_record_size)
    shard_ends = np.sort(
        np.where(
            abs(key_bounds - target_offsets) <= tolerance, key_bounds, range_bounds
        )
    )
    return np.searchsorted(shard_ends, offsets[:-1], "right").astype(np.int32)


def _to_positions(keys: pa.Array, tie_breakers: pa.Array) -> np.ndarray:
    positions = np.empty(len(keys), _POSITION)
    positions["key"], positions["tie"] = keys.to_numpy(), tie_breakers.to_numpy()
    return positions


def _find_range_indices(splitters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(splitters, positions, "right")


def _with_range(df: DataFrame, splitters: np.ndarray) -> DataFrame:
    if not len(splitters):
        return df.withColumn("range", F.lit(0).cast("long"))

    @F.arrow_udf("long")
    def find_range(keys: pa.Array, tie_breakers: pa.Array) -> pa.Array:
        return pa.array(
            _find_range_indices(splitters, _to_positions(keys, tie_breakers))
        )

    return df.withColumn("range", call_once(find_range, "key", "tie"))
