"""Distributed row numbers and running totals that avoid moving a table or group to one partition.

Rows are split by sort key into buckets of similar size. Each bucket is processed independently,
then offset by the totals of the preceding buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.operators.partitioning import broadcast_if_small
from redress.sources.workspace import checkpoint

_BUCKETS_PER_PARTITION = 4


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``; tied rows are adjacent in arbitrary order."""
    # Break ties by source partition so that a hot sort key can span several buckets.
    ordered = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slab": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    bucketed = checkpoint(ordered.drop("_source"))
    # Collects one row per shuffle partition to the driver.
    bucket_stats = sorted(
        bucketed.groupBy("_slab").agg(F.count("*"), F.min(output_col)).collect()
    )
    offsets = [0] * (bucket_stats[-1]["_slab"] + 1 if bucket_stats else 1)
    for bucket_id, n_rows, min_row_id in bucket_stats:
        offsets[bucket_id] = start - min_row_id
        start += n_rows
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slab]")
    return bucketed.withColumn(output_col, F.col(output_col) + offset).drop("_slab")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and the group's ``total_<col>`` for each value column.

    ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    bucketed = checkpoint(_with_bucket(partitioned, group_cols, F.spark_partition_id()))
    return _compute_running_totals(
        bucketed, _compute_bucket_offsets(bucketed, value_cols), order_by, value_cols
    )


def with_random_rank(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    seed: int,
    quota_fn: Callable[[DataFrame], int] | None = None,
) -> DataFrame:
    """Add a 1-based random rank within each group (``draw_no``) and its size (``group_rows``).

    Rows are ordered by a seeded hash of the unique ``keys``, so ranks are deterministic across
    input orders, partitionings and retries. The hash's high bits give even buckets without
    sampling. ``quota_fn`` optionally derives a ``quota`` from all groups' ``group_rows`` with no
    extra scan. Each group is then limited to that many rows, and later buckets are not shuffled.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (n_partitions * _BUCKETS_PER_PARTITION).bit_length()
    key_hash = F.xxhash64(F.lit(seed), *keys)
    counted = df.withColumn("draws", F.lit(1))
    bucketed = _with_bucket(
        counted, group_cols, F.shiftright(key_hash, 64 - bucket_bits)
    )

    offsets = _compute_bucket_offsets(bucketed, ["draws"])
    if quota_fn is not None:
        offsets = checkpoint(offsets)
        quota = quota_fn(
            offsets.filter("running_draws = 0").selectExpr("total_draws AS group_rows")
        )
        with_quota = offsets.withColumn("quota", F.lit(quota).cast("long"))
        offsets = broadcast_if_small(with_quota.filter("running_draws < quota"))
    ranked = (
        _compute_running_totals(bucketed, offsets, [key_hash, *keys], ["draws"])
        .drop("draws")
        .withColumnsRenamed({"running_draws": "draw_no", "total_draws": "group_rows"})
    )
    return ranked if quota_fn is None else ranked.filter("draw_no <= quota")


def _with_bucket(
    df: DataFrame, group_cols: Sequence[str], bucket_id: Column
) -> DataFrame:
    # A struct key makes the join null-safe and lets it share one shuffle with the window.
    bucket_key = F.struct(
        F.struct(*group_cols).alias("group"), bucket_id.alias("slab_no")
    )
    return df.withColumn("_slab", bucket_key)


def _compute_bucket_offsets(
    bucketed: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's starting offsets and group totals, windowing over bucket subtotals."""
    subtotals = bucketed.groupBy("_slab").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("_slab.group")
    preceding_window = group_window.orderBy("_slab.slab_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        "_slab",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )


def _compute_running_totals(
    bucketed: DataFrame,
    offsets: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    bucket_window = Window.partitionBy("_slab").orderBy(*order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{c}": F.col(f"running_{c}") + F.sum(c).over(running_window)
        for c in value_cols
    }
    return bucketed.join(offsets, "_slab").withColumns(running_totals).drop("_slab")
