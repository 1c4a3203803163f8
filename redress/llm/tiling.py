"""Co-locate items that share a hash bucket, without materializing candidate pairs.

Each item is assigned to a *hub*, the most central item of its largest bucket, and each hub's group
is hash-partitioned into as many *cells* as needed. A *tile* is a pair of cells that share a bucket,
or a cell paired with itself. Two items that share any number of buckets therefore appear together
in exactly one tile, an item is shuffled only to tiles where it has a candidate match, and a task
holds two cells at a time.

A large group of near duplicates would still need a quadratic number of tiles, so its items are
first compared only with their hub. The matching items form a *core*, within which further
comparisons are skipped, so such a group costs one comparison per item.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.llm.kernels.arrays import run_bounds, rebatch_by_key
from redress.llm.kernels.memory import releasing
from redress.operators.partitioning import broadcast_if_small, skew_aware_join
from redress.sources.workspace import checkpoint

CELL_BYTES = 4 << 20
CELL_ITEMS = 2048
# To give every task a tile, large groups are split more than memory requires, down to this size.
MIN_CELL_ITEMS = 64

# A batch slice and the indices of its left and right items within that slice. Left items come
# first; for a cell paired with itself, both sides are the same array.
Tile = tuple[slice, np.ndarray, np.ndarray]

# Maps a batch and its tiles to ``MATCH_SCHEMA`` rows, one per matched item per tile. Each row has
# the first item of the tile that the item is connected to, and the weight of its matches there.
Comparator = Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch]
MATCH_SCHEMA = "item long, root long, links long"


def group_candidates(members: DataFrame) -> DataFrame:
    """Return each ``item`` that shares a bucket, with those ``buckets``, ``hub`` and ``n_cells``.

    ``n_cells`` is the number of cells in the hub's group. ``members`` has one row per ``item`` and
    ``bucket``, with the item's ``n_bytes``.
    """
    item_count = F.count("*").alias("crowd")
    shared_buckets_df = checkpoint(
        members.groupBy("bucket").agg(item_count).filter("crowd > 1")
    )
    grouped_by_item = skew_aware_join(
        members, shared_buckets_df, ["bucket"], "crowd"
    ).groupBy("item")
    candidates_df = checkpoint(
        grouped_by_item.agg(
            F.sum("crowd").alias("centrality"),
            F.max(F.struct("crowd", "bucket"))["bucket"].alias("bucket"),
            F.max("n_bytes").alias("n_bytes"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    hubs_df = (
        candidates_df.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "item"))["item"].alias("hub"), item_count)
    )
    assigned_df = skew_aware_join(
        candidates_df, checkpoint(hubs_df), ["bucket"], "crowd"
    )

    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells_for_memory = F.sum(
        F.greatest(F.col("n_bytes") / CELL_BYTES, F.lit(1 / CELL_ITEMS))
    )
    cells_for_parallelism = F.least(
        F.count("*") / MIN_CELL_ITEMS, F.lit(math.isqrt(2 * n_tasks))
    )
    n_cells = F.ceil(F.greatest(cells_for_memory, cells_for_parallelism)).alias(
        "n_cells"
    )
    large_groups_df = checkpoint(
        assigned_df.groupBy("hub").agg(n_cells, item_count).filter("n_cells > 1")
    )
    items_df = skew_aware_join(
        assigned_df.select("item", "buckets", "hub"),
        large_groups_df,
        ["hub"],
        "crowd",
        "left",
    )
    return checkpoint(items_df.drop("crowd").fillna({"n_cells": 1}))


def find_cores(
    items_df: DataFrame, contents_df: DataFrame, comparator: Comparator
) -> DataFrame:
    """Add a ``core`` column to the output of ``group_candidates``.

    ``core`` is the hub if the item is in a multi-cell group and matches its hub, otherwise null.
    ``contents_df`` has one row per ``item``, with the columns that ``comparator`` needs.
    """
    large_groups_df = items_df.filter("n_cells > 1")
    if large_groups_df.isEmpty():
        return items_df.withColumn("core", F.lit(None).cast("long"))
    members_df = _with_cell(large_groups_df).selectExpr(
        "item", "cell AS tile", "true AS is_right"
    )
    hubs_df = _with_cell(large_groups_df).selectExpr("hub", "cell", "false").distinct()
    matches_df = _run_comparisons(
        broadcast_if_small(members_df.union(hubs_df)), contents_df, comparator
    )
    cores_df = checkpoint(
        matches_df.selectExpr("item", "root AS hub", "root AS core").distinct()
    )
    return items_df.join(broadcast_if_small(cores_df), ["item", "hub"], "left")


def plan_tiles(items_df: DataFrame) -> DataFrame:
    """Assign each ``item`` from ``find_cores`` to its tiles, with its side in each ``tile``."""
    item_buckets_df = _with_cell(items_df, "core").select(
        "item",
        "cell",
        F.struct("core").alias("origin"),
        F.explode("buckets").alias("bucket"),
    )
    buckets_df = item_buckets_df.groupBy("bucket").agg(
        F.collect_set(F.struct("cell", "origin.core")).alias("cells"),
        F.collect_set("origin").alias("origins"),
        F.count("*").alias("crowd"),
    )
    core = F.col("origin.core")
    cell = F.col("cell")
    partner = F.col("partner")
    cells_outside_core = F.filter(
        "cells", lambda other: F.coalesce(other["core"] != core, F.lit(True))
    )
    multi_cell_buckets_df = checkpoint(
        buckets_df.filter(F.size("cells") > 1)
        .withColumn("origin", F.explode("origins"))
        .select(
            "bucket", "origin", "crowd", cells_outside_core["cell"].alias("partners")
        )
    )
    partners = F.coalesce("partners", F.when(core.isNull(), F.array(cell)))
    return (
        skew_aware_join(
            item_buckets_df,
            multi_cell_buckets_df,
            ["bucket", "origin"],
            "crowd",
            "left",
        )
        .groupBy("item", "cell")
        .agg(F.array_distinct(F.flatten(F.collect_list(partners))).alias("partners"))
        .withColumn("partner", F.explode("partners"))
        .select(
            "item",
            F.xxhash64(F.least(cell, partner), F.greatest(cell, partner)).alias("tile"),
            F.when(cell != partner, cell > partner).alias("is_right"),
        )
    )


def compare_in_tiles(
    items_df: DataFrame, contents_df: DataFrame, comparator: Comparator
) -> DataFrame:
    """Return the matches among items from ``find_cores`` that share a bucket but not a core."""
    return _run_comparisons(plan_tiles(items_df), contents_df, comparator)


def _with_cell(items_df: DataFrame, *extra_key_cols: str) -> DataFrame:
    salt = F.pmod(F.xxhash64("item"), "n_cells")
    return items_df.withColumn("cell", F.xxhash64("hub", salt, *extra_key_cols))


def _run_comparisons(
    plan_df: DataFrame, contents_df: DataFrame, comparator: Comparator
) -> DataFrame:
    @releasing
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield comparator(batch, _iter_tiles(batch))

    partitioned_df = (
        contents_df.join(plan_df, "item")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_right")
    )
    return partitioned_df.mapInArrow(compare_batches, MATCH_SCHEMA)


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    sides = batch["is_right"].to_pylist()
    for start, stop in pairwise(run_bounds(batch["tile"].to_numpy()).tolist()):
        indices = np.arange(stop - start)
        n_left = sides[start:stop].count(False)
        if sides[start] is None and len(indices) > 1:
            yield slice(start, stop), indices, indices
        elif 0 < n_left < len(indices):
            yield slice(start, stop), indices[:n_left], indices[n_left:]
