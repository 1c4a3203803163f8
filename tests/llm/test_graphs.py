"""Tests for connected components and bucket tiling."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from redress.llm.components import connected_components
from redress.llm.kernels.arrays import rebatch_by_key
from redress.llm.tiling import group_candidates, plan_tiles
from tests.helpers import collect_column, make_df
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("edges_per_task", [1_000, 25])
def test_components_of_chain_star_and_isolated_pairs(spark, edges_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 140)),
        (7_000, 7_000),
    ]
    edges += [(n, n + 1) for n in range(1_000, 1_020, 2)] * 2
    rng.shuffle(edges)
    non_loop_edges = [edge for edge in edges if edge[0] != edge[1]]
    components_df = connected_components(
        make_df(spark, "item long, root long", edges), edges_per_task
    )
    expected = find_connected_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def gather_buckets(spark, buckets):
    members = [
        (item, bucket_id, 10)
        for bucket_id, items in enumerate(buckets)
        for item in items
    ]
    return group_candidates(
        make_df(spark, "item long, bucket long, n_bytes int", members)
    )


def count_tile_pairs(items_df) -> tuple[Counter, int]:
    """Return the number of comparisons per item pair across all tiles, and the largest tile size."""
    tiles = defaultdict(list)
    for item, tile, side in sorted(plan_tiles(items_df).collect()):
        tiles[tile].append((item, side))
    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    pair_counts = Counter(
        (a, b)
        for (a, side_a), (b, side_b) in pairs
        if side_a is None or side_a != side_b
    )
    return pair_counts, max(map(len, tiles.values()), default=0)


def test_tiling_splits_skewed_bucket_and_compares_each_bucket_pair_once(
    spark, tiny_limits
):
    rng = random.Random(1)
    buckets = [
        range(100),
        *(sorted(rng.sample(range(300), rng.randint(1, 4))) for _ in range(120)),
    ]
    pair_counts, max_size = count_tile_pairs(
        gather_buckets(spark, buckets).withColumn("core", F.lit(None).cast("long"))
    )
    assert {
        pair_counts[pair] for items in buckets for pair in combinations(items, 2)
    } == {1}
    assert max_size <= 40


def test_near_duplicates_share_one_hub_and_skip_comparisons_within_core(
    spark, tiny_limits
):
    rng = random.Random(2)
    buckets = [
        [50, *(n for n in range(200) if n != 50 and rng.random() < 0.6)]
        for _ in range(20)
    ]
    items_df = gather_buckets(spark, buckets)
    assert set(collect_column(items_df, "hub")) == {50}
    pair_counts, _ = count_tile_pairs(
        items_df.withColumn("core", F.when(items_df.item > 0, items_df.hub))
    )
    assert pair_counts == {(0, n): 1 for n in range(1, 200)}


def test_rebatch_splits_on_key_boundaries():
    batch_keys = [[1, 1], [1], [], [1, 2, 2], [3], [3, 3], [4]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1, 1], [2, 2], [3, 3, 3], [4]]
