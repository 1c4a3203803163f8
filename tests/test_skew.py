"""Tests that operators return complete results and keep partitions balanced under key skew."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from redress.operators import numbering, partitioning, slicing
from redress.sources.parquet import read_table, stream_parquet
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_df,
    largest_partition_share,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 7 and a few have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 != 0 THEN id % 900 END")
    return spark.range(6_000, numPartitions=16).withColumn("key", key)


def test_row_numbers_are_consecutive_ordered_and_balanced_across_partitions(skewed):
    numbered_df = numbering.with_row_number(
        skewed.drop("id"), [F.asc_nulls_last("key")], "place", 10
    )
    rows = sorted(numbered_df.collect(), key=lambda row: row.place)
    keys = [row.key for row in rows]
    assert [row.place for row in rows] == list(range(10, 6_010))
    assert keys == sorted(
        collect_column(skewed, "key"), key=lambda key: (key is None, key)
    )
    assert largest_partition_share(numbered_df) < 0.25


def test_row_numbers_are_stable_after_losing_shuffle_output_and_cached_blocks(
    spark, skewed
):
    numbered_df = numbering.with_row_number(skewed, ["key"], "place")
    original_rows = numbered_df.collect()
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(numbered_df.select("*").collect(), original_rows)


def test_with_row_number_handles_empty_input(skewed):
    assert numbering.with_row_number(skewed.limit(0), ["key"], "place").collect() == []


def test_running_totals_match_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.randint(0, 9))
        for n in range(900)
    ]
    expected = []
    for group in ("a", "b", None):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    df = make_df(spark, "team string, step int, n int", rows)
    totals_df = numbering.with_running_totals(df, ["team"], [F.desc("step")], ["n"])
    assert_same_rows(totals_df.collect(), expected)


def test_random_rank_numbers_each_group_without_partition_skew(skewed):
    ranked_df = numbering.with_random_rank(skewed, ["id"], ["key"], seed=1)
    ranks_by_group = {}
    for row in ranked_df.collect():
        ranks_by_group.setdefault((row.key, row.group_rows), []).append(row.draw_no)
    assert all(
        sorted(ranks) == list(range(1, size + 1))
        for (_, size), ranks in ranks_by_group.items()
    )
    assert sum(map(len, ranks_by_group.values())) == 6_000
    assert largest_partition_share(ranked_df.filter("draw_no > 0")) < 0.3


def test_keep_first_orders_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "b", None),
        (1, "b", 5),
        (2, "a", 1),
        (2, "B", 2),
        (None, None, None),
    ]
    df = make_df(spark, "key int, name string, n int", rows * 2)
    deduplicated_df = partitioning.keep_first(df, ["key"], copies=F.count("*"))
    assert_same_rows(
        deduplicated_df.collect(),
        [(1, "b", 5, 6), (2, "B", 2, 4), (None, None, None, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_with_large_table_avoids_shuffling_hot_keys(
    skewed, monkeypatch, how
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 500)
    key_counts_df = skewed.groupBy("key").count().filter("key < 800")
    joined_df = partitioning.skew_aware_join(
        skewed, key_counts_df, ["key"], "count", how
    )
    assert not partitioning.fits_broadcast(key_counts_df)
    assert_same_rows(
        joined_df.collect(), skewed.join(key_counts_df, "key", how).collect()
    )
    assert largest_partition_share(joined_df) < 0.2


def test_fits_broadcast_accounts_for_value_byte_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 1_000)
    assert partitioning.fits_broadcast(
        make_df(spark, "text string", [("short",), (None,)])
    )
    assert not partitioning.fits_broadcast(
        make_df(spark, "text string", [("क" * 400,)])
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(partitioning.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        partitioning.collect_bounded(spark.range(3), 2, "things")


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10, numPartitions=1)
    large_df = spark.range(10**13)
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        partitioning.repartition_if_small(small_df).rdd.getNumPartitions()
        == parallelism
    )
    assert partitioning.repartition_if_small(large_df) is large_df


def test_ranges_from_separate_runs_cover_each_row_exactly_once(spark, odd_dir):
    complaints_df = read_table(spark, odd_dir, "complaints")
    head_df = slicing.take_range(slicing.with_slices(complaints_df, 100), 0, 300)
    tail_df = slicing.take_range(
        slicing.with_slices(complaints_df.repartition(5), 100), 300, 10_000
    )
    assert set(collect_column(head_df, "slice_no")) == {0, 1, 2}
    assert_same_rows(
        head_df.union(tail_df).select(complaints_df.columns).collect(),
        complaints_df.collect(),
    )


def test_stream_is_partially_deduplicated_before_shuffle(spark, skewed, tmp_path):
    keys_df = skewed.select("key").dropna()
    keys_df.write.parquet(f"{tmp_path}/in")
    deduplicated_df = partitioning.deduplicate_by_key(
        stream_parquet(spark, f"{tmp_path}/in", keys_df.schema), "key"
    )
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    query = writer.trigger(availableNow=True).start(f"{tmp_path}/out")
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").collect(), keys_df.distinct().collect()
    )
    state_metrics = query.lastProgress.stateOperators[0].customMetrics
    assert (
        state_metrics["numDroppedDuplicateRows"] < keys_df.filter("key = 7").count() - 1
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_keep_first_of_stored_shuffles_only_duplicate_keys_when_broadcastable(
    spark, monkeypatch, broadcast_bytes
):
    shuffled_row_counts = []
    original_keep_first = partitioning.keep_first

    def keep_first_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_keep_first(df, *args)

    monkeypatch.setattr(partitioning, "keep_first", keep_first_spy)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    unique_key_rows = [(f"text {key}", key) for key in range(10, 110)]
    duplicate_key_rows = [
        (None, 1),
        ("b", 1),
        ("a", 2),
        ("a", 2),
        ("z", None),
        ("y", None),
    ]
    df = make_df(spark, "name string, key int", unique_key_rows + duplicate_key_rows)
    deduplicated_df = partitioning.keep_first_of_stored(df, ["key"])
    assert_same_rows(
        deduplicated_df.collect(), [*unique_key_rows, ("b", 1), ("a", 2), ("y", None)]
    )
    assert shuffled_row_counts == [6 if broadcast_bytes else 106]
