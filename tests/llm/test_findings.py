"""Tests for joining findings to texts with a Bloom filter, compared against a regular join."""

import pytest
from pyspark.sql import functions as F

from redress.llm.findings import bloom_join, split_by_bloom_filter
from redress.operators import partitioning
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_regular_join(spark, any_limits, how):
    df = make_df(
        spark, "id long, text string", [(n, "text") for n in [*range(400), 3, None]]
    )
    findings_df = make_df(
        spark, "id long, line_no int", [(n, 1) for n in [*range(0, 600, 3), None]]
    )
    expected_df = df.join(findings_df, "id", how)
    joined_df = bloom_join(df, findings_df, "id", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize(("limit", "most_false"), [(64 << 20, 0.02), (1, 0.7)])
def test_no_false_negatives_even_when_filter_is_saturated(
    spark, monkeypatch, limit, most_false
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", limit)
    key = F.struct(
        F.nullif("id", F.lit(5)).alias("id"), F.lit(b"digest").alias("digest")
    )
    df = spark.range(100_000).select(
        key.alias("key"), (F.col("id") % 5 == 0).alias("is_found")
    )
    splits = split_by_bloom_filter(df, df.filter("is_found"), "key")
    candidate_counts, unmatched_counts = (
        dict(split.groupBy("is_found").count().collect()) for split in splits
    )
    assert (
        candidate_counts[True] == 20_000
        and candidate_counts[False] <= most_false * 80_000
    )
    assert unmatched_counts == {False: 80_000 - candidate_counts[False]}


def test_empty_findings_produce_no_candidates(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 10)
