"""Tests for physical plan properties that determine query performance on large tables."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from redress.operators import partitioning, sampling
from redress.operators.profiling import profile
from redress.queries import curation, datasets, evaluation, intake, profiling
from redress.sources.features import feature_table, read_features
from redress.sources.parquet import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_inputs(monkeypatch, many_partitions):
    monkeypatch.setattr(partitioning, "_MIN_SPLIT_BYTES", 0)
    monkeypatch.setattr(partitioning, "_ROW_GROUP_BYTES", 0)


@pytest.mark.parametrize(
    "query",
    [
        profiling.quality_violations,
        datasets.unpivot_languages,
        evaluation.decode_predictions,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, small_dir, large_inputs, query):
    assert not re.search(r"\bExchange ", get_executed_plan(query(spark, small_dir)))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.top_categories, "product:string,issue:string"),
        (datasets.stratified_split, "entity_id:bigint,product:string"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    plan = get_executed_plan(query(spark, small_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {columns}


@pytest.mark.parametrize(
    "query",
    [curation.dedupe_text, curation.curation_funnel, intake.service_success_rates],
)
def test_partial_aggregation_runs_before_shuffle(spark, small_dir, large_inputs, query):
    plan = get_executed_plan(query(spark, small_dir))
    pre_shuffle_plan = plan[plan.rindex("Exchange ") :]
    assert "partial_" in pre_shuffle_plan and "Window" not in plan
    assert plan.count("FileScan") == 1


def test_curation_funnel_tokenizes_each_narrative_once(spark, small_dir):
    assert (
        get_executed_plan(curation.curation_funnel(spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("table", "column", "job", "n_scans"),
    [
        ("complaints", "complaint", profile, 1),
        (
            "labeled_complaints",
            "product",
            lambda df: sampling.undersample(df, "product"),
            2,
        ),
    ],
)
def test_job_avoids_redundant_input_scans(
    spark, small_dir, table, column, job, n_scans
):
    read_counter = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(values: pa.Array) -> pa.Array:
        read_counter.add(len(values))
        return values

    df = read_table(spark, small_dir, table)
    assert job(
        df.withColumn(column, count_reads.asNondeterministic()(column))
    ).collect()
    assert read_counter.value == n_scans * df.count()


def test_read_features_prunes_partitions_by_year(spark, small_dir, tmp_path):
    labeled_df = read_table(spark, small_dir, "labeled_complaints")
    table = feature_table(spark, str(tmp_path))
    for parity in (0, 1):
        table.append(labeled_df.filter(F.col("entity_id") % 2 == parity))
    features_df = read_features(spark, str(tmp_path), (2018, 2020))
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[[^]]*feature_year#\d+ >= 2018",
                get_executed_plan(features_df),
            )
        )
        == 2
    )
    assert sorted(features_df.collect()) == sorted(
        labeled_df.filter(sampling.in_years()).collect()
    )
