"""Data quality and profiling reports on the raw export, without deduplication."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import is_true
from redress.operators import column_stats, duplicates, profiling, quality
from redress.plans import schema_checks
from redress.plans.schema_checks import CATEGORY_COLUMNS, CHECKED_COLUMNS
from redress.queries.curation import RUN_DATE
from redress.sources.parquet import read_table, stream_table, table_path
from redress.sources.workspace import new_scratch_path
from redress.streaming.monitors import UnseenCategoryMonitor

# Complaints received before this date are the trusted baseline for validating incoming batches.
SCHEMA_CUTOFF_DATE = date(2023, 1, 1)


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each data quality rule."""
    return quality.count_rule_violations(_read_complaints(spark, data_dir), RUN_DATE)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level consistency and format violations to be corrected at the source."""
    return quality.find_correctable_violations(_read_complaints(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the export's size, date range and data quality issue counts in one row."""
    return profiling.summarize_complaints(_read_complaints(spark, data_dir))


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusually long narratives and their percentage of all rows."""
    narratives = _read_complaints(spark, data_dir).select("complaint_id", "complaint")
    return profiling.find_length_outliers(narratives)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles per company and language, for choosing truncation limits."""
    return profiling.compute_length_percentiles(_read_complaints(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product, department and issue distributions and flag minority classes."""
    return profiling.compute_class_distribution(_read_complaints(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products and top five issues by frequency."""
    return profiling.get_top_classes(
        _read_complaints(spark, data_dir), ["product", "issue"]
    )


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly volume, category cardinality and their changes; flag significant shifts."""
    return profiling.compute_yearly_trends(_read_complaints(spark, data_dir)).drop(
        "n_rows"
    )


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find narratives that were submitted more than once, such as form letters."""
    return duplicates.find_duplicate_texts(_read_complaints(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows whose narrative also appears in another row."""
    return duplicates.find_rows_with_duplicate_text(_read_complaints(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics to identify mostly null, constant and free-text columns."""
    return column_stats.compute_exact_profile(_read_complaints(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lightweight daily profile with approximate distinct counts for every column."""
    return column_stats.compute_approx_profile(_read_complaints(spark, data_dir))


def freeze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each column's type, completeness and value domain as the baseline for new batches."""
    return schema_checks.freeze(
        _read_complaints(spark, data_dir), new_scratch_path(spark, "schema")
    )


def detect_schema_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate newer complaints against the pre-cutoff schema with strict and relaxed checks."""
    schema_path = _write_baseline_schema(spark, data_dir, CHECKED_COLUMNS)
    incoming_df = spark.read.parquet(table_path(data_dir, "complaints")).filter(
        ~_is_before_cutoff()
    )
    anomalies_df = schema_checks.validate_incoming_batch(
        incoming_df, schema_path, new_scratch_path(spark, "anomalies")
    )
    return anomalies_df.drop("missing_column", "retyped_column")


def stream_schema_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect category values in the complaint stream that are not in the baseline schema."""
    schema_path = _write_baseline_schema(spark, data_dir, CATEGORY_COLUMNS)
    expectations = schema_checks.load_expectations(spark, schema_path, CATEGORY_COLUMNS)
    monitor = UnseenCategoryMonitor(
        spark, new_scratch_path(spark, "category-watch"), expectations
    )
    return monitor.catch_up(stream_table(spark, data_dir, "complaints"))


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaints")


def _is_before_cutoff() -> Column:
    return is_true(F.col("date_received") < SCHEMA_CUTOFF_DATE)


def _write_baseline_schema(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> str:
    path = new_scratch_path(spark, "schema")
    schema_checks.freeze(
        _read_complaints(spark, data_dir).filter(_is_before_cutoff()).select(*columns),
        path,
    )
    return path
