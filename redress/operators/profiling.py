"""Data profiling reports on complaint class distributions, yearly trends and text lengths."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.core import explode_records, ratio_below, ratio_exceeds, is_true
from redress.functions.text import sha256_digest
from redress.operators.duplicates import count_rows_per_text
from redress.operators.language import ENGLISH, HINDI
from redress.operators.quality import resolved_before_received
from redress.sources.counters import ObservedCounters
from redress.sources.workspace import checkpoint

CLASS_COLUMNS = ("product", "department", "issue")
MINORITY_SHARE = 0.01
OUTLIER_LENGTH = 6_000

# Relative year-over-year change that each count must exceed to be flagged as significant.
SIGNIFICANT_CHANGE = {"complaint": 0.5, "product": 0.3, "issue": 0.3}

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def is_outlier(max_length: int = OUTLIER_LENGTH) -> Column:
    """Return whether ``complaint`` is longer than ``max_length``; null for null input."""
    return F.length("complaint") > max_length


def find_length_outliers(
    complaints: DataFrame, max_length: int = OUTLIER_LENGTH
) -> DataFrame:
    """Return rows over ``max_length``, with their length and the outlier count and percentage."""
    n_rows, n_outliers = complaints.agg(
        F.count("*"), F.count_if(is_outlier(max_length))
    ).first()
    return complaints.filter(is_outlier(max_length)).withColumns(
        {
            "complaint_length": F.length("complaint"),
            "n_outliers": F.lit(n_outliers).cast("long"),
            "outlier_percent": F.try_divide(F.lit(100.0 * n_outliers), F.lit(n_rows)),
        }
    )


def compute_length_percentiles(
    complaints: DataFrame, group_col: str = "company"
) -> DataFrame:
    """Compute text count, max length and approximate length percentiles per group and language."""
    lengths = explode_records(
        {"lang": F.lit(lang), "length": F.length(column)}
        for lang, column in ((ENGLISH, "complaint"), (HINDI, "complaint_hindi"))
    )
    percentiles = F.percentile_approx(
        "length", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        complaints.select(group_col, lengths)
        .filter(F.col("length").isNotNull())
        .groupBy(group_col, "lang")
        .agg(
            F.count("*").alias("n_texts"),
            F.max("length").alias("max_length"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def compute_class_distribution(
    complaints: DataFrame,
    columns: Sequence[str] = CLASS_COLUMNS,
    minority_share: float = MINORITY_SHARE,
) -> DataFrame:
    """Compute row count and share per column value, including null, and flag minority classes."""
    return _compute_class_shares(
        complaints, columns, F.lit(complaints.count()), minority_share
    )


def get_top_classes(
    complaints: DataFrame, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return each column's most frequent values, ranked from 1; ties sort by value, nulls last."""
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("n_rows"), F.asc_nulls_last("class_value")
    )
    return (
        compute_class_distribution(complaints, columns)
        .withColumn("class_rank", F.row_number().over(rank_window))
        .filter(F.col("class_rank") <= limit)
        .select("column_name", "class_rank", "class_value", "n_rows", "share")
    )


def compute_yearly_trends(complaints: DataFrame) -> DataFrame:
    """Count complaints and distinct products and issues by year received, with relative changes.

    Each year is compared with the previous year in the data. Null counts as a distinct product
    and issue. Rows without a date are grouped under a null year, which is not compared.
    """
    yearly = (
        complaints.groupBy(
            F.year("date_received").alias("receipt_year"), "product", "issue"
        )
        .agg(F.count("*").alias("n_rows"), F.count("complaint_id").alias("n_ids"))
        .groupBy("receipt_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_ids").alias("complaint_count"),
            F.count_distinct(F.struct("product")).alias("product_count"),
            F.count_distinct(F.struct("issue")).alias("issue_count"),
        )
    )
    # The window only processes one row per year.
    year_window = Window.partitionBy(F.col("receipt_year").isNull()).orderBy(
        "receipt_year"
    )
    changes, is_significant = {}, F.lit(False)
    for metric, threshold in SIGNIFICANT_CHANGE.items():
        current = F.col(f"{metric}_count")
        previous = F.lag(F.when(current > 0, current)).over(year_window)
        changes[f"{metric}_change"] = current / previous - 1
        is_significant |= ratio_exceeds(F.abs(current - previous), previous, threshold)
    return yearly.withColumns({**changes, "is_significant": is_true(is_significant)})


def summarize_complaints(complaints: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, date range and data quality issue counts."""
    table_stats = complaints.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(complaints.columns)).alias("n_columns"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
        F.count_distinct("complaint_id").alias("n_ids"),
        F.count_if(resolved_before_received()).alias("n_inconsistent"),
        F.count_if(is_outlier()).alias("n_outliers"),
    )
    n_duplicates = F.count_if(F.col("n_rows") > 1).alias("n_duplicate_texts")
    combined = table_stats.unionByName(
        count_rows_per_text(complaints).agg(n_duplicates), allowMissingColumns=True
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def profile(complaints: DataFrame) -> DataFrame:
    """Build class, year and duplicate-text reports for complaints that have a narrative.

    ``warning`` flags minority classes, years with significant change and duplicate narratives.
    """
    # Scan the narratives only once; all reports read from the checkpointed projection.
    text_digest = sha256_digest(F.col("complaint")).alias("text_digest")
    counters = ObservedCounters()
    projected = complaints.select(
        "complaint_id", "date_received", *CLASS_COLUMNS, text_digest
    )
    projected = checkpoint(counters.count(projected, "n_rows"))
    total = F.lit(counters.values()["n_rows"])
    class_report = _compute_class_shares(
        projected, CLASS_COLUMNS, total, MINORITY_SHARE
    ).drop("share")
    year_report = compute_yearly_trends(projected).select(
        F.lit("year"), F.col("receipt_year").cast("string"), "n_rows", "is_significant"
    )
    duplicate_report = (
        projected.groupBy("text_digest")
        .agg(F.count("*").alias("n_rows"))
        .groupBy((F.col("n_rows") > 1).alias("repeated"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            F.lit("text"),
            F.expr("if(repeated, 'repeated', 'single')"),
            "n_rows",
            "repeated",
        )
    )
    report = reduce(DataFrame.union, [class_report, year_report, duplicate_report])
    return report.toDF("report", "item", "n_rows", "warning").select(
        "report",
        "item",
        "n_rows",
        F.try_divide("n_rows", total).alias("share"),
        "warning",
    )


def _compute_class_shares(
    complaints: DataFrame, columns: Sequence[str], total: Column, minority_share: float
) -> DataFrame:
    n_rows = F.count("*")
    return (
        complaints.unpivot([], list(columns), "column_name", "class_value")
        .groupBy("column_name", "class_value")
        .agg(
            n_rows.alias("n_rows"),
            F.try_divide(n_rows, total).alias("share"),
            ratio_below(n_rows, total.cast("long"), minority_share).alias(
                "is_minority"
            ),
        )
    )
