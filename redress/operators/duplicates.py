"""Duplicate detection and deduplication of complaints by narrative text."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.text import sha256_digest
from redress.operators.partitioning import skew_aware_join, keep_first
from redress.sources.workspace import checkpoint


def find_duplicate_texts(complaints: DataFrame) -> DataFrame:
    """Return each ``complaint`` text that has exact duplicates, with its row count ``n_rows``.

    Digests are counted first, so only the duplicate texts are shuffled.
    """
    duplicate_counts = checkpoint(count_rows_per_text(complaints).filter("n_rows > 1"))
    duplicates_df = skew_aware_join(
        _with_digest(complaints), duplicate_counts, ["text_digest"], "n_rows"
    )
    return duplicates_df.select("complaint", "n_rows").distinct()


def count_rows_per_text(complaints: DataFrame) -> DataFrame:
    """Return ``text_digest`` and ``n_rows`` per distinct ``complaint`` without shuffling text."""
    return (
        _with_digest(complaints)
        .groupBy("text_digest")
        .agg(F.count("*").alias("n_rows"))
    )


def find_rows_with_duplicate_text(complaints: DataFrame) -> DataFrame:
    """Return the full rows whose ``complaint`` text has an exact duplicate in another row."""
    duplicate_counts = checkpoint(count_rows_per_text(complaints).filter("n_rows > 1"))
    duplicates_df = skew_aware_join(
        _with_digest(complaints),
        duplicate_counts,
        ["text_digest"],
        "n_rows",
        "left_semi",
    )
    return duplicates_df.select(complaints.columns)


def deduplicate_by_text(
    complaints: DataFrame, dedup_fn: Callable[..., DataFrame] = keep_first
) -> DataFrame:
    """Lowercase ``complaint`` and keep the row with the lowest ID per product and text.

    For a stored table, ``dedup_fn`` may be ``keep_first_of_stored``.
    """
    lowercased_df = complaints.withColumn("complaint", F.lower("complaint"))
    order_by = ["complaint_id", "department", "complaint_hindi"]
    hashed_df = lowercased_df.withColumn(
        "text_digest", sha256_digest(F.col("complaint"))
    )
    return dedup_fn(hashed_df, ["product", "text_digest"], order_by).drop("text_digest")


def drop_incomplete(complaints: DataFrame) -> DataFrame:
    """Drop rows with a null label or narrative."""
    return complaints.dropna(subset=["product", "department", "complaint"])


def _with_digest(complaints: DataFrame) -> DataFrame:
    non_null_df = complaints.filter(F.col("complaint").isNotNull())
    return non_null_df.withColumn("text_digest", sha256_digest(F.col("complaint")))
