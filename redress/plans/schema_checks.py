"""Persist a frozen schema and validate incoming batches against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from redress.operators import frozen_schema
from redress.operators.frozen_schema import (
    FROZEN_SCHEMA,
    MAX_UNEXPECTED_FRACTION,
    Expectation,
)
from redress.sources.parquet import read_parquet, write_parquet

# Columns that routing depends on, and their categorical subset.
CHECKED_COLUMNS = (
    "complaint",
    "product",
    "department",
    "issue",
    "company",
    "submitted_via",
)
CATEGORY_COLUMNS = ("product", "department", "issue", "submitted_via")


def freeze(complaints: DataFrame, path: str) -> DataFrame:
    """Infer a schema from trusted data, write it to ``path`` and return the stored copy."""
    return write_parquet(frozen_schema.infer_schema(complaints), path)


def load_expectations(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[Expectation]:
    """Load the expectations for ``columns`` from the frozen schema at ``path``."""
    return frozen_schema.build_expectations(
        read_parquet(spark, path, FROZEN_SCHEMA), columns
    )


def validate_incoming_batch(
    batch_df: DataFrame,
    schema_path: str,
    output_dir: str,
    columns: Sequence[str] = CHECKED_COLUMNS,
    max_unexpected_fraction: float = MAX_UNEXPECTED_FRACTION,
) -> DataFrame:
    """Write per-column ``findings`` and per-anomaly ``alerts``, and return the findings.

    Read ``batch_df`` without an explicit schema so that missing columns and type changes are
    detected.
    """
    expectations = load_expectations(batch_df.sparkSession, schema_path, columns)
    results = frozen_schema.check_expectations(
        batch_df, expectations, max_unexpected_fraction
    )
    findings = write_parquet(results, f"{output_dir}/findings")
    write_parquet(frozen_schema.alerts(findings), f"{output_dir}/alerts")
    return findings
