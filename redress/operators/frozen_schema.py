"""Infer a baseline schema and validate incoming batches against it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.core import explode_records, ratio_exceeds, to_sql_literals
from redress.operators.column_stats import compute_approx_profile
from redress.operators.partitioning import collect_bounded
from redress.sources.schemas import BOOLEAN, DOUBLE, STRING, build_schema
from redress.sources.workspace import checkpoint

MAX_DOMAIN_SIZE = 100
MAX_UNEXPECTED_FRACTION = 0.1

FROZEN_SCHEMA = build_schema(
    column_name=STRING,
    domain_value=STRING,
    data_type=STRING,
    present_share=DOUBLE,
    is_required=BOOLEAN,
)

ANOMALIES = (
    "missing_column",
    "retyped_column",
    "presence_anomaly",
    "strict_anomaly",
    "relaxed_anomaly",
)


def infer_schema(df: DataFrame) -> DataFrame:
    """Infer each column's type, completeness and domain, returning one row per domain value.

    A string column has a domain if it holds at most ``MAX_DOMAIN_SIZE`` distinct values; any
    other column gets a single row with a null value.
    """
    dtypes = dict(df.dtypes)
    # Use approximate distinct counts to exclude free text, so only small value sets are shuffled.
    stats = checkpoint(compute_approx_profile(df))
    # Collects at most one row per column to the driver.
    low_cardinality = stats.filter(
        F.col("approx_distinct") <= 2 * MAX_DOMAIN_SIZE
    ).collect()
    candidate_cols = [
        row.column_name
        for row in low_cardinality
        if dtypes[row.column_name] == "string"
    ]

    if candidate_cols:
        domain_size = F.count("*").over(Window.partitionBy("column_name"))
        values = (
            df.unpivot([], candidate_cols, "column_name", "domain_value")
            .dropna()
            .distinct()
        )
        domains = values.withColumn("size", domain_size).filter(
            F.col("size") <= MAX_DOMAIN_SIZE
        )
        stats = stats.join(domains, "column_name", "left")
    else:
        stats = stats.withColumn("domain_value", F.lit(None).cast("string"))
    type_map_sql = f"map_from_arrays(array({to_sql_literals(dtypes)}), array({to_sql_literals(dtypes.values())}))"
    return stats.selectExpr(
        "column_name",
        "domain_value",
        f"{type_map_sql}[column_name] AS data_type",
        "try_divide(n_present, n_present + n_null) AS present_share",
        "n_null = 0 AS is_required",
    )


@dataclass(frozen=True)
class Expectation:
    """The frozen schema's constraints for one column; an empty domain allows any value."""

    column: str
    data_type: str
    is_required: bool
    domain: tuple[str, ...]

    def is_outside(self) -> Column:
        """Return whether the value is outside the domain; nulls are not violations."""
        if not self.domain:
            return F.lit(False)
        return F.expr(
            f"string(`{self.column}`) NOT IN ({to_sql_literals(self.domain)})"
        )


def build_expectations(
    frozen_schema: DataFrame, columns: Sequence[str]
) -> list[Expectation]:
    """Build expectations for the given columns from the output of ``infer_schema``."""
    selected = frozen_schema.filter(F.col("column_name").isin(*columns))
    entries = collect_bounded(selected, len(columns) * MAX_DOMAIN_SIZE, "domain values")

    def build_expectation(column: str) -> Expectation:
        matches = [entry for entry in entries if entry.column_name == column]
        if not matches:
            raise ValueError(f"the frozen schema does not describe {column}")
        domain = sorted(
            entry.domain_value for entry in matches if entry.domain_value is not None
        )
        return Expectation(
            column, matches[0].data_type, matches[0].is_required, tuple(domain)
        )

    return [build_expectation(column) for column in columns]


def check_expectations(
    df: DataFrame,
    expectations: Sequence[Expectation],
    max_unexpected_fraction: float = MAX_UNEXPECTED_FRACTION,
) -> DataFrame:
    """Return one row per expectation with its counts and a flag for each of the ``ANOMALIES``.

    Any out-of-domain value is a strict anomaly. A relaxed anomaly requires more than
    ``max_unexpected_fraction`` of the non-null values to be out of domain.
    """
    dtypes = dict(df.dtypes)

    def build_result(expectation: Expectation) -> Column:
        exists = expectation.column in dtypes
        n_present = F.count(F.col(expectation.column) if exists else F.lit(None))
        n_missing = F.count("*") - n_present
        n_outside = F.count_if(expectation.is_outside() if exists else F.lit(False))
        return F.struct(
            F.lit(expectation.column).alias("column_name"),
            n_present.alias("n_present"),
            n_missing.alias("n_missing"),
            n_outside.alias("n_outside"),
            F.coalesce(1 - F.try_divide(n_outside, n_present), F.lit(1.0)).alias(
                "domain_mass"
            ),
            (F.lit(expectation.is_required) & (n_missing > 0)).alias(
                "presence_anomaly"
            ),
            (n_outside > 0).alias("strict_anomaly"),
            ratio_exceeds(n_outside, n_present, max_unexpected_fraction).alias(
                "relaxed_anomaly"
            ),
            F.lit(not exists).alias("missing_column"),
            F.lit(exists and dtypes[expectation.column] != expectation.data_type).alias(
                "retyped_column"
            ),
        )

    report = df.agg(F.array(*map(build_result, expectations)).alias("findings"))
    return report.select(F.inline_outer("findings"))


def alerts(report: DataFrame) -> DataFrame:
    """Return one row per anomaly flagged by ``check_expectations``."""
    id_cols = ["column_name", "n_missing", "n_outside"]
    flags = report.unpivot(id_cols, list(ANOMALIES), "anomaly", "found")
    return flags.filter("found").drop("found")


def find_unexpected_values(
    complaints: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return each out-of-domain value with its row count and ``date_received`` range.

    Supports both batch and streaming DataFrames.
    """
    unexpected_values = explode_records(
        {
            "column_name": F.lit(expectation.column),
            "unexpected_value": F.when(
                expectation.is_outside(), F.col(expectation.column).cast("string")
            ),
        }
        for expectation in expectations
    )
    return (
        complaints.select("date_received", unexpected_values)
        .filter(F.col("unexpected_value").isNotNull())
        .groupBy("column_name", "unexpected_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("date_received").alias("first_received"),
            F.max("date_received").alias("last_received"),
        )
    )
