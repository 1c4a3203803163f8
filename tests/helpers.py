"""Helpers for building test DataFrames and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redress.sources.schemas import TABLES


def make_arrow_table(name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name]))


def make_table_df(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name])


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_records(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each text and return a mapping from input to output."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = collect_column(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def with_read_counter(df: DataFrame, column: str) -> tuple[DataFrame, Accumulator]:
    """Instrument ``df`` with an accumulator that counts rows read, regardless of column pruning."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def count_rows(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return pa.repeat(True, len(values))

    return df.where(count_rows.asNondeterministic()(column)), rows_read


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""

    def sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert expected, "the comparison would be vacuous"
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
