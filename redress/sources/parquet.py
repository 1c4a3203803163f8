"""Batch and streaming I/O for Parquet tables with a declared schema."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redress.sources import schemas
from redress.sources.files import claim_output_dir, is_file
from redress.sources.stored import read_stored_table


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_ranges: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Read a file or directory, failing fast if it is unreadable or missing a declared column.

    By default, Spark would fill a missing column with nulls. For a versioned table, this reads the
    latest committed snapshot. Each entry in ``partition_ranges`` prunes partitions to an inclusive
    range, provided the table has that column.
    """
    df = read_stored_table(spark, path)
    if df is None:
        df = spark.read.parquet(path)
        schemas.require_columns(df.schema, schema, path)
        if any(df.schema[field.name].dataType != field.dataType for field in schema):
            df = spark.read.schema(schema).parquet(path)
    schemas.require_columns(df.schema, schema, path)
    for name in (partition_ranges or {}).keys() & df.columns:
        df = df.filter(df[name].between(*partition_ranges[name]))
    return df.selectExpr(*schema.names)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any previous output, and read the result back."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(
        claim_output_dir(rows.sparkSession, path)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read a single file, or files arriving in a directory, as a stream."""
    if is_file(spark, path):
        # The file source treats a plain path as a directory, but a glob can match a single file.
        path = re.sub(r"[][{}*?\\]", r"\\\g<0>", path) + "{}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path).selectExpr(*schema.names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a declared table from ``data_dir`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])
