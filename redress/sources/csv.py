"""Read and write CSV files with a header so that all values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.sources.files import claim_output_dir

# Multiline CSV files are not splittable, so cap the file size to bound each read task's input.
ROWS_PER_FILE = 200_000
BYTES_PER_FILE = 32 << 20

_ROWS_PER_CHUNK = 256
# Per-field overhead: two quotes and a delimiter.
_BYTES_PER_FIELD = 3

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write or overwrite a CSV export, with nulls as empty fields and empty strings as ``""``.

    ``rows`` is evaluated twice: the first pass estimates how many rows fit in ``BYTES_PER_FILE``.
    """
    writer = rows.write.options(
        maxRecordsPerFile=_estimate_rows_per_file(rows), **_CSV_OPTIONS
    )
    writer.mode("overwrite").csv(
        claim_output_dir(rows.sparkSession, path), lineSep="\n"
    )


def _estimate_rows_per_file(rows: DataFrame) -> int:
    """Estimate rows per file from the largest chunk in bytes, since long rows may be clustered."""
    fields_df = rows.toDF(*(f"field_{i}" for i in range(len(rows.columns))))
    row_text = F.concat_ws(
        "", *(fields_df[name].cast("string") for name in fields_df.columns)
    )
    sizes_df = fields_df.select(
        (F.octet_length(row_text) + _BYTES_PER_FIELD * len(rows.columns)).alias("size"),
        F.expr(f"monotonically_increasing_id() DIV {_ROWS_PER_CHUNK}").alias("stretch"),
    )
    chunks_df = sizes_df.groupBy("stretch").agg(
        F.max("size").alias("one"), F.sum("size").alias("all")
    )
    max_row_bytes, max_chunk_bytes = chunks_df.agg(F.max("one"), F.max("all")).first()
    if max_row_bytes is None:
        return ROWS_PER_FILE
    row_limit = max(
        BYTES_PER_FILE // max_row_bytes,
        BYTES_PER_FILE // max_chunk_bytes * _ROWS_PER_CHUNK,
        1,
    )
    return min(row_limit, ROWS_PER_FILE)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match ``schema``.

    Without a schema (e.g. for external files), column types and line endings are inferred.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
    # Empty fields are null regardless of nullValue; a unique sentinel keeps "" an empty string.
    reader = reader.option("nullValue", uuid.uuid4().hex)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    # An explicit lineSep stops the parser from normalizing carriage returns inside values.
    return reader.csv(path, schema=schema, enforceSchema=False, lineSep="\n")
