"""Corpus table schemas and DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from redress.sources.parquet import table_path
from redress.sources.workspace import new_scratch_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and cast it to its schema in ``TABLES``; vectors keep their stored precision."""
    raw_df = spark.read.parquet(table_path(data_dir, table_name))

    def cast_field(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return as_vector(raw_df, field.name)
        return raw_df[field.name].cast(field.dataType)

    return raw_df.select(*map(cast_field, StructType.fromDDL(TABLES[table_name])))


def as_vector(df: DataFrame, column: str) -> Column:
    """Cast the column to ``array<double>``, unless it is ``array<float>`` (half the size)."""
    dtype = df.select(df[column]).dtypes[0][1]
    return df[column].cast(dtype if dtype == "array<float>" else "array<double>")


def store(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    ``compression`` overrides the session's Parquet codec.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nest_columns(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``helper_cols``, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in helper_cols.items())
    )


def unnest_columns(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, overwriting columns of the same name."""
    row = F.col("row")
    for name, value in (result_cols or {}).items():
        row = row.withField(f"`{name}`", value)
    return df.select(row.alias("row")).select("row.*")


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))
