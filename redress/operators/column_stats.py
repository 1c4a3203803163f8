"""Column profiling for DataFrames with a flat schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from redress.functions.text import sha256_digest

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14
_DIGEST_BYTES = 32


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count and share, distinct count, min, max and mean text length."""

    def build_stats(field: StructField) -> Column:
        value = F.col(field.name)
        n_null = F.count("*") - F.count(value)
        is_text = isinstance(field.dataType, StringType)
        mean_length = F.avg(F.length(value)) if is_text else F.lit(None).cast("double")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            n_null.alias("n_null"),
            F.try_divide(n_null, F.count("*")).alias("null_share"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            mean_length.alias("mean_length"),
        )

    profile_df = _aggregate_column_stats(
        df, [build_stats(field) for field in df.schema]
    )
    return profile_df.join(_count_distinct_values(df), "column_name", "left").select(
        "column_name",
        "n_null",
        "null_share",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        "min_value",
        "max_value",
        "mean_length",
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact null/non-null counts and approximate distinct counts per column in one pass."""

    def build_stats(name: str) -> Column:
        value = F.col(name)
        # Hash the values first because the sketch does not support dates and skips empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_present"),
            (F.count("*") - F.count(value)).alias("n_null"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return _aggregate_column_stats(df, [build_stats(name) for name in df.columns])


def _aggregate_column_stats(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return df.agg(F.array(*agg_exprs).alias("columns")).select(
        F.inline_outer("columns")
    )


def _count_distinct_values(df: DataFrame) -> DataFrame:
    values = F.array(*(F.col(name).cast("string") for name in df.columns))
    value = F.col("value")
    short_value = F.when(F.octet_length(value) < _DIGEST_BYTES, value.cast("binary"))
    return (
        df.select(F.posexplode(values).alias("column_no", "value"))
        .filter(value.isNotNull())
        .groupBy("column_no")
        .agg(
            F.count_distinct(short_value.otherwise(sha256_digest(value))).alias(
                "n_distinct"
            )
        )
        .select(
            F.lit(df.columns)[F.col("column_no")].alias("column_name"), "n_distinct"
        )
    )
