"""The feature table, partitioned by year so that training reads only the years it needs."""

from pyspark.sql import DataFrame, SparkSession

from redress.sources.parquet import read_parquet
from redress.sources.schemas import LABELED_COMPLAINTS
from redress.sources.stored import AppendOnlyTable

YEAR_COLUMN = "feature_year"


def feature_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the append-only table that curated complaints are loaded into."""
    partition_exprs = {YEAR_COLUMN: "year(feature_timestamp)"}
    return AppendOnlyTable(
        spark, path, LABELED_COMPLAINTS, "entity_id", partition_exprs
    )


def read_features(
    spark: SparkSession, path: str, year_range: tuple[int, int]
) -> DataFrame:
    """Read the feature table, pruning to ``year_range`` if it is partitioned by year."""
    return read_parquet(spark, path, LABELED_COMPLAINTS, {YEAR_COLUMN: year_range})
