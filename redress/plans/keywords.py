"""Export the top keywords per label to check that models do not rely on sensitive terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models.keywords import get_top_keywords
from redress.operators.labels import TARGETS
from redress.operators.language import ENGLISH
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import repartition_if_small
from redress.session import map_concurrently
from redress.sources.csv import read_csv, write_csv
from redress.sources.schemas import STRING, require_columns, build_schema
from redress.sources.workspace import checkpoint

EXPORTED_DECIMALS = 4

_INPUT_SCHEMA = build_schema(
    complaint_english=STRING, product=STRING, department=STRING
)


def export_keywords(
    spark: SparkSession, input_path: str, output_dir: str, lexicon: Lexicon
) -> DataFrame:
    """Write one keyword CSV per target and return all keywords with unrounded scores.

    Reads labeled complaints as Parquet, or as CSV with a header if ``input_path`` ends in ``.csv``.
    """
    is_csv = input_path.rstrip("/").endswith(".csv")
    labeled = read_csv(spark, input_path) if is_csv else spark.read.parquet(input_path)
    require_columns(labeled.schema, _INPUT_SCHEMA, input_path)
    documents = repartition_if_small(labeled.to(_INPUT_SCHEMA))
    stop_words = lexicon.stop_words(ENGLISH)
    keywords = checkpoint(
        get_top_keywords(documents, "complaint_english", TARGETS, stop_words)
    )

    def export_target(target: str) -> None:
        target_keywords = keywords.filter(F.col("target") == target).drop("target")
        rounded_score = F.round("importance_score", EXPORTED_DECIMALS)
        rounded_keywords = target_keywords.withColumn("importance_score", rounded_score)
        sorted_keywords = rounded_keywords.coalesce(1).sortWithinPartitions(
            "label", "keyword_rank"
        )
        write_csv(sorted_keywords, f"{output_dir}/{target}")

    map_concurrently(spark, export_target, TARGETS)
    return keywords
