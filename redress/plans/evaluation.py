"""Recording model metrics, auditing models for bias and promoting the best."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from redress.operators import metrics
from redress.operators.partitioning import MAX_CONFIG_ROWS, collect_bounded
from redress.plans.registry import Registry
from redress.session import map_concurrently
from redress.sources.files import claim_output_dir
from redress.sources.parquet import write_parquet
from redress.sources.schemas import DOUBLE, LONG, STRING, extend_schema, build_schema

SUMMARY_SCHEMA = build_schema(
    target=STRING,
    model_name=STRING,
    n_scored=LONG,
    n_skipped=LONG,
    accuracy=DOUBLE,
    **{f"weighted_{score}": DOUBLE for score in metrics.SCORES},
    **{f"macro_{score}": DOUBLE for score in metrics.SCORES},
    log_loss=DOUBLE,
)

METRICS_SCHEMA = extend_schema(
    SUMMARY_SCHEMA,
    labels=ArrayType(STRING),
    rows_per_label=ArrayType(LONG),
    **{f"{score}_per_label": ArrayType(DOUBLE) for score in metrics.SCORES},
)


def write_metrics(predictions_df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per model, with per-label metrics, and return the stored records."""
    per_class = F.col("per_class")
    metrics_df = metrics.summarize(predictions_df, metrics.MODEL_KEYS).select(
        *SUMMARY_SCHEMA.names,
        per_class["class"].cast("array<string>").alias("labels"),
        per_class["n_true"].alias("rows_per_label"),
        *(
            per_class[f"{score}_score"].alias(f"{score}_per_label")
            for score in metrics.SCORES
        ),
    )
    metrics_df.write.mode("overwrite").json(
        claim_output_dir(predictions_df.sparkSession, path)
    )
    return read_metrics(predictions_df.sparkSession, path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read stored metrics records, failing fast on any that do not match the schema."""
    return spark.read.json(path, METRICS_SCHEMA, mode="FAILFAST")


def write_audit(slices_df: DataFrame, output_dir: str) -> DataFrame:
    """Write all slices to ``bias_report`` and flagged slices to ``alerts``; return the report."""
    report_df = write_parquet(slices_df, f"{output_dir}/bias_report")
    write_parquet(report_df.filter("alert"), f"{output_dir}/alerts")
    return report_df


def promote_best_models(
    metrics_df: DataFrame,
    registry: Registry,
    min_f1: float = metrics.MIN_DEPLOYABLE_F1,
    deploy: bool = True,
) -> DataFrame:
    """Select each target's best model by weighted F1, and register it if it is promoted."""
    best_df = metrics.select_best_candidates(
        metrics_df, "model_name", "weighted_f1", min_f1, deploy
    )
    map_concurrently(
        metrics_df.sparkSession,
        lambda row: registry.register(row.target, row.model_name, row.f1_score),
        collect_bounded(best_df.filter("promoted"), MAX_CONFIG_ROWS, "targets"),
    )
    return best_df
