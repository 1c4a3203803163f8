"""Training jobs: routing models for both targets, English baselines, and retraining on drift."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import utc_now
from redress.models.candidates import Candidate
from redress.operators import drift, fairness, labels, metrics, sampling
from redress.operators.language import ENGLISH
from redress.plans.contest import ModelSelection
from redress.plans.registry import Registry
from redress.plans.stages import StagedRun, compute_fingerprint
from redress.session import map_concurrently
from redress.sources import schemas
from redress.sources.features import read_features
from redress.sources.parquet import read_parquet
from redress.sources.stored import AppendOnlyTable

BASELINE_CANDIDATES = {
    name: Candidate(name) for name in ("boosted_trees", "naive_bayes")
}
BASELINE_ACCURACY_FLOOR = 0.99

TRAINING_LOG_SCHEMA = schemas.build_schema(
    trained_at=schemas.TIMESTAMP, record_count=schemas.LONG
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, training and evaluation settings for one routing target's classifier."""

    target: str
    years: tuple[int, int] = sampling.TRAINING_YEARS
    min_label_rows: int = sampling.MIN_LABEL_ROWS
    holdout_share: float = sampling.HOLDOUT_FRACTION
    seed: int = sampling.SEED
    candidates: Sequence[Candidate] = (
        Candidate("naive_bayes"),
        Candidate("logistic_regression"),
    )
    accuracy_floor: float = fairness.LABEL_ACCURACY_FLOOR
    min_f1: float = metrics.MIN_DEPLOYABLE_F1
    deploy: bool = True

    def __post_init__(self) -> None:
        labels.require_target(self.target)
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie between 0 and 1")
        if not self.candidates:
            raise ValueError("there must be at least one candidate")

    @classmethod
    def from_dict(cls, values: dict) -> "TrainingConfig":
        """Build a config from parsed JSON; each candidate is a dict of ``Candidate`` fields."""
        if "candidates" in values:
            values = {
                **values,
                "candidates": tuple(Candidate(**c) for c in values["candidates"]),
            }
        return cls(**values)

    def contest(self) -> ModelSelection:
        """Build a model selection that compares the candidates, numbered from 1, by weighted F1."""
        candidates_by_name = {
            f"{n}-{candidate.algorithm}": candidate
            for n, candidate in enumerate(self.candidates, 1)
        }
        return ModelSelection(
            self.target,
            candidates_by_name,
            "weighted",
            self.accuracy_floor,
            self.min_f1,
            self.deploy,
        )


DEFAULT_CONFIGS = tuple(TrainingConfig(target) for target in labels.TARGETS)


@dataclass(frozen=True)
class TrainingPaths:
    """Paths to the input feature table and label catalog, and the registry for promoted models."""

    features: str
    catalog: str
    registry: str


def balanced_examples(
    labeled: DataFrame, catalog: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Undersample catalog labels to equal size, assign splits and return one row per language."""
    period_df = labeled.filter(sampling.in_years(config.years))
    eligible = labels.filter_by_catalog(period_df, catalog, config.target)
    sampled = sampling.undersample(
        eligible, config.target, config.min_label_rows, config.seed
    )
    split = sampling.assign_split_by_rank(
        sampling.holdout_size(F.col("quota"), config.holdout_share)
    )
    return sampling.one_row_per_language(sampled).select(
        F.lit(config.target).alias("target"),
        F.col(config.target).alias("label"),
        "draw_no",
        "lang",
        split.alias("split"),
        "entity_id",
        "narrative",
    )


def train_routing(
    spark: SparkSession,
    paths: TrainingPaths,
    output_dir: str,
    configs: Sequence[TrainingConfig] = DEFAULT_CONFIGS,
) -> DataFrame:
    """Sample, split, fit, evaluate, audit and promote for every target, each in its own folder.

    Returns one row per target and candidate. A rerun skips stages that already completed.
    """
    catalog = read_parquet(spark, paths.catalog, schemas.LABEL_CATALOG)

    def train_target(config: TrainingConfig) -> DataFrame:
        labeled = read_features(spark, paths.features, config.years)
        build_examples = partial(balanced_examples, labeled, catalog, config)
        folder = f"{output_dir}/{config.target}"
        with StagedRun(spark, folder, [paths.features, paths.catalog], config) as run:
            return config.contest().hold(
                run, build_examples, Registry(spark, paths.registry)
            )

    return reduce(DataFrame.unionByName, map_concurrently(spark, train_target, configs))


def train_baselines(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    registry_dir: str,
    target: str = "product",
    years: tuple[int, int] = sampling.TRAINING_YEARS,
) -> DataFrame:
    """Compare boosted trees and naive Bayes on English text by macro F1; register the best model.

    Appends the run timestamp and the feature table's row count to ``training_log`` in the registry.
    """
    labels.require_target(target)
    labeled = read_parquet(spark, features_path, schemas.LABELED_COMPLAINTS)
    model_selection = ModelSelection(
        target, BASELINE_CANDIDATES, "macro", BASELINE_ACCURACY_FLOOR, min_f1=-1.0
    )

    def build_examples() -> DataFrame:
        period_df = read_features(spark, features_path, years).filter(
            sampling.in_years(years)
        )
        english_df = period_df.select(
            "entity_id",
            F.lit(ENGLISH).alias("lang"),
            F.col("complaint_english").alias("narrative"),
            F.col(target).alias("label"),
        )
        return sampling.random_split(english_df, "label").drop("n_train")

    def log_training(_: str) -> dict:
        report = {"record_count": labeled.count()}
        log = AppendOnlyTable(
            spark, f"{registry_dir}/training_log", TRAINING_LOG_SCHEMA
        )
        log.append_record(trained_at=utc_now(), **report)
        return report

    with StagedRun(spark, output_dir, [features_path], (model_selection, years)) as run:
        leaderboard = model_selection.hold(
            run, build_examples, Registry(spark, registry_dir)
        )
        log_report = run.stage("logged", log_training)
    return leaderboard.withColumn(
        "record_count", F.lit(log_report["record_count"]).cast("long")
    )


def retrain_if_drifted(
    drift_log: DataFrame,
    paths: TrainingPaths,
    models_dir: str,
    retrain_threshold: int = drift.RETRAIN_AFTER,
    since: datetime | None = None,
    configs: Sequence[TrainingConfig] = DEFAULT_CONFIGS,
) -> DataFrame:
    """Retrain all targets if the drift log shows retraining is due; return one row per target.

    Each combination of log state and training data gets its own folder in ``models_dir``, so
    earlier versions are preserved and repeated scheduler calls are idempotent. The registry is
    updated only if the new model is promoted.
    """
    spark = drift_log.sparkSession
    status = drift.log_status(drift_log, retrain_threshold, since).first()
    if status.retrain_due:
        version = compute_fingerprint(
            spark, [paths.features, paths.catalog], (status, configs)
        )
        best_models = train_routing(
            spark, paths, f"{models_dir}/{version}", configs
        ).filter("is_best")
    else:
        targets = spark.createDataFrame(
            pa.table({"target": [c.target for c in configs]})
        )
        best_models = targets.selectExpr(
            "target", "0L AS n_train", "double(NULL) AS f1_score", "false AS promoted"
        )
    return best_models.select(
        "target",
        F.lit(status.n_drift).cast("long").alias("n_drift"),
        F.lit(status.retrain_due).alias("triggered"),
        "n_train",
        F.col("f1_score").alias("best_f1"),
        "promoted",
    )
