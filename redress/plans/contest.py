"""Fitting candidate models on one stored split; selecting, auditing and registering the best."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.models.candidates import Candidate
from redress.models.tfidf import Vocabulary
from redress.operators import fairness, metrics
from redress.operators.partitioning import repartition_if_small
from redress.plans.evaluation import write_audit, write_metrics
from redress.plans.registry import Registry
from redress.plans.stages import StagedRun
from redress.session import map_concurrently, run_concurrently
from redress.sources.counters import ObservedCounters
from redress.sources.parquet import write_parquet
from redress.sources.schemas import LONG, STRING, build_schema

SPLITS = ("train", "holdout")

EXAMPLE_SCHEMA = build_schema(
    entity_id=LONG, lang=STRING, narrative=STRING, label=STRING, split=STRING
)


def write_split(examples_df: DataFrame, output_dir: str) -> tuple[DataFrame, dict]:
    """Write the examples partitioned by ``split``; return the stored rows and the split sizes."""
    counters = ObservedCounters()
    split_sizes = {
        f"n_{split}": F.count_if(F.col("split") == split) for split in SPLITS
    }
    stored_df = write_parquet(
        counters.watch(examples_df, **split_sizes), output_dir, partition_by=["split"]
    )
    return stored_df.select(examples_df.columns), counters.values()


@dataclass(frozen=True)
class ModelSelection:
    """The candidate models for a target, in tie-break order, and their evaluation criteria.

    ``averaging`` is ``weighted`` or ``macro``. A label whose holdout accuracy is below
    ``accuracy_floor`` raises an alert, which does not block promotion.
    """

    target: str
    candidates: Mapping[str, Candidate]
    averaging: str
    accuracy_floor: float
    min_f1: float
    deploy: bool = True

    def hold(
        self, run: StagedRun, make_examples: Callable[[], DataFrame], registry: Registry
    ) -> DataFrame:
        """Run model selection on ``EXAMPLE_SCHEMA`` examples and return one row per candidate."""
        spark = run.spark
        split_sizes = run.stage(
            "split", lambda path: write_split(make_examples(), path)[1]
        )
        run.stage("vocabulary", partial(_fit_vocabulary, run))
        vocabulary = Vocabulary.load(spark, run.path("vocabulary"))

        def run_candidate(name: str) -> dict:
            return run.stage(
                f"candidates/{name}", partial(self._try, run, vocabulary, name)
            )

        results = map_concurrently(spark, run_candidate, self.candidates)
        records = [
            {
                "target": self.target,
                "candidate": candidate_no,
                "model_name": name,
                **scores,
            }
            for candidate_no, (name, scores) in enumerate(
                zip(self.candidates, results), start=1
            )
        ]
        scores_df = spark.createDataFrame(pa.Table.from_pylist(records))
        best_df = metrics.select_best_candidates(
            scores_df, "candidate", "f1_score", self.min_f1, self.deploy
        )
        best_row = best_df.first()
        name = records[best_row.candidate - 1]["model_name"]

        run.stage(
            "audit", partial(self._audit, run.read(f"candidates/{name}/predictions"))
        )
        if best_row.promoted:
            path = _model_path(run, name)
            registry.register(
                self.target, name, best_row.f1_score, path, best_row.candidate
            )

        is_best = F.col("candidate") == best_row.candidate
        size_columns = {
            column: F.lit(size).cast("long") for column, size in split_sizes.items()
        }
        return scores_df.withColumns(
            {
                "candidate": F.col("candidate").cast("int"),
                **size_columns,
                "is_best": is_best,
                "promoted": is_best & F.lit(best_row.promoted),
            }
        )

    def _try(
        self, run: StagedRun, vocabulary: Vocabulary, name: str, output_dir: str
    ) -> dict:
        """Fit and save one candidate, then write and evaluate its holdout predictions."""
        spark = run.spark
        train_df, holdout_df = (_read_split(run, split) for split in SPLITS)
        model = self.candidates[name].fit(train_df, "narrative", "label", vocabulary)
        scored_df = model.predict(holdout_df, "narrative", "predicted").select(
            F.lit(self.target).alias("target"),
            F.lit(name).alias("model_name"),
            "entity_id",
            "lang",
            F.col("label").alias("actual"),
            "predicted",
        )
        _, predictions_df = run_concurrently(
            spark,
            lambda: model.save(spark, _model_path(run, name)),
            lambda: write_parquet(scored_df, f"{output_dir}/predictions"),
        )
        return self._assess(predictions_df, model.labels, output_dir)

    def _assess(
        self, predictions_df: DataFrame, labels: list[str], output_dir: str
    ) -> dict:
        """Write the confusion matrix and metrics record; return the scores and alert count."""
        spark = predictions_df.sparkSession
        labels_df = spark.createDataFrame(
            pa.table({"label": pa.array(labels, pa.string())})
        )
        classes_df = labels_df.withColumns(
            {"target": F.lit(self.target), "class": F.col("label")}
        )

        def write_confusion_matrix() -> None:
            matrix_df = metrics.confusion_matrix(predictions_df, classes_df)
            write_parquet(matrix_df, f"{output_dir}/confusion_matrix")

        _, record = run_concurrently(
            spark,
            write_confusion_matrix,
            lambda: write_metrics(predictions_df, f"{output_dir}/metrics").first(),
        )
        if record is None:
            return {
                **{f"{score}_score": 0.0 for score in metrics.SCORES},
                "n_alerts": 0,
            }
        per_label = zip(record.rows_per_label, record.recall_per_label)
        return {
            **{
                f"{score}_score": record[f"{self.averaging}_{score}"]
                for score in metrics.SCORES
            },
            "n_alerts": sum(
                n > 0 and accuracy < self.accuracy_floor for n, accuracy in per_label
            ),
        }

    def _audit(self, predictions_df: DataFrame, output_dir: str) -> dict:
        group_keys = [*metrics.MODEL_KEYS, "actual"]
        slices_df = fairness.compute_slice_accuracy(
            predictions_df, group_keys, self.accuracy_floor
        )
        report_df = write_audit(
            slices_df.withColumnRenamed("actual", "label"), output_dir
        )
        return {"n_alerts": report_df.filter("alert").count()}


def _read_split(run: StagedRun, split: str) -> DataFrame:
    examples_df = run.spark.read.schema(EXAMPLE_SCHEMA).parquet(run.path("split"))
    return repartition_if_small(examples_df.filter(F.col("split") == split))


def _model_path(run: StagedRun, name: str) -> str:
    """Return a path keyed by input and settings, so later runs never overwrite a model in use."""
    return run.path(f"candidates/{name}/model-{run.signature}")


def _fit_vocabulary(run: StagedRun, path: str) -> dict:
    vocabulary = Vocabulary.fit(_read_split(run, "train"), "narrative")
    vocabulary.save(run.spark, path)
    return {"n_terms": len(vocabulary.entries)}
