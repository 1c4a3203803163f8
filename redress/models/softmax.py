"""Softmax regression trained by mini-batch gradient descent, with validation after each epoch.

Examples are assigned to mini-batches by key hash. For each mini-batch, Spark sums the gradients and
the weights are updated once. The sums are exact, so the model is identical on any number of cores.
Unlike with MLlib's estimators, training can be paused for validation and then resumed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.kernels.linear import SparseRows, softmax, quantize
from redress.kernels.matrices import to_lists
from redress.models.examples import cached, get_class_index, repartition_into_shards
from redress.models.linear import LinearClassifier
from redress.models.tfidf import Vocabulary
from redress.operators.labels import count_rows_per_class
from redress.operators.partitioning import repartition_if_small
from redress.session import run_concurrently

EPOCHS = 2
EARLY_STOPPING_PATIENCE = 3
STEP_SIZE = 2.0
BATCHES_PER_EPOCH = 4

EXAMPLE_KEYS = ("entity_id", "lang")


@dataclass(frozen=True)
class EpochMetrics:
    """Example counts and mean cross-entropy losses after one epoch."""

    epoch: int
    n_train: int
    n_validation: int
    train_loss: float | None
    validation_loss: float | None


@dataclass(frozen=True)
class TrainingRun:
    """The model from the best epoch and per-epoch metrics; epoch 0 is the untrained model."""

    model: LinearClassifier
    best_epoch: int
    history: list[EpochMetrics]


def initialize_training(
    train_df: DataFrame,
    val_df: DataFrame,
    text: str,
    label: str,
    extra_cols: Sequence[str] = (),
) -> tuple[LinearClassifier, DataFrame]:
    """Return an untrained model and featurized examples from both splits, with ``extra_cols``.

    Vocabulary and labels come from the training set; validation rows with other labels are dropped.
    """
    vocabulary, class_counts = run_concurrently(
        train_df.sparkSession,
        lambda: Vocabulary.fit(repartition_if_small(train_df), text),
        lambda: count_rows_per_class(train_df, label),
    )
    combined_df = train_df.withColumn("is_training", F.lit(True)).unionByName(
        val_df.withColumn("is_training", F.lit(False))
    )
    indexed_df = combined_df.withColumn(
        "class_index", get_class_index(label, list(class_counts))
    )
    known_label_df = indexed_df.filter("class_index >= 0")
    features_df = vocabulary.with_features(
        repartition_into_shards(
            known_label_df, EXAMPLE_KEYS, sum(class_counts.values())
        ),
        text,
    )
    batch_no = F.pmod(F.xxhash64(*EXAMPLE_KEYS), F.lit(BATCHES_PER_EPOCH)).alias(
        "batch_no"
    )
    examples = features_df.select(
        "features", "class_index", "is_training", batch_no, *extra_cols
    )
    return LinearClassifier.uniform(vocabulary, list(class_counts)), examples


def train_epoch(
    model: LinearClassifier,
    examples: DataFrame,
    epoch: int,
    sample_weight: Column | None = None,
) -> LinearClassifier:
    """Train for one epoch, weighting examples by ``sample_weight``, and return the new model."""
    sample_weight = F.lit(1.0) if sample_weight is None else sample_weight
    for batch_no in range(BATCHES_PER_EPOCH):
        batch_df = examples.filter(
            F.col("is_training") & (F.col("batch_no") == batch_no)
        )
        weighted_df = batch_df.select(
            "features", "class_index", sample_weight.alias("importance")
        )
        model = _apply_gradient_step(model, weighted_df, STEP_SIZE / math.sqrt(epoch))
    return model


def _apply_gradient_step(
    model: LinearClassifier, examples: DataFrame, step_size: float
) -> LinearClassifier:
    """Apply one gradient step, normalized by each feature's sum so rare terms are also learned."""
    scorer = model.scorer()
    n_features = model.vocabulary.width

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = SparseRows.of(batch["features"])
            y_true = batch["class_index"].to_numpy()
            sample_weight = batch["importance"].to_numpy()
            errors = softmax(scorer(features))
            errors[np.arange(len(batch)), y_true] -= 1.0
            # The column of ones yields the feature sums; the bias is treated as a constant feature.
            weighted_errors = (
                np.column_stack([errors, np.ones(len(batch))]) * sample_weight[:, None]
            )
            term_sums = features.transposed_times(weighted_errors, n_features)
            sums = np.column_stack([term_sums, quantize(weighted_errors).sum(axis=0)])
            yield pa.record_batch(
                {"line": np.arange(len(sums)), "sums": to_lists(sums)}
            )

    totals = (
        examples.mapInArrow(sum_gradients, "line long, sums array<double>")
        .groupBy("line")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    if not totals:
        return model
    *gradients, feature_sums = (quantize(sums.toArray()) for _, sums in sorted(totals))
    update = step_size * np.column_stack(gradients) / (feature_sums[:, None] + 1)
    return replace(
        model, weights=model.weights - update[:-1], bias=model.bias - update[-1]
    )


def fit_with_early_stopping(
    train_df: DataFrame,
    val_df: DataFrame,
    text: str,
    label: str,
    epochs: int = EPOCHS,
    patience: int = EARLY_STOPPING_PATIENCE,
) -> TrainingRun:
    """Train for ``epochs``, or until validation loss has not improved for ``patience`` epochs."""
    model, examples = initialize_training(train_df, val_df, text, label)
    with cached(examples):
        history = [_evaluate_epoch(model, examples, 0)]
        best_model, best_metrics = model, history[0]
        for epoch in range(1, epochs + 1):
            model = train_epoch(model, examples, epoch)
            metrics = _evaluate_epoch(model, examples, epoch)
            history.append(metrics)
            if (
                not metrics.n_validation
                or metrics.validation_loss < best_metrics.validation_loss
            ):
                best_model, best_metrics = model, metrics
            elif epoch - best_metrics.epoch >= patience:
                break
    return TrainingRun(best_model, best_metrics.epoch, history)


def _evaluate_epoch(
    model: LinearClassifier, examples: DataFrame, epoch: int
) -> EpochMetrics:
    loss = model.judge(F.col("features"), F.col("class_index"))["loss"]
    metrics_df = examples.select("is_training", loss.alias("loss")).selectExpr(
        "count_if(is_training)",
        "count_if(NOT is_training)",
        "avg(loss) FILTER (WHERE is_training)",
        "avg(loss) FILTER (WHERE NOT is_training)",
    )
    return EpochMetrics(epoch, *metrics_df.first())
