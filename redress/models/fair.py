"""Softmax regression with a fairness constraint on per-slice accuracy.

The constraint is that no slice's accuracy is more than ``tolerance`` below the overall accuracy.
After each epoch, an exponentiated-gradient step increases the weights of slices that violate it and
decreases the weights of slices with slack (Agarwal et al., "A Reductions Approach to Fair
Classification", 2018). An example's sample weight is the maximum weight of the slices it belongs to.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.models.examples import cached
from redress.models.linear import LinearClassifier
from redress.models.softmax import initialize_training, train_epoch
from redress.operators.partitioning import MAX_CONFIG_ROWS, collect_bounded

Slice = tuple[str, str]


@dataclass(frozen=True)
class FairnessConstraint:
    """Fairness settings. Each distinct value of each column in ``slice_columns`` is a slice."""

    slice_columns: Sequence[str] = ("product", "department", "lang")
    tolerance: float = 0.03
    plain_epochs: int = 2
    constrained_epochs: int = 5
    step_size: float = 4.0
    max_weight: float = 50.0


@dataclass(frozen=True)
class FairTrainingResult:
    """The unconstrained and constrained models, and the slice weights used to train the latter."""

    unconstrained: LinearClassifier
    constrained: LinearClassifier
    slice_weights: dict[Slice, float]


def fit_with_fairness_constraint(
    train_df: DataFrame,
    val_df: DataFrame,
    text: str,
    label: str,
    constraint: FairnessConstraint,
) -> FairTrainingResult:
    """Train without the constraint, then with it; keep the epoch with the smallest violation."""
    model, examples = initialize_training(
        train_df, val_df, text, label, constraint.slice_columns
    )
    with cached(examples):
        for epoch in range(1, constraint.plain_epochs + 1):
            model = train_epoch(model, examples, epoch)
        weights: dict[Slice, float] = {}
        gaps = _compute_accuracy_gaps(model, examples, constraint)
        best, min_violation = FairTrainingResult(
            model, model, weights
        ), _compute_constraint_violation(gaps)

        for epoch in range(1, constraint.constrained_epochs + 1):
            if not min_violation:
                break
            weights = _update_slice_weights(weights, gaps, constraint)
            model = train_epoch(
                model,
                examples,
                constraint.plain_epochs + epoch,
                _build_sample_weight(weights),
            )
            gaps = _compute_accuracy_gaps(model, examples, constraint)
            if _compute_constraint_violation(gaps) < min_violation:
                best = FairTrainingResult(best.unconstrained, model, weights)
                min_violation = _compute_constraint_violation(gaps)
    return best


def _compute_accuracy_gaps(
    model: LinearClassifier, examples: DataFrame, constraint: FairnessConstraint
) -> dict[Slice, float]:
    """Return the minimum allowed accuracy minus the validation accuracy for each slice.

    There is no minimum slice size. Slices with no validation rows fall back to training accuracy.
    """
    is_correct = model.judge(F.col("features"), F.col("class_index"))["is_correct"]
    evaluated_df = examples.select(
        "is_training", is_correct.alias("is_correct"), *constraint.slice_columns
    )
    is_validation = ~F.col("is_training")
    correct = F.col("is_correct").cast("int")
    metrics_df = (
        evaluated_df.unpivot(
            ["is_training", "is_correct"], None, "slice_column", "slice_value"
        )
        .groupBy("slice_column", "slice_value")
        .agg(
            F.count_if(is_validation).alias("n_rows"),
            F.coalesce(F.avg(F.when(is_validation, correct)), F.avg(correct)).alias(
                "accuracy"
            ),
        )
    )
    slices = collect_bounded(metrics_df, MAX_CONFIG_ROWS, "slices")
    n_correct = math.fsum(row.accuracy * row.n_rows for row in slices)
    min_accuracy = (
        n_correct / max(sum(row.n_rows for row in slices), 1) - constraint.tolerance
    )
    return {
        (row.slice_column, row.slice_value): min_accuracy - row.accuracy
        for row in slices
    }


def _compute_constraint_violation(gaps: dict[Slice, float]) -> float:
    return math.fsum(max(gap, 0.0) ** 2 for gap in gaps.values())


def _update_slice_weights(
    weights: dict[Slice, float],
    gaps: dict[Slice, float],
    constraint: FairnessConstraint,
) -> dict[Slice, float]:
    updated = {
        key: weights.get(key, 1.0) * math.exp(constraint.step_size * gap)
        for key, gap in gaps.items()
    }
    return {
        key: min(value, constraint.max_weight)
        for key, value in updated.items()
        if value > 1
    }


def _build_sample_weight(weights: dict[Slice, float]) -> Column | None:
    if not weights:
        return None
    columns = sorted({column for column, _ in weights})

    @F.arrow_udf("double")
    def get_max_slice_weight(slices: pa.Array) -> pa.Array:
        max_weights = np.ones(len(slices))
        for column in columns:
            values = slices.field(column).dictionary_encode(null_encoding="encode")
            lookup = [
                weights.get((column, value), 1.0)
                for value in values.dictionary.to_pylist()
            ]
            max_weights = np.maximum(max_weights, np.take(lookup, values.indices))
        return pa.array(max_weights)

    return get_max_slice_weight(F.struct(*columns))
