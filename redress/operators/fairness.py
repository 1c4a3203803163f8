"""Fairness metrics that compare classifier performance across slices of complaints.

As in the metrics module, inputs must have ``actual`` and ``predicted`` class columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.core import ratio_below
from redress.operators.metrics import (
    MODEL_KEYS,
    is_correct,
    compute_class_metrics,
    filter_scored,
)
from redress.operators.numbering import with_running_totals
from redress.sources.workspace import checkpoint

LABEL_ACCURACY_FLOOR = 0.1
SLICE_ACCURACY_FLOOR = 0.8


def compute_slice_accuracy(
    df: DataFrame, group_cols: Sequence[str], min_accuracy: float
) -> DataFrame:
    """Compute counts and accuracy per slice, setting ``alert`` if below ``min_accuracy``."""
    return _with_accuracy_alert(_count_predictions(df, group_cols), min_accuracy)


def compute_complaint_slice_accuracy(
    df: DataFrame, complaints: DataFrame, slice_cols: Sequence[str], min_accuracy: float
) -> DataFrame:
    """Like ``compute_slice_accuracy``, but per model and sliced by columns of ``complaints``.

    Rows with no matching complaint fall into a slice with null values.
    """
    # Pre-aggregate so the join sees one row per model and complaint, even if scored repeatedly.
    per_complaint = _count_predictions(df, [*MODEL_KEYS, "entity_id"])
    joined = per_complaint.join(
        complaints.select("entity_id", *slice_cols), "entity_id", "left"
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_correct")]
    return _with_accuracy_alert(
        joined.groupBy(*MODEL_KEYS, *slice_cols).agg(*totals), min_accuracy
    )


def compute_accuracy_per_value(
    df: DataFrame, slice_cols: Sequence[str], flag_cols: Sequence[str]
) -> DataFrame:
    """Compute the fraction of rows where each flag is true, slicing by one column at a time."""
    rates = [F.avg(F.col(name).cast("int")).alias(name) for name in flag_cols]
    return (
        df.unpivot(list(flag_cols), list(slice_cols), "slice_column", "slice_value")
        .groupBy("slice_column", "slice_value")
        .agg(F.count("*").alias("n_rows"), *rates)
    )


def compute_slice_rates(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest rates per model and slice for every class the model was tested on.

    A rate is null when its denominator is zero.
    """
    slice_keys = [*MODEL_KEYS, *slice_cols]
    counts = checkpoint(compute_class_metrics(df, slice_keys))
    slices = counts.groupBy(*slice_keys).agg(F.sum("n_true").alias("n_rows"))
    classes = counts.filter("n_true > 0").select(*MODEL_KEYS, "class").distinct()
    grid = slices.join(classes, list(MODEL_KEYS)).join(
        counts, [*slice_keys, "class"], "left"
    )
    return grid.fillna(0, ["n_true", "n_predicted", "n_correct"]).selectExpr(
        *slice_keys,
        "class",
        "n_rows",
        "try_divide(n_correct, n_true) AS true_positive_rate",
        "try_divide(n_predicted - n_correct, n_rows - n_true) AS false_positive_rate",
        "n_predicted / n_rows AS selection_rate",
    )


def find_best_thresholds(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Find the inclusive logit threshold that maximizes F1 for each model, slice and class.

    Every distinct logit is a candidate, and ties go to the highest threshold. Classes with no
    positive examples in the slice are omitted.
    """
    curve_keys = [*MODEL_KEYS, *slice_cols, "class"]
    counts = (
        filter_scored(df)
        .select("*", F.posexplode("logits").alias("class", "threshold"))
        .groupBy(*curve_keys, "threshold")
        .agg(
            F.count("*").alias("rows"),
            F.expr("count_if(actual = class)").alias("positives"),
        )
    )
    cumulative = with_running_totals(
        counts, curve_keys, [F.desc("threshold")], ["rows", "positives"]
    )
    candidate = F.struct(
        F.expr("2 * running_positives / (total_positives + running_rows)").alias(
            "f1_score"
        ),
        F.col("threshold").cast("double").alias("threshold"),
        F.col("running_rows").alias("n_selected"),
    )
    # Skip thresholds that only add negatives, since they cannot improve F1.
    return (
        cumulative.filter("positives > 0")
        .groupBy(*curve_keys, F.col("total_positives").alias("n_positive"))
        .agg(F.max(candidate).alias("best"))
        .select(
            *curve_keys,
            "n_positive",
            "best.threshold",
            "best.n_selected",
            "best.f1_score",
        )
    )


def _count_predictions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = [F.count("*").alias("n_rows"), F.count_if(is_correct()).alias("n_correct")]
    return filter_scored(df).groupBy(*group_cols).agg(*counts)


def _with_accuracy_alert(counts: DataFrame, min_accuracy: float) -> DataFrame:
    n_correct = F.col("n_correct")
    n_rows = F.col("n_rows")
    alert = ratio_below(n_correct, n_rows, min_accuracy)
    return counts.withColumns({"accuracy": n_correct / n_rows, "alert": alert})
