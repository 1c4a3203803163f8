"""Classification metrics for any number of models at once.

Inputs must have ``actual`` and ``predicted`` class columns of the same type. ``group_cols``
identifies the model or slice. A null prediction marks an unscored row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import explode_records
from redress.functions.vectors import argmax, cross_entropy
from redress.operators.partitioning import broadcast_if_small
from redress.sources.workspace import checkpoint

MODEL_KEYS = ("target", "model_name")
SCORES = ("precision", "recall", "f1")
MIN_DEPLOYABLE_F1 = 0.2

# F1 scores are rounded to this many decimal places before comparison.
_F1_DECIMALS = 9


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``loss`` to raw model outputs.

    The prediction is null if the logits are empty or contain a non-finite value.
    """
    logits = F.col("logits")
    true_label = F.col("true_label")
    predictions = scores.withColumns(
        {"actual": true_label, "predicted": argmax(logits)}
    )
    loss = F.when(F.col("predicted").isNotNull(), cross_entropy(logits, true_label))
    return predictions.withColumn("loss", loss)


def is_correct() -> Column:
    """Return whether the prediction is correct; null for unscored rows."""
    return F.col("actual") == F.col("predicted")


def filter_scored(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null prediction."""
    return df.filter(F.col("predicted").isNotNull())


def compute_class_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per actual or predicted ``class``; 0/0 yields 0."""
    return _aggregate_class_totals(filter_scored(df), group_cols).drop(
        "n_skipped", "loss_sum", "n_losses"
    )


def summarize(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, log loss, support-weighted and macro scores, and a ``per_class`` array.

    All metrics are computed in a single pass.
    """
    n_scored = F.sum("n_true")
    class_scores = F.struct("class", "n_true", *(f"{score}_score" for score in SCORES))
    has_class = F.col("class").isNotNull()
    return (
        _aggregate_class_totals(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_scored.alias("n_scored"),
            F.sum("n_skipped").alias("n_skipped"),
            F.try_divide(F.sum("n_correct"), n_scored).alias("accuracy"),
            *(
                F.try_divide(F.expr(f"sum({s}_score * n_true)"), n_scored).alias(
                    f"weighted_{s}"
                )
                for s in SCORES
            ),
            *(
                F.avg(F.when(has_class, F.col(f"{s}_score"))).alias(f"macro_{s}")
                for s in SCORES
            ),
            F.try_divide(F.sum("loss_sum"), F.sum("n_losses")).alias("log_loss"),
            F.sort_array(F.collect_list(F.when(has_class, class_scores))).alias(
                "per_class"
            ),
        )
        .filter("n_scored > 0")
    )


def confusion_matrix(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``n_rows`` per model and (actual, predicted) class pair, including zero counts.

    ``classes`` lists the ``class`` values and their ``label`` for each ``target``. Rows with any
    other class are excluded.
    """
    counts = checkpoint(df.groupBy(*MODEL_KEYS, "actual", "predicted").count())
    classes = broadcast_if_small(classes.select("target", "class", "label"))
    return (
        counts.select(*MODEL_KEYS)
        .distinct()
        .join(classes.toDF("target", "actual", "true_name"), "target")
        .join(classes.toDF("target", "predicted", "predicted_name"), "target")
        .join(counts, [*MODEL_KEYS, "actual", "predicted"], "left")
        .select(
            *MODEL_KEYS,
            "true_name",
            "predicted_name",
            F.zeroifnull("count").alias("n_rows"),
        )
    )


def select_best_candidates(
    candidates: DataFrame,
    name_col: str,
    f1_col: str,
    min_f1: float = MIN_DEPLOYABLE_F1,
    deploy: bool = True,
) -> DataFrame:
    """Select the highest-F1 candidate per ``target``, breaking ties by ascending ``name_col``.

    The candidate is ``promoted`` if ``deploy`` is true and its F1 is strictly above ``min_f1``.
    """
    sort_key = F.struct(
        -F.round(f1_col, _F1_DECIMALS), name_col, F.col(f1_col).alias("f1_score")
    )
    return (
        candidates.groupBy("target")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("n_candidates"))
        .select("target", f"best.{name_col}", "best.f1_score", "n_candidates")
        .withColumn(
            "promoted", F.lit(deploy) & (F.round("f1_score", _F1_DECIMALS) > min_f1)
        )
    )


def _aggregate_class_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate totals per class, grouping unscored rows under a null class."""
    loss = F.col("loss") if "loss" in df.columns else F.lit(None).cast("double")
    pair_totals = df.groupBy(*group_cols, "actual", "predicted").agg(
        F.count("*").alias("n"),
        F.sum(loss).alias("loss_sum"),
        F.count(loss).alias("n_losses"),
    )
    is_scored = F.col("predicted").isNotNull()
    class_records = explode_records(
        [
            {"class": F.when(is_scored, F.col("actual")), "is_truth": F.lit(True)},
            {"class": F.col("predicted"), "is_truth": F.lit(False)},
        ]
    )

    def sum_if(value_col: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(value_col)).otherwise(0))

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    is_actual = F.col("is_truth")
    n_correct = F.col("n_correct")
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    return (
        pair_totals.select("*", class_records)
        .groupBy(*group_cols, "class")
        .agg(
            sum_if("n", is_actual & is_scored).alias("n_true"),
            sum_if("n", ~is_actual & is_scored).alias("n_predicted"),
            sum_if("n", is_actual & is_correct()).alias("n_correct"),
            sum_if("n", is_actual & ~is_scored).alias("n_skipped"),
            sum_if("loss_sum", is_actual).alias("loss_sum"),
            sum_if("n_losses", is_actual).alias("n_losses"),
        )
        .withColumns(
            {
                "precision_score": divide_or_zero(n_correct, n_predicted),
                "recall_score": divide_or_zero(n_correct, n_true),
                "f1_score": divide_or_zero(2 * n_correct, n_true + n_predicted),
            }
        )
    )
