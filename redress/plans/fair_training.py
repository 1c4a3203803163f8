"""Retrain a routing classifier with a fairness constraint to limit accuracy gaps across slices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.models.fair import FairnessConstraint, fit_with_fairness_constraint
from redress.operators import fairness, labels, sampling
from redress.operators.partitioning import repartition_if_small
from redress.plans.stages import publish_report
from redress.sources.workspace import checkpoint


def train_fair_model(
    labeled: DataFrame,
    catalog: DataFrame,
    target: str,
    output_dir: str,
    constraint: FairnessConstraint = FairnessConstraint(),
) -> DataFrame:
    """Train a fairness-constrained model and save it to ``model``.

    Returns per-slice accuracy with and without the constraint. For each label, 20% of complaints
    form the validation set used to tune the constraint. Another 20% are held out from training and
    used to compute the returned accuracies.
    """
    labels.require_target(target)
    spark = labeled.sparkSession
    shuffled = sampling.shuffle_within_labels(
        labels.filter_by_catalog(labeled, catalog, target), target
    )
    examples = sampling.one_row_per_language(checkpoint(shuffled))
    sample_rank = F.col("draw_no")
    holdout_size = sampling.holdout_size(F.col("label_rows"))
    holdout = examples.filter(sample_rank <= holdout_size)
    validation = examples.filter(
        (sample_rank > holdout_size) & (sample_rank <= 2 * holdout_size)
    )

    fit = fit_with_fairness_constraint(
        examples.filter(sample_rank > 2 * holdout_size),
        validation,
        "narrative",
        target,
        constraint,
    )
    fit.constrained.save(spark, f"{output_dir}/model")
    weights = {
        f"{column}={value}": w for (column, value), w in fit.slice_weights.items()
    }
    publish_report(spark, output_dir, "slice_weights", weights)

    models = {
        "unconstrained_accuracy": fit.unconstrained,
        "constrained_accuracy": fit.constrained,
    }
    scored = repartition_if_small(holdout)
    for name, model in models.items():
        scored = model.predict(scored, "narrative", name)
        scored = scored.withColumn(name, F.col(name) == F.col(target))
    slice_accuracy = fairness.compute_accuracy_per_value(
        scored, constraint.slice_columns, list(models)
    )
    return slice_accuracy.select(F.lit(target).alias("target"), "*")
