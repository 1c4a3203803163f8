"""Metrics, bias audits and model promotion based on candidate models' raw holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import fairness, labels, metrics
from redress.operators.metrics import MODEL_KEYS
from redress.plans import evaluation
from redress.plans.registry import Registry
from redress.sources.parquet import read_table
from redress.sources.workspace import new_scratch_path


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row's logits into a predicted label name, alongside the true label name."""
    predictions = _load_predictions(spark, data_dir)
    catalog = _read_label_catalog(spark, data_dir)
    decoded = labels.with_label_names(
        predictions, catalog, predicted_name="predicted", true_name="actual"
    )
    return decoded.select(
        "score_id",
        F.col("predicted").alias("predicted_index"),
        "predicted_name",
        "true_name",
        metrics.is_correct().alias("is_correct"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    classes = _read_label_catalog(spark, data_dir).withColumnRenamed(
        "label_index", "class"
    )
    return metrics.confusion_matrix(_load_predictions(spark, data_dir), classes)


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and label."""
    class_metrics = metrics.compute_class_metrics(
        _load_predictions(spark, data_dir), MODEL_KEYS
    )
    return labels.with_label_names(
        class_metrics, _read_label_catalog(spark, data_dir), label="class"
    ).select(
        *MODEL_KEYS,
        F.col("class").alias("label_index"),
        "label",
        *class_metrics.drop(*MODEL_KEYS, "class").columns,
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each candidate's metrics and return its accuracy, loss, and weighted and macro scores."""
    return _write_metrics_records(spark, data_dir).select(
        evaluation.SUMMARY_SCHEMA.names
    )


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each target's best candidate by weighted F1 and report whether it is promoted."""
    registry = Registry(spark, new_scratch_path(spark, "registry"))
    return evaluation.promote_best_models(
        _write_metrics_records(spark, data_dir), registry
    )


def audit_model_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per true label and flag labels below the minimum accuracy."""
    slice_keys = [*MODEL_KEYS, "true_label"]
    min_accuracy = fairness.LABEL_ACCURACY_FLOOR
    slices = fairness.compute_slice_accuracy(
        _load_predictions(spark, data_dir), slice_keys, min_accuracy
    )
    labeled_slices = labels.with_label_names(
        slices, _read_label_catalog(spark, data_dir), label="true_label"
    )
    label = F.coalesce("label", F.lit("Unknown")).alias("label")
    report = labeled_slices.select(
        *slice_keys, label, "n_rows", "n_correct", "accuracy", "alert"
    )
    return evaluation.write_audit(report, new_scratch_path(spark, "bias-audit"))


def slice_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute department routing accuracy per product and department, flagging low-accuracy slices."""
    predictions = _load_predictions(spark, data_dir).filter(
        F.col("target") == "department"
    )
    complaints = read_table(spark, data_dir, "labeled_complaints")
    slices = fairness.compute_complaint_slice_accuracy(
        predictions, complaints, labels.TARGETS, fairness.SLICE_ACCURACY_FLOOR
    )
    return slices.drop("target", "n_correct")


def slice_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true-positive, false-positive and selection rates per model, language and label."""
    rates = fairness.compute_slice_rates(_load_predictions(spark, data_dir), ["lang"])
    return rates.withColumnRenamed("class", "label_index")


def tune_slice_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each model, language and label."""
    thresholds = fairness.find_best_thresholds(
        _load_predictions(spark, data_dir), ["lang"]
    )
    return thresholds.withColumnRenamed("class", "label_index")


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_predictions(read_table(spark, data_dir, "holdout_scores"))


def _read_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_catalog")


def _write_metrics_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.write_metrics(
        _load_predictions(spark, data_dir), new_scratch_path(spark, "metrics")
    )
