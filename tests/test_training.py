"""Tests for end-to-end training runs, the model registry and model promotion."""

import math
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from redress.models import candidates
from redress.models.candidates import Candidate
from redress.operators import metrics
from redress.plans import evaluation, routing, training
from redress.plans.registry import Registry
from redress.plans.training import TrainingConfig, TrainingPaths
from redress.queries import modeling
from redress.sources.files import read_json
from redress.sources.parquet import read_parquet, table_path
from tests.helpers import collect_column, make_df, read_records, make_table_df

FAST_TRAINING_CONFIG = TrainingConfig(
    "department", candidates=(Candidate("naive_bayes"),)
)


def make_training_paths(data_dir, tmp_path):
    table_paths = (
        table_path(data_dir, name) for name in ("labeled_complaints", "label_catalog")
    )
    return TrainingPaths(*table_paths, registry=f"{tmp_path}/registry")


def test_both_routing_models_meet_promotion_threshold(spark, large_dir):
    leaderboard = modeling.train_routing_models(spark, large_dir).toPandas()
    assert sorted(leaderboard.target) == [
        "department",
        "department",
        "product",
        "product",
    ]
    for _, target_results in leaderboard.groupby("target"):
        (best,) = target_results[target_results.is_best].itertuples()
        assert best.f1_score == target_results.f1_score.max() >= 0.5
        assert target_results.promoted.tolist() == target_results.is_best.tolist()


def test_interrupted_run_resumes_without_refitting(
    spark, odd_dir, tmp_path, monkeypatch
):
    paths = make_training_paths(odd_dir, tmp_path)
    configs = [TrainingConfig("department")]

    def fail(*_):
        raise OSError("cluster gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(candidates.ALGORITHMS, "logistic_regression", fail)
        training.train_routing(spark, paths, str(tmp_path), configs)
    assert Registry(spark, paths.registry).current("department") is None

    monkeypatch.setitem(candidates.ALGORITHMS, "naive_bayes", fail)
    for row in training.train_routing(spark, paths, str(tmp_path), configs).collect():
        candidate_dir = f"{tmp_path}/department/candidates/{row.model_name}"
        predictions_df = spark.read.parquet(f"{candidate_dir}/predictions").selectExpr(
            "double(hash(actual)) AS label", "double(hash(predicted)) AS prediction"
        )
        for score_column, metric_name in (
            ("f1_score", "f1"),
            ("precision_score", "weightedPrecision"),
        ):
            expected_score = MulticlassClassificationEvaluator(
                metricName=metric_name
            ).evaluate(predictions_df)
            assert row[score_column] == pytest.approx(expected_score)
        confusion_df = spark.read.parquet(f"{candidate_dir}/confusion_matrix")
        assert (
            sum(collect_column(confusion_df, "n_rows"))
            == predictions_df.count()
            == row.n_holdout
        )
        if row.is_best:
            assert (
                spark.read.parquet(f"{tmp_path}/department/audit/alerts").count()
                == row.n_alerts
            )
            (saved_model_path,) = Path(candidate_dir).glob("model-*")
            current_model = Registry(spark, paths.registry).current("department")
            assert current_model.model_path == f"file:{saved_model_path}"


def test_rejected_candidate_does_not_replace_current_model(spark, small_dir, tmp_path):
    paths = make_training_paths(small_dir, tmp_path)

    def train_and_get_current_weights(config):
        training.train_routing(spark, paths, str(tmp_path), [config])
        model_path = Registry(spark, paths.registry).model_paths(["department"])[
            "department"
        ]
        return candidates.load_classifier(spark, model_path).weights.tolist()

    initial_weights = train_and_get_current_weights(FAST_TRAINING_CONFIG)
    assert (
        train_and_get_current_weights(replace(FAST_TRAINING_CONFIG, seed=1, min_f1=1.0))
        == initial_weights
    )


def test_score_tie_selects_first_candidate(spark, small_dir, tmp_path):
    tied_config = replace(
        FAST_TRAINING_CONFIG, candidates=FAST_TRAINING_CONFIG.candidates * 2
    )
    leaderboard = training.train_routing(
        spark, make_training_paths(small_dir, tmp_path), str(tmp_path), [tied_config]
    )
    assert collect_column(leaderboard.where("is_best"), "candidate") == [1]


def test_retraining_is_triggered_by_drift_log_and_retains_previous_models(
    spark, small_dir, tmp_path
):
    paths = make_training_paths(small_dir, tmp_path)
    models_dir = tmp_path / "models"
    registry = Registry(spark, paths.registry)

    def retrain(n_records, config=FAST_TRAINING_CONFIG, since=None):
        drift_log_df = make_table_df(
            spark, "drift_log", [{"ts": datetime(2024, 9, 1)}] * n_records
        )
        result_df = training.retrain_if_drifted(
            drift_log_df, paths, str(models_dir), since=since, configs=[config]
        )
        return result_df.first()

    assert retrain(5) == ("department", 5, False, 0, None, False)
    assert not retrain(9, since=datetime(2024, 9, 2)).triggered
    assert not models_dir.exists()

    assert retrain(6).promoted and retrain(6).promoted
    initial_model = registry.current("department")
    rejected_run = retrain(7, replace(FAST_TRAINING_CONFIG, min_f1=1.0))
    assert rejected_run.triggered and not rejected_run.promoted
    assert registry.history("department").collect() == [initial_model]
    assert len(list(models_dir.iterdir())) == 2


def test_baseline_training_registers_best_model_and_logs_run(
    spark, medium_dir, tmp_path
):
    paths = make_training_paths(medium_dir, tmp_path)
    labeled_records = read_records(medium_dir, "labeled_complaints")
    n_in_period = sum(
        2018 <= row["feature_timestamp"].year <= 2020 for row in labeled_records
    )
    leaderboard = training.train_baselines(
        spark, paths.features, str(tmp_path), paths.registry
    ).collect()

    assert [row.model_name for row in leaderboard] == ["boosted_trees", "naive_bayes"]
    assert all(
        row.n_train == n_in_period * 4 // 5 and row.f1_score >= 0.3
        for row in leaderboard
    )
    (best,) = (row for row in leaderboard if row.is_best)
    assert best.f1_score == max(row.f1_score for row in leaderboard)
    assert (
        Registry(spark, paths.registry).current("product").model_name == best.model_name
    )
    training_log_df = read_parquet(
        spark, f"{paths.registry}/training_log", training.TRAINING_LOG_SCHEMA
    )
    assert collect_column(training_log_df, "record_count") == [len(labeled_records)]


def test_named_training_queries_return_result_summaries(spark, small_dir):
    retraining_results = modeling.retrain_on_drift(spark, small_dir).collect()
    n_drift = len(read_records(small_dir, "drift_log"))
    assert sorted(row[:3] for row in retraining_results) == [
        (target, n_drift, True) for target in ("department", "product")
    ]
    assert all(row.promoted == (row.best_f1 > 0.2) for row in retraining_results)
    leaderboard = modeling.train_baseline_models(spark, small_dir).collect()
    assert sorted(row.is_best for row in leaderboard) == [False, True]


def test_routing_uses_only_promoted_models(spark, small_dir, tmp_path):
    paths = make_training_paths(small_dir, tmp_path)

    def train_and_route(config):
        training.train_routing(spark, paths, f"{tmp_path}/models", [config])
        export_path = table_path(small_dir, "complaints")
        return routing.route_export(
            spark, paths.registry, export_path, f"{tmp_path}/out"
        ).toPandas()

    initial = train_and_route(FAST_TRAINING_CONFIG)
    after_rejection = train_and_route(replace(FAST_TRAINING_CONFIG, seed=1, min_f1=1.0))
    after_promotion = train_and_route(
        replace(FAST_TRAINING_CONFIG, seed=1, min_f1=-1.0)
    )
    assert [
        set(result.department_model_version)
        for result in (initial, after_rejection, after_promotion)
    ] == [{1}, {1}, {2}]
    label_counts = [
        result.predicted_department.value_counts().to_dict()
        for result in (initial, after_rejection, after_promotion)
    ]
    assert label_counts[0] == label_counts[1] != label_counts[2]
    assert (
        initial.predicted_product.isna().all()
        and initial.product_candidate.isna().all()
    )
    assert read_json(spark, f"{tmp_path}/out/reports/routing.json")[
        "without_model"
    ] == ["product"]


def test_registered_models_label_every_narrative(spark, medium_dir):
    routed_rows = modeling.route_with_registered_models(spark, medium_dir).collect()
    complaints = read_records(medium_dir, "complaints")
    true_labels = {
        row["complaint_id"]: (row["department"] or "").lower() for row in complaints
    }
    assert len(routed_rows) == len(complaints)
    assert all(
        (row.predicted_product is not None) == row.has_text for row in routed_rows
    )
    n_correct = sum(
        row.predicted_department == true_labels[row.complaint_id] for row in routed_rows
    )
    assert n_correct > max(Counter(true_labels.values()).values()) + 0.15 * len(
        routed_rows
    )


def test_training_config_rejects_unknown_algorithm():
    with pytest.raises(ValueError, match="algorithm must be"):
        TrainingConfig.from_dict(
            {"target": "product", "candidates": [{"algorithm": "guessing"}]}
        )


@pytest.mark.parametrize("deploy", [True, False])
def test_promotion_requires_deploy_flag_and_score_above_threshold(
    spark, tmp_path, deploy
):
    scores = [
        ("product", "b", 0.6 + 1e-12),
        ("product", "a", 0.6),
        ("department", "a", 0.2),
    ]
    metrics_df = make_df(
        spark, "target string, model_name string, weighted_f1 double", scores
    )
    registry = Registry(spark, str(tmp_path))
    best_models_df = evaluation.promote_best_models(metrics_df, registry, deploy=deploy)

    assert sorted(best_models_df.collect()) == [
        ("department", "a", 0.2, 1, False),
        ("product", "a", 0.6, 2, deploy),
    ]
    assert (registry.current("product") is not None) == deploy
    with pytest.raises(LookupError, match="department"):
        registry.model_paths()


def test_metrics_record_lists_all_labels_and_handles_extreme_logits(spark, tmp_path):
    model_outputs = [(0, [1e30, 0.0]), (1, [2.0, 2.0]), (1, [float("nan"), 1.0])]
    rows = [
        {
            "target": "product",
            "model_name": "m",
            "true_label": true_label,
            "logits": logits,
        }
        for true_label, logits in model_outputs
    ]
    predictions_df = metrics.with_predictions(
        make_table_df(spark, "holdout_scores", rows)
    )
    (record,) = evaluation.write_metrics(
        predictions_df, str(tmp_path / "metrics")
    ).collect()
    assert (record.n_scored, record.n_skipped, record.labels) == (2, 1, ["0", "1"])
    assert record.precision_per_label == [0.5, 0.0]
    assert record.log_loss == pytest.approx(math.log(2) / 2)
