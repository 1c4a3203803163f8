"""Feature extraction, keyword extraction, classifiers and training runs on the feature table."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models import language_id, softmax
from redress.models.candidates import Candidate, load_classifier
from redress.models.classifier import Classifier
from redress.models.linear import save_class_parameters
from redress.models.naive_bayes import compute_class_parameters
from redress.models.router import Router
from redress.models.tfidf import Vocabulary
from redress.operators import labels, sampling
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import repartition_if_small
from redress.plans import fair_training, keywords, routing, training
from redress.session import map_concurrently
from redress.sources.features import read_features
from redress.sources.parquet import read_table, table_path
from redress.sources.workspace import new_scratch_path

ENGLISH_TEXT = "complaint_english"
BILINGUAL_EPOCHS = 3

_SCORE_COLUMNS = (
    "n_train",
    "n_holdout",
    "precision_score",
    "recall_score",
    "f1_score",
    "is_best",
)
_CURVE_SCHEMA = "epoch int, n_train long, n_validation long, train_loss double, validation_loss double"


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the most frequent English terms in the training years, with their IDF."""
    vocabulary = Vocabulary.fit(_read_training_years(spark, data_dir), ENGLISH_TEXT)
    return vocabulary.save(spark, new_scratch_path(spark, "vocabulary"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF for all English narratives, fitted on the training years."""
    vocabulary = Vocabulary.fit(_read_training_years(spark, data_dir), ENGLISH_TEXT)
    return vocabulary.term_weights(
        repartition_if_small(_read_labeled_complaints(spark, data_dir)),
        "entity_id",
        ENGLISH_TEXT,
    )


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords for each product and each department."""
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    labeled_path = table_path(data_dir, "labeled_complaints")
    return keywords.export_keywords(
        spark, labeled_path, new_scratch_path(spark, "keywords"), lexicon
    )


def naive_bayes_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the naive Bayes product classifier on the training years and return its parameters."""
    train_df = _read_training_years(spark, data_dir)
    vocabulary = Vocabulary.fit(train_df, ENGLISH_TEXT)
    class_params = compute_class_parameters(
        train_df, ENGLISH_TEXT, "product", vocabulary
    )
    params_df = save_class_parameters(
        class_params, vocabulary, new_scratch_path(spark, "naive_bayes")
    )
    return params_df.toDF("product", "term", "log_likelihood", "log_prior")


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict products for the non-training years with the saved naive Bayes model."""
    predictions_df = _predict_product(spark, data_dir, "naive_bayes")
    return predictions_df.select(
        "entity_id", "product", "predicted_product", "probability"
    )


def boosted_trees_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict products for the non-training years with the saved gradient-boosted trees."""
    predictions_df = _predict_product(spark, data_dir, "boosted_trees")
    return predictions_df.select("entity_id", "product", "predicted_product")


def bilingual_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bilingual department classifier and score both narratives in non-training years."""
    train_df = _read_labeled_complaints(spark, data_dir).filter(sampling.in_years())
    run = _train_by_epochs(train_df, "department", BILINGUAL_EPOCHS)
    test_df = sampling.one_row_per_language(_read_non_training_years(spark, data_dir))
    predictions_df = run.model.predict(test_df, "narrative", "predicted_department")
    return predictions_df.select(
        "entity_id", "lang", "department", "predicted_department", "probability"
    )


def training_loss_curve(
    spark: SparkSession, data_dir: str, epochs: int = softmax.EPOCHS
) -> DataFrame:
    """Return per-epoch training and validation loss for the bilingual product classifier."""
    run = _train_by_epochs(_read_labeled_complaints(spark, data_dir), "product", epochs)
    loss_df = spark.createDataFrame(
        pa.Table.from_pylist([*map(asdict, run.history)]), _CURVE_SCHEMA
    )
    return loss_df.withColumn("is_best", F.col("epoch") == run.best_epoch)


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw narrative with the saved product and department models."""
    text_col = F.col("complaint")
    complaints = repartition_if_small(read_table(spark, data_dir, "complaints"))
    input_df = complaints.select(
        "complaint_id", text_col.isNotNull().alias("has_text"), text_col
    )
    return (
        fit_and_reload_router(spark, data_dir)
        .route(input_df, text_col)
        .drop("complaint")
    )


def learn_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a detector trained with that document held out."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    detector, holdout_detector = language_id.fit_language_detectors(
        documents, "text", "lang"
    )
    detector.save(spark, new_scratch_path(spark, "language-detector"))
    return holdout_detector.tag(documents, "text").drop("text")


def train_routing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train routing models for both targets and return each candidate's holdout metrics."""
    folder = new_scratch_path(spark, "routing-models")
    leaderboard_df = training.train_routing(
        spark, _training_paths(data_dir, folder), folder
    )
    return leaderboard_df.select(
        "target", "candidate", *_SCORE_COLUMNS, "promoted", "n_alerts"
    )


def route_with_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, then score every raw narrative with the models promoted to the registry."""
    folder = new_scratch_path(spark, "routing-models")
    paths = _training_paths(data_dir, folder)
    export_path = table_path(data_dir, "complaints")
    training.train_routing(spark, paths, folder)
    routed_df = routing.route_export(
        spark, paths.registry, export_path, f"{folder}/routing"
    )
    return routed_df.drop(*(f"{target}_model_version" for target in labels.TARGETS))


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and naive Bayes on English narratives and compare them by macro F1."""
    folder = new_scratch_path(spark, "baseline-models")
    paths = _training_paths(data_dir, folder)
    leaderboard_df = training.train_baselines(
        spark, paths.features, folder, paths.registry
    )
    return leaderboard_df.select(
        "model_name", *_SCORE_COLUMNS, "n_alerts", "record_count"
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain if the drift log requires it, and return the decision and any new model metrics."""
    folder = new_scratch_path(spark, "retraining")
    drift_log = read_table(spark, data_dir, "drift_log")
    return training.retrain_if_drifted(
        drift_log, _training_paths(data_dir, folder), folder
    )


def fairness_constrained_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare constrained and unconstrained holdout accuracy by product, department and language."""
    folder = new_scratch_path(spark, "fair-models")
    labeled_df = _read_labeled_complaints(spark, data_dir)
    catalog_df = read_table(spark, data_dir, "label_catalog")

    def train(target: str) -> DataFrame:
        return fair_training.train_fair_model(
            labeled_df, catalog_df, target, f"{folder}/{target}"
        )

    return DataFrame.union(*map_concurrently(spark, train, labels.TARGETS))


def fit_and_reload_router(spark: SparkSession, data_dir: str) -> Router:
    """Fit both routing classifiers on the full feature table, then save and reload them."""
    router = Router.fit(
        _read_labeled_complaints(spark, data_dir),
        read_table(spark, data_dir, "label_catalog"),
    )
    return Router.load(spark, router.save(spark, new_scratch_path(spark, "router")))


def _read_labeled_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_complaints")


def _read_training_years(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "labeled_complaints")
    return repartition_if_small(
        read_features(spark, path, sampling.TRAINING_YEARS).filter(sampling.in_years())
    )


def _read_non_training_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read_labeled_complaints(spark, data_dir).filter(~sampling.in_years())
    )


def _training_paths(data_dir: str, folder: str) -> training.TrainingPaths:
    input_paths = (
        table_path(data_dir, name) for name in ("labeled_complaints", "label_catalog")
    )
    return training.TrainingPaths(*input_paths, registry=f"{folder}/registry")


def _load_product_model(
    spark: SparkSession, data_dir: str, algorithm: str
) -> Classifier:
    train_df = _read_training_years(spark, data_dir)
    model_path = new_scratch_path(spark, algorithm)
    vocabulary = Vocabulary.fit(train_df, ENGLISH_TEXT)
    Candidate(algorithm).fit(train_df, ENGLISH_TEXT, "product", vocabulary).save(
        spark, model_path
    )
    return load_classifier(spark, model_path)


def _predict_product(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    model = _load_product_model(spark, data_dir, algorithm)
    return model.predict(
        _read_non_training_years(spark, data_dir), ENGLISH_TEXT, "predicted_product"
    )


def _train_by_epochs(
    complaints: DataFrame, target: str, epochs: int
) -> softmax.TrainingRun:
    spark = complaints.sparkSession
    splits = sampling.split_train_validation(complaints)
    train_df, validation_df = map(sampling.one_row_per_language, splits)
    run = softmax.fit_with_early_stopping(
        train_df, validation_df, "narrative", target, epochs
    )
    run.model.save(spark, new_scratch_path(spark, f"{target}-classifier"))
    return run
