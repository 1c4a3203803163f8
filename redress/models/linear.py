"""Linear text classifier produced by both naive Bayes and softmax regression."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.kernels.linear import SparseRows
from redress.kernels.matrices import to_lists, to_matrix
from redress.models.classifier import TIE_DECIMALS, Classifier, Scorer
from redress.models.tfidf import Vocabulary
from redress.session import run_concurrently
from redress.sources.files import write_json
from redress.sources.parquet import write_parquet

_CLASSES_SCHEMA = "class_index int, label string, bias double, weights array<double>"


@dataclass(frozen=True, eq=False)
class LinearClassifier(Classifier):
    """Classifier that scores TF-IDF features as ``features @ weights + bias``."""

    KIND = "linear"

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def uniform(cls, vocabulary: Vocabulary, labels: list[str]) -> "LinearClassifier":
        """Return an untrained model that assigns equal probability to all labels."""
        shape = (vocabulary.width, len(labels))
        return cls(vocabulary, labels, np.zeros(shape), np.zeros(len(labels)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClassifier":
        """Load a model written by ``save``."""
        vocabulary, classes = run_concurrently(
            spark,
            lambda: Vocabulary.load(spark, f"{path}/vocabulary"),
            spark.read.schema(_CLASSES_SCHEMA).parquet(f"{path}/classes").toArrow,
        )
        return cls.of_classes(vocabulary, classes)

    @classmethod
    def of_classes(
        cls, vocabulary: Vocabulary, classes: pa.Table
    ) -> "LinearClassifier":
        """Build a model from a table of per-class parameters, sorting by class index and label."""
        classes = classes.sort_by(
            [("class_index", "ascending"), ("label", "ascending")]
        )
        weights = to_matrix(classes["weights"], vocabulary.width).T
        return cls(
            vocabulary,
            classes["label"].to_pylist(),
            weights,
            classes["bias"].to_numpy(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary and class parameters, followed by ``model.json``."""
        save_class_parameters(self._classes(spark).coalesce(1), self.vocabulary, path)

    def scorer(self) -> Scorer:
        """Return a function that multiplies the features by the weights and adds the bias."""
        weights, bias = self.weights, self.bias
        return lambda batch: batch.times(weights) + bias

    def judge(self, features: Column, class_index: Column) -> Column:
        """Return a struct of cross-entropy ``loss`` and ``is_correct`` for each labeled example."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("loss double, is_correct boolean")
        def evaluate_batch(features: pa.Array, y_true: pa.Array) -> pa.Array:
            scores = SparseRows.of(features).times(weights) + bias
            y_true = y_true.to_numpy()
            loss = (
                np.logaddexp.reduce(scores, axis=1)
                - scores[np.arange(len(y_true)), y_true]
            )
            is_correct = scores.round(TIE_DECIMALS).argmax(axis=1) == y_true
            return pa.StructArray.from_arrays(
                [loss, is_correct], ["loss", "is_correct"]
            )

        return evaluate_batch(features, class_index)

    def _classes(self, spark: SparkSession) -> DataFrame:
        columns = {
            "class_index": pa.array(range(len(self.labels)), pa.int32()),
            "label": pa.array(self.labels, pa.string()),
            "bias": self.bias,
            "weights": to_lists(self.weights.T),
        }
        return spark.createDataFrame(pa.table(columns), _CLASSES_SCHEMA)


def save_class_parameters(
    classes_df: DataFrame, vocabulary: Vocabulary, path: str
) -> DataFrame:
    """Save a linear model from a DataFrame of class parameters, which may be of any size.

    Returns the saved parameters: a ``weight`` per ``label`` and ``term``, and the label's ``bias``.
    """
    spark = classes_df.sparkSession
    _, saved_df = run_concurrently(
        spark,
        lambda: vocabulary.save(spark, f"{path}/vocabulary"),
        lambda: write_parquet(classes_df, f"{path}/classes"),
    )
    write_json(spark, f"{path}/model.json", {"kind": LinearClassifier.KIND})
    weights_df = saved_df.select(
        "label", "bias", F.posexplode("weights").alias("term_index", "weight")
    )
    return vocabulary.with_terms(weights_df).select("label", "term", "weight", "bias")
