"""Registry of training algorithms and a loader for their saved models."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from redress.models.boosted_trees import BoostedTrees, fit_boosted_trees
from redress.models.classifier import Classifier
from redress.models.linear import LinearClassifier
from redress.models.logistic import fit_logistic
from redress.models.naive_bayes import fit_naive_bayes
from redress.models.tfidf import Vocabulary
from redress.sources.files import read_json

ALGORITHMS = {
    "boosted_trees": fit_boosted_trees,
    "logistic_regression": fit_logistic,
    "naive_bayes": fit_naive_bayes,
}


@dataclass(frozen=True)
class Candidate:
    """An algorithm from ``ALGORITHMS`` and its hyperparameters, passed as keyword arguments."""

    algorithm: str
    settings: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(f"algorithm must be one of {', '.join(ALGORITHMS)}")

    def fit(
        self, df: DataFrame, text_col: str, label_col: str, vocabulary: Vocabulary
    ) -> Classifier:
        """Fit a classifier that predicts ``label_col`` from ``text_col``."""
        return ALGORITHMS[self.algorithm](
            df, text_col, label_col, vocabulary, **self.settings
        )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier of any kind, including its vocabulary and labels."""
    classes_by_kind = {
        model_cls.KIND: model_cls for model_cls in (LinearClassifier, BoostedTrees)
    }
    return classes_by_kind[read_json(spark, f"{path}/model.json")["kind"]].load(
        spark, path
    )
