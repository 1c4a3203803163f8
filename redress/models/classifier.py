"""Base class and shared prediction logic for text classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import call_once
from redress.kernels.linear import SparseRows, softmax
from redress.kernels.memory import in_portions
from redress.models.tfidf import Vocabulary

# Scores equal to this many decimal places are tied; ties resolve to the earlier label.
TIE_DECIMALS = 9

# Maps a feature batch to a score per row and label. It runs on executors, so it must capture only
# plain data.
Scorer = Callable[[SparseRows], np.ndarray]


@dataclass(frozen=True, eq=False)
class Classifier(ABC):
    """A classifier that stores its vocabulary and labels so predictions always decode correctly."""

    KIND: ClassVar[str]

    vocabulary: Vocabulary
    labels: list[str]

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, writing ``model.json`` with its ``kind`` last."""

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a function that computes the log odds of each label."""

    def predict(self, df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
        """Add the most likely label as ``output_col``, along with its ``probability``.

        Both are null if the model has no labels. Ties resolve to the earlier label, and null text
        is treated as empty.
        """
        predictions_df = df.withColumn("_decision", decide([self], text)["0"])
        outputs = {
            output_col: F.col("_decision.label"),
            "probability": F.col("_decision.probability"),
        }
        return predictions_df.withColumns(outputs).drop("_decision")


def decide(classifiers: Sequence[Classifier], text: Column | str) -> Column:
    """Return a struct whose field ``n`` has the ``label`` and ``probability`` of classifier ``n``.

    All classifiers run in a single UDF call, and those with equal vocabularies share features.
    """
    vocabularies = [classifier.vocabulary for classifier in classifiers]
    model_specs = [
        (vocabularies.index(c.vocabulary), c.scorer(), c.labels) for c in classifiers
    ]
    featurizers = {
        vocab_idx: vocabularies[vocab_idx].featurizer()
        for vocab_idx, _, _ in model_specs
    }
    field_names = [str(i) for i in range(len(model_specs))]

    def predict_labels(
        features: SparseRows, scorer: Scorer, labels: list[str]
    ) -> pa.Array:
        if not labels:
            return pa.nulls(
                features.n_rows, pa.struct({"label": "string", "probability": "double"})
            )
        scores = scorer(features)
        best_idx = scores.round(TIE_DECIMALS).argmax(axis=1)
        columns = (
            pa.array(labels, pa.string()).take(best_idx),
            softmax(scores)[range(len(best_idx)), best_idx],
        )
        return pa.StructArray.from_arrays(columns, ["label", "probability"])

    @F.arrow_udf(
        ", ".join(
            f"`{name}` struct<label: string, probability: double>"
            for name in field_names
        )
    )
    @in_portions
    def predict_batch(texts: pa.Array) -> pa.Array:
        features = {
            vocab_idx: featurize(texts) for vocab_idx, featurize in featurizers.items()
        }
        predictions = [
            predict_labels(features[vocab_idx], scorer, labels)
            for vocab_idx, scorer, labels in model_specs
        ]
        return pa.StructArray.from_arrays(predictions, field_names)

    return call_once(predict_batch, text)
