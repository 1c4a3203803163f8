"""Multinomial logistic regression on TF-IDF features, fitted to convergence by MLlib."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from redress.models.examples import get_class_index, repartition_into_shards
from redress.models.linear import LinearClassifier
from redress.models.tfidf import Vocabulary
from redress.operators.labels import count_rows_per_class


def fit_logistic(
    rows: DataFrame,
    text: str,
    label: str,
    vocabulary: Vocabulary,
    l2_penalty: float = 0.3,
    max_iterations: int = 25,
    keys: Sequence[str] = ("entity_id",),
) -> LinearClassifier:
    """Minimize the summed cross-entropy plus ``l2_penalty / 2`` times the squared weights."""
    class_counts = count_rows_per_class(rows, label)
    labels = list(class_counts)
    n_rows = sum(class_counts.values())
    if len(labels) < 2:
        return LinearClassifier.uniform(vocabulary, labels)
    features_df = vocabulary.with_features(
        repartition_into_shards(rows, keys, n_rows), text
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=l2_penalty / n_rows,
        maxIter=max_iterations,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        features_df.select("features", get_class_index(label, labels).alias("label"))
    )
    weights = model.coefficientMatrix.toArray().T
    bias = model.interceptVector.toArray()
    return LinearClassifier(vocabulary, labels, weights, bias)
