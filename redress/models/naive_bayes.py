"""Multinomial naive Bayes on TF-IDF features, fitted by a single aggregation.

Class priors are the unsmoothed label frequencies, whereas MLlib's estimator smooths them as well.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.core import let
from redress.models.linear import LinearClassifier
from redress.models.tfidf import Vocabulary
from redress.operators.labels import MAX_CLASSES
from redress.operators.partitioning import collect_bounded

SMOOTHING = 0.8


class ClassStatistics(NamedTuple):
    """Sufficient statistics for one class."""

    n_rows: int
    term_totals: np.ndarray


def collect_class_statistics(
    features_df: DataFrame, group_cols: Sequence[str]
) -> dict[tuple, ClassStatistics]:
    """Count the rows and sum their ``features``, grouped by ``group_cols``."""
    totals_df = features_df.groupBy(*group_cols).agg(
        F.count("*"), Summarizer.sum(F.col("features"))
    )
    return {
        tuple(key): ClassStatistics(n_rows, term_totals.toArray())
        for *key, n_rows, term_totals in collect_bounded(
            totals_df, MAX_CLASSES, "classes"
        )
    }


def fit_from_statistics(
    vocabulary: Vocabulary,
    class_stats: dict[str, ClassStatistics],
    smoothing: float = SMOOTHING,
) -> LinearClassifier:
    """Build a model from ``class_stats``, preserving its label order."""
    if not class_stats:
        return LinearClassifier.uniform(vocabulary, [])
    smoothed = (
        np.column_stack([stats.term_totals for stats in class_stats.values()])
        + smoothing
    )
    counts = np.array([stats.n_rows for stats in class_stats.values()])
    log_likelihood = np.log(smoothed / smoothed.sum(axis=0))
    return LinearClassifier(
        vocabulary, list(class_stats), log_likelihood, np.log(counts / counts.sum())
    )


def compute_class_parameters(
    rows: DataFrame,
    text: str,
    label: str,
    vocabulary: Vocabulary,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Compute parameters for any number of classes, in the ``save_class_parameters`` schema."""
    term_totals = vector_to_array(Summarizer.sum(F.col("features")))
    totals_df = (
        vocabulary.with_features(rows, text)
        .groupBy(F.col(label).alias("label"))
        .agg(F.count("*").alias("n_rows"), term_totals.alias("sums"))
    )
    normalizer = F.aggregate(
        "sums", F.lit(smoothing * vocabulary.width), lambda acc, x: acc + x
    )
    weights = let(
        normalizer,
        lambda total: F.transform("sums", lambda x: F.log((x + smoothing) / total)),
    )
    bias = F.log(F.col("n_rows") / rows.count())
    return totals_df.select(
        F.lit(0).alias("class_index"),
        "label",
        bias.alias("bias"),
        weights.alias("weights"),
    )


def fit_naive_bayes(
    rows: DataFrame,
    text: str,
    label: str,
    vocabulary: Vocabulary,
    smoothing: float = SMOOTHING,
) -> LinearClassifier:
    """Fit a model on all rows, with labels sorted in code point order."""
    stats = collect_class_statistics(vocabulary.with_features(rows, text), [label])
    return fit_from_statistics(
        vocabulary, {key[0]: stats[key] for key in sorted(stats)}, smoothing
    )
