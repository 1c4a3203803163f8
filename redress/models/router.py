"""Classifiers that route a complaint to a product and a department."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models.candidates import load_classifier
from redress.models.classifier import Classifier, decide
from redress.models.linear import LinearClassifier
from redress.models.naive_bayes import fit_from_statistics, collect_class_statistics
from redress.models.tfidf import Vocabulary
from redress.operators.labels import TARGETS, get_catalog_labels
from redress.operators.partitioning import repartition_if_small
from redress.operators.sampling import one_row_per_language
from redress.session import map_concurrently

# The classes are imbalanced here, and stronger smoothing would suppress the minority classes.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Router:
    """Complaint router with one classifier per routing target."""

    classifiers: Mapping[str, Classifier]

    @classmethod
    def fit(cls, labeled_df: DataFrame, catalog: DataFrame) -> "Router":
        """Fit naive Bayes on both narratives of the complaints whose label is in the catalog.

        The targets share one vocabulary and one pass over the features.
        """
        labels = {target: get_catalog_labels(catalog, target) for target in TARGETS}
        in_catalog = [F.col(target).isin(classes) for target, classes in labels.items()]
        narratives = one_row_per_language(
            repartition_if_small(labeled_df.filter(reduce(or_, in_catalog)))
        )
        vocabulary = Vocabulary.fit(narratives, "narrative")
        features_df = vocabulary.with_features(narratives, "narrative")
        unpivoted_df = features_df.unpivot("features", list(TARGETS), "target", "label")
        valid_df = unpivoted_df.filter(
            F.col("label").isin(*chain.from_iterable(labels.values()))
        )
        stats = collect_class_statistics(valid_df, ["target", "label"])

        def fit_classifier(target: str) -> LinearClassifier:
            class_stats = {
                name: stats[target, name]
                for name in labels[target]
                if (target, name) in stats
            }
            if not class_stats:
                return LinearClassifier.uniform(vocabulary, labels[target])
            return fit_from_statistics(vocabulary, class_stats, _SMOOTHING)

        return cls({target: fit_classifier(target) for target in TARGETS})

    @classmethod
    def load(cls, spark: SparkSession, paths: Mapping[str, str]) -> "Router":
        """Load each target's classifier from its own folder."""
        models = map_concurrently(
            spark, lambda path: load_classifier(spark, path), paths.values()
        )
        return cls(dict(zip(paths, models)))

    def save(self, spark: SparkSession, folder: str) -> dict[str, str]:
        """Save each classifier under ``folder`` and return the paths to pass to ``load``."""
        paths = {target: f"{folder}/{target}" for target in self.classifiers}
        map_concurrently(
            spark, lambda name: self.classifiers[name].save(spark, paths[name]), paths
        )
        return paths

    def route(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``predicted_<target>`` for each target; null text gets null labels."""
        if not self.classifiers:
            return df
        scored_df = df.withColumn(
            "_decisions", decide(list(self.classifiers.values()), text)
        )
        predictions = {
            f"predicted_{target}": F.when(
                text.isNotNull(), F.col(f"_decisions.`{index}`.label")
            )
            for index, target in enumerate(self.classifiers)
        }
        return scored_df.withColumns(predictions).drop("_decisions")
