"""Multiclass gradient-boosted trees on all TF-IDF features.

MLlib's trees bin every feature of every row, including zeros, and its boosting is binary only.
Here, one aggregation per level sums sparse gradient histograms for the trees of all labels at once
(Chen and Guestrin, 2016), so cost scales with the words in the texts, not the vocabulary size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.kernels.linear import SparseRows, softmax
from redress.kernels.trees import (
    Trees,
    find_best_split,
    histogram_width,
    build_histograms,
)
from redress.models.classifier import Classifier, Scorer
from redress.models.examples import cached, get_class_index, repartition_into_shards
from redress.models.tfidf import Vocabulary
from redress.operators.labels import count_rows_per_class
from redress.sources.files import read_json, write_json
from redress.sources.schemas import LONG, build_schema


@dataclass(frozen=True, eq=False)
class BoostedTrees(Classifier):
    """A tree ensemble with one tree per label and stage; a label's score sums its tree outputs."""

    KIND = "boosted_trees"

    stages: list[Trees]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by ``save``."""
        metadata = read_json(spark, f"{path}/model.json")
        stages = [Trees(*map(np.array, stage)) for stage in metadata["stages"]]
        return cls(
            Vocabulary.load(spark, f"{path}/vocabulary"), metadata["labels"], stages
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary, then ``model.json`` with the labels and trees."""
        self.vocabulary.save(spark, f"{path}/vocabulary")
        stages = [[array.tolist() for array in stage] for stage in self.stages]
        metadata = {"kind": self.KIND, "labels": self.labels, "stages": stages}
        write_json(spark, f"{path}/model.json", metadata)

    def scorer(self) -> Scorer:
        """Return a function that sums the outputs of each label's trees."""
        stages = self.stages
        return lambda batch: sum(stage.outputs(batch) for stage in stages)


def fit_boosted_trees(
    rows: DataFrame,
    text: str,
    label: str,
    vocabulary: Vocabulary,
    n_trees: int = 6,
    depth: int = 4,
    step_size: float = 0.5,
    penalty: float = 1.0,
    keys: Sequence[str] = ("entity_id",),
) -> BoostedTrees:
    """Fit ``n_trees`` trees per label on all rows and features; labels are sorted by code point."""
    class_counts = count_rows_per_class(rows, label)
    labels = list(class_counts)
    stages = [Trees.seedlings(np.zeros(len(class_counts)))]
    features_df = vocabulary.with_features(
        repartition_into_shards(rows, keys, sum(class_counts.values())), text
    )
    with cached(
        features_df.select("features", get_class_index(label, labels))
    ) as train_df:
        for _ in range(n_trees if len(labels) > 1 else 0):
            current_model, trees = BoostedTrees(vocabulary, labels, stages), stages[0]
            for _ in range(depth):
                trees = _split_leaves(trees, current_model, train_df, penalty)
            stages = [*stages, trees._replace(leaves=step_size * trees.leaves)]
    return BoostedTrees(vocabulary, labels, stages)


def _split_leaves(
    trees: Trees, model: BoostedTrees, train_df: DataFrame, penalty: float
) -> Trees:
    """Grow ``trees`` by one level, splitting each leaf to best reduce the loss of ``model``."""
    scorer = model.scorer()
    n_features = model.vocabulary.width
    n_labels, n_leaves = trees.leaves.shape

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = SparseRows.of(batch[0])
            classes = batch[1].to_numpy()
            probs = softmax(scorer(features))
            leaf_indices = trees.leaf_numbers(features)
            for class_idx, (prob, leaf_idx) in enumerate(zip(probs.T, leaf_indices.T)):
                grad_hess = prob - (classes == class_idx), prob * (1 - prob)
                histograms = build_histograms(
                    features, n_features, leaf_idx, n_leaves, *grad_hess
                )
                leaf_ids = class_idx * n_leaves + np.arange(n_leaves)
                vectors = histograms.to_vectors(histogram_width(n_features))
                yield pa.record_batch({"leaf": leaf_ids, "sums": vectors})

    @F.arrow_udf("array<double>")
    def find_splits(histograms: pa.Array) -> pa.Array:
        splits = [
            find_best_split(histogram.values.to_numpy(), penalty)
            for histogram in histograms
        ]
        return pa.array(splits, pa.list_(pa.float64()))

    splits_df = (
        train_df.mapInArrow(
            compute_histograms, build_schema(leaf=LONG, sums=VectorUDT())
        )
        .groupBy("leaf")
        .agg(Summarizer.sum(F.col("sums")).alias("sums"))
        .select("leaf", find_splits(vector_to_array("sums")))
    )
    splits = np.array([split for _, split in sorted(splits_df.collect())]).reshape(
        n_labels, -1, 4
    )
    leaf_values = splits[..., 2:].reshape(n_labels, -1)
    return trees.deepened(splits[..., 0].astype(int), splits[..., 1], leaf_values)
