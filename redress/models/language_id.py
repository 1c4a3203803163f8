"""Language detection using naive Bayes on hashed word counts from labeled text.

Each language has its own word frequencies and the prior is uniform, so majority languages cannot
dominate minority ones. The number of hash buckets bounds the model size regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import call_once
from redress.kernels.memory import in_portions, chunk_batches
from redress.kernels.tokens import Tokens
from redress.sources.parquet import write_parquet

NUM_FOLDS = 5
WORD_BUCKETS = 1 << 18

_COUNT_SCHEMA = "lang string, fold int, bucket int, n long"


@dataclass(frozen=True, eq=False, repr=False)
class LanguageDetector:
    """Detector based on per-language word ``counts``. Predicts out-of-fold if ``folds`` is set."""

    counts: pa.Table
    folds: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageDetector":
        """Load a detector written by ``save``."""
        return cls(
            spark.read.schema(_COUNT_SCHEMA).parquet(f"{path}/word_counts").toArrow()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the word counts for all folds."""
        write_parquet(
            spark.createDataFrame(self.counts, _COUNT_SCHEMA), f"{path}/word_counts"
        )

    def tag(
        self, df: DataFrame, text: Column | str, output_col: str = "predicted_lang"
    ) -> DataFrame:
        """Add the uppercase language code, or null if the text is null or has no known words."""
        codes = pc.unique(self.counts["lang"]).sort()
        models = [
            self._evidence(codes, holdout_fold)
            for holdout_fold in range(self.folds) or [-1]
        ]

        @F.arrow_udf("string")
        @in_portions
        def detect_language(texts: pa.Array) -> pa.Array:
            tokens = Tokens.of(texts).hashed(WORD_BUCKETS)
            word_counts = tokens.counts()
            fold_ids = tokens.lots(len(models))
            scores = np.zeros((len(texts), len(codes) + 1))
            for fold, model in enumerate(models):
                (fold_indices,) = (fold_ids[word_counts.rows] == fold).nonzero()
                entries = model.take(word_counts.columns[fold_indices])
                idx, (lang, weight) = (
                    fold_indices[entries.value_parent_indices()],
                    entries.flatten().flatten(),
                )
                np.add.at(
                    scores,
                    (word_counts.rows[idx], lang),
                    word_counts.values[idx] * weight.to_numpy(),
                )
            return codes.take(pa.array(scores.argmax(axis=1), mask=~scores.any(axis=1)))

        return df.withColumn(
            output_col, call_once(detect_language, _normalize_text(text))
        )

    def _evidence(self, codes: pa.Array, holdout_fold: int) -> pa.ListArray:
        """Return the languages seen in each bucket, with log odds against a uniform baseline."""
        train_counts = self.counts.filter(pc.field("fold") != holdout_fold)
        totals = (
            train_counts.group_by(["bucket", "lang"])
            .aggregate([("n", "sum")])
            .sort_by("bucket")
        )
        lang = pc.index_in(totals["lang"], codes).to_numpy()
        n = totals["n_sum"].to_numpy()
        weight = np.log1p(WORD_BUCKETS * n / np.bincount(lang, n)[lang]).astype(
            np.float32
        )
        offsets = np.searchsorted(
            totals["bucket"].to_numpy(), np.arange(WORD_BUCKETS + 1)
        )
        entries = pa.StructArray.from_arrays([lang, weight], ["lang", "weight"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def fit_language_detectors(
    documents: DataFrame, text: str, lang: str, folds: int = NUM_FOLDS
) -> tuple[LanguageDetector, LanguageDetector]:
    """Fit a detector on all labeled documents, and an out-of-fold detector for tagging them.

    To avoid leakage, the second scores each text with a model trained without that text's fold,
    which also contains any duplicates of the text. Both come from the same aggregation.
    """

    def count_words(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"]).hashed(WORD_BUCKETS)
        word_counts = tokens.counts()
        group_keys = {
            "lang": batch["lang"].take(word_counts.rows),
            "fold": tokens.lots(folds)[word_counts.rows].astype(np.int32),
            "bucket": word_counts.columns.astype(np.int32),
        }
        grouped = pa.table({**group_keys, "n": word_counts.values}).group_by(
            list(group_keys)
        )
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches()
        )

    def count_words_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            yield from count_words(chunk)

    counts = (
        documents.dropna(subset=[text, lang])
        .select(_normalize_text(text).alias("text"), F.upper(lang).alias("lang"))
        .mapInArrow(count_words_in_chunks, _COUNT_SCHEMA)
        .groupBy("lang", "fold", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return LanguageDetector(counts), LanguageDetector(counts, folds)


def _normalize_text(text: Column | str) -> Column:
    # Digits are language-independent. Uppercasing first normalizes variants such as "ß" and "SS".
    return F.lower(F.upper(F.regexp_replace(text, "[0-9]+", " ")))
