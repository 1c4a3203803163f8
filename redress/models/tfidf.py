"""TF-IDF features over a fixed-size vocabulary.

Terms are lowercased tokens of two or more characters. Tasks count them on Arrow batches, using
about a third of the CPU time of ``regexp_extract_all`` and MLlib's ``CountVectorizer``.
The features are standard MLlib vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import call_once
from redress.kernels.linear import SparseRows
from redress.kernels.memory import in_portions, chunk_batches
from redress.kernels.tokens import Tokens
from redress.operators.lexicon import WordList
from redress.operators.sequences import count_tokens
from redress.session import run_concurrently
from redress.sources.parquet import write_parquet
from redress.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    extend_schema,
    build_schema,
)

MAX_TERMS = 5_000
MIN_TERM_LENGTH = 2

VOCABULARY_SCHEMA = build_schema(
    term=STRING, term_index=INT, n_occurrences=LONG, n_documents=LONG, idf=DOUBLE
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms in a corpus, in code point order, with their smoothed IDF."""

    entries: pa.Table

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text: str,
        max_terms: int = MAX_TERMS,
        stop_words: WordList | None = None,
    ) -> "Vocabulary":
        """Select the ``max_terms`` most frequent terms; null text counts as an empty document."""
        tokens_df = count_tokens(
            documents, text, lowercase=True, min_length=MIN_TERM_LENGTH
        )
        counts_df = tokens_df.withColumnRenamed("token", "term")
        if stop_words is not None:
            counts_df = counts_df.join(stop_words.entries, "term", "left_anti")
        top_terms_df = counts_df.orderBy(F.desc("n_occurrences"), "term").limit(
            max_terms
        )
        entries, n_rows = run_concurrently(
            documents.sparkSession, top_terms_df.toArrow, documents.count
        )
        entries = entries.sort_by("term")
        idf = np.log((1 + n_rows) / (1 + entries["n_documents"].to_numpy())) + 1
        indexed = entries.add_column(
            1, "term_index", pa.array(range(len(entries)), pa.int32())
        )
        return cls(indexed.append_column("idf", pa.array(idf)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by ``save``."""
        df = spark.read.schema(VOCABULARY_SCHEMA).parquet(path)
        return cls(df.toArrow().sort_by("term_index"))

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the vocabulary to Parquet and return a DataFrame that reads the saved table."""
        return write_parquet(self.table(spark).coalesce(1), path)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with ``VOCABULARY_SCHEMA``."""
        return spark.createDataFrame(self.entries, VOCABULARY_SCHEMA)

    @property
    def width(self) -> int:
        """The feature vector dimension; at least 1, even for an empty vocabulary."""
        return max(len(self.entries), 1)

    def featurizer(self) -> Callable[[pa.Array], SparseRows]:
        """Return a function that tasks use to convert a batch of texts to TF-IDF features."""
        count_terms = self._counter()
        idf = self.entries["idf"].to_numpy()
        return lambda texts: count_terms(texts).weighted(idf)

    def with_features(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Add ``features``, a sparse unit-norm vector; all zeros if the text has no known terms."""
        compute_features = self.featurizer()
        n_features = self.width

        @F.arrow_udf(VectorUDT())
        @in_portions
        def featurize(texts: pa.Array) -> pa.Array:
            return compute_features(texts).to_vectors(n_features)

        return df.withColumn("features", call_once(featurize, text))

    def term_weights(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return the features in long format: ``term``, ``term_count`` and ``weight`` per key."""
        count_terms = self._counter()
        idf = self.entries["idf"].to_numpy()
        terms = self._terms()
        schema = extend_schema(
            df.select(key).schema, term=STRING, term_count=LONG, weight=DOUBLE
        )

        def compute_term_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, text):
                counts = count_terms(batch[text])
                key_arrays = [batch[key].take(counts.rows), terms.take(counts.columns)]
                value_arrays = [counts.values, counts.weighted(idf).values]
                yield pa.record_batch(key_arrays + value_arrays, names=schema.names)

        return df.select(key, text).mapInArrow(compute_term_weights, schema)

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``term`` by joining on ``term_index``; broadcasts at most ``max_terms`` entries."""
        terms_df = self.table(df.sparkSession).select("term_index", "term")
        return df.join(F.broadcast(terms_df), "term_index")

    def _terms(self) -> pa.Array:
        return self.entries["term"].combine_chunks()

    def _counter(self) -> Callable[[pa.Array], SparseRows]:
        terms = self._terms()
        return lambda texts: Tokens.of(texts, lowercase=True).within(terms).counts()
