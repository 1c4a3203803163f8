"""Synthetic documents and reference implementations shared by the corpus tests."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_DDL = "doc_id long, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "item",
        "root",
        "size",
        "identity",
        "digest",
        "document",
        "cuts",
        "copies",
    ),
    *(
        "bucket",
        "range",
        "tie",
        "lot",
        "sources",
        "verdict",
        "host",
        "id",
        "vector",
        "a.b",
    ),
)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_DDL, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in INTERNAL_COLUMN_NAMES if name not in df.columns)
    return df.select("*", *(F.lit("theirs").alias(name) for name in extra_columns))


def generate_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfghijklmnop", k=rng.randint(2, 12)))
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_replaced: int
) -> list[str]:
    edited_words = list(words)
    for position in rng.sample(range(len(words)), n_replaced):
        (edited_words[position],) = generate_random_words(rng, 1)
    return edited_words


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
