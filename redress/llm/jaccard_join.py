"""Self-join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Exact duplicates are removed first. The remaining texts are shuffled by band hash, and candidate
pairs that share a band are verified on their full n-gram sets. Links are counted and merged into
clusters within the tile that verifies them, so the list of pairs is never written.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.llm.components import connected_components
from redress.llm.findings import bloom_join
from redress.llm.kernels import minhash
from redress.llm.kernels.arrays import (
    to_lists,
    to_matrix,
    chunk_slices,
    any_column_equal,
    union_sets,
)
from redress.llm.tables import store, text_or_empty, unnest_columns, nest_columns
from redress.llm.tiling import (
    Comparator,
    Tile,
    compare_in_tiles,
    find_cores,
    group_candidates,
)
from redress.operators.partitioning import (
    broadcast_if_small,
    skew_aware_join,
    repartition_if_small,
)
from redress.sources.workspace import checkpoint


@dataclass(frozen=True)
class JaccardRule:
    """Similarity threshold and target recall for linking two texts.

    A pair at exactly ``threshold`` is found with probability ``recall``, and more similar pairs with
    higher probability. Words are lowercased and split on ASCII whitespace and control characters.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256
    seed: int = 42

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet the recall with the fewest false positives."""
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words > 0
        ):
            raise ValueError(f"{self} is out of range")
        for n_rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**n_rows
            if 1 - (1 - match_prob) ** (self.max_hashes // n_rows) >= self.recall:
                min_bands = (
                    math.log1p(-self.recall) / math.log1p(-match_prob)
                    if match_prob < 1
                    else 1
                )
                return math.ceil(min_bands), n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def link_similar(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``key``, ``class_id``, ``class_size`` and ``n_links`` per row.

    ``n_links`` is the number of other rows linked to the row, including exact duplicates. A cluster
    is a connected component of linked rows, and its ``class_id`` is its smallest key. Texts shorter
    than one n-gram link only to texts with the same words. Null texts and texts with no words have
    no links and form singleton clusters. Repeated rows count as duplicates of each other. Null keys
    are clustered normally, but become the ``class_id`` only if the cluster has no other key. Other
    columns are ignored, and empty input yields empty output.
    """
    signatures = _compute_signatures(docs, rule, key, text)
    clusters = _cluster_linked_texts(
        docs, signatures, rule, key, text, count_links=True
    )
    return skew_aware_join(
        signatures.select("key", "digest"), clusters, ["digest"], "copies", "left"
    ).select(
        F.col("key").alias(key),
        F.coalesce("leader.key", "key").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def deduplicate_similar(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each ``link_similar`` cluster, preserving all columns.

    Null keys sort last. Ties on key and text are broken by the other columns, keeping the minimum.
    """
    signatures = _compute_signatures(docs, rule, key, text)
    clusters = _cluster_linked_texts(
        docs, signatures, rule, key, text, count_links=False
    )
    linked = skew_aware_join(
        signatures.select("key", "digest"), clusters, ["digest"], "copies"
    )
    members = linked.groupBy(
        _row_identity(F.col("key"), F.col("digest")).alias("identity")
    ).agg(F.count("*").alias("n_rows"), F.min("leader").alias("leader"))
    is_leader = (F.col("identity") == F.col("leader")).alias("leads")
    duplicates = checkpoint(
        members.select("identity", is_leader).filter(~is_leader | (members.n_rows > 1))
    )

    rows = nest_columns(docs, identity=_row_identity(docs[key], _digest(docs[text])))
    unique_rows = bloom_join(rows, duplicates, "identity", "left_anti").select("row")
    duplicate_leaders = duplicates.filter("leads")
    if duplicate_leaders.isEmpty():
        return unnest_columns(unique_rows)
    ties = bloom_join(rows, duplicate_leaders, "identity", "left_semi").groupBy(
        "identity"
    )
    resolved_ties = ties.agg(F.min_by("row", F.to_json("row")).alias("row"))
    return unnest_columns(unique_rows.unionByName(resolved_ties.select("row")))


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(text), 256)), 1, 16)


def _row_identity(key: Column, digest: Column) -> Column:
    """Build a row identifier that sorts null keys last; the struct also makes joins null-safe."""
    return F.struct(
        key.isNull().alias("is_null"), key.alias("key"), digest.alias("digest")
    )


def _compute_signatures(
    docs: DataFrame, rule: JaccardRule, key: str, text: str
) -> DataFrame:
    """Store each text's digest, size and band hashes (null if it has no words) in a single pass."""
    n_bands, n_rows = rule.banding()

    def compute_chunk_bands(texts: pa.Array) -> pa.Array:
        ngrams, offsets = minhash.hash_ngrams(texts, rule.ngram_words)
        has_words = np.diff(offsets) > 0
        bands = minhash.band_hashes(
            ngrams, offsets[:-1][has_words], n_bands, n_rows, rule.seed
        )
        return to_lists(bands).take(pa.array(np.cumsum(has_words) - 1, mask=~has_words))

    @F.arrow_udf("array<long>")
    def compute_bands(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_bands(texts[chunk]) for chunk in chunk_slices(texts)]
        )

    texts = repartition_if_small(
        docs.select(docs[key].alias("key"), docs[text].alias("text"))
    )
    signatures = texts.select(
        "key",
        _digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        compute_bands("text").alias("bands"),
    )
    return store(signatures, "band-hashes")


def _cluster_linked_texts(
    docs: DataFrame,
    signatures: DataFrame,
    rule: JaccardRule,
    key: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    """Return ``copies``, ``n_links``, ``class_size`` and the cluster ``leader`` per linked ``digest``.

    With ``count_links=False``, large clusters are much cheaper but ``n_links`` may be overestimated.
    """
    per_text = (
        signatures.filter("bands IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("bands").alias("bands"),
        )
    )
    # Writing the table makes the generated IDs stable, and no result depends on their order.
    texts = store(
        per_text.withColumn("item", F.monotonically_increasing_id()), "distinct-texts"
    )
    texts = texts.withColumn("identity", _row_identity(F.col("key"), F.col("digest")))

    items = group_candidates(
        texts.select("item", "n_bytes", F.explode("bands").alias("bucket"))
    )
    candidates = checkpoint(
        texts.join(items, "item", "left_semi").drop("key", "digest", "n_bytes")
    )
    identity = _row_identity(docs[key], _digest(docs[text])).alias("identity")
    candidate_docs = bloom_join(
        docs.select(identity, docs[text].alias("text")), candidates, "identity"
    )
    contents = store(
        candidate_docs.drop("identity").dropDuplicates(["item"]), "candidate-texts"
    )

    # Jaccard distance obeys the triangle inequality, so two texts within half the maximum distance
    # of their hub are guaranteed to be linked. For clustering alone, any link to the hub suffices.
    core_threshold = (1 + rule.threshold) / 2 if count_links else rule.threshold
    items = find_cores(
        items, contents, _make_comparator(rule.ngram_words, core_threshold)
    )
    tile_links = compare_in_tiles(
        items, contents, _make_comparator(rule.ngram_words, rule.threshold)
    )
    verified_links = checkpoint(
        tile_links.unionByName(_links_within_cores(items, candidates))
    )

    link_counts = verified_links.groupBy("item").agg(F.sum("links").alias("links"))
    linked = checkpoint(
        texts.join(link_counts, "item", "left")
        .filter("links > 0 OR copies > 1")
        .join(connected_components(verified_links), "item", "left")
        .select(
            "identity",
            "copies",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "item").alias("root"),
        )
    )
    clusters = linked.groupBy("root").agg(
        F.min("identity").alias("leader"), F.sum("copies").alias("class_size")
    )
    clustered = skew_aware_join(linked, checkpoint(clusters), ["root"], "class_size")
    return checkpoint(
        clustered.select("identity.digest", "copies", "n_links", "class_size", "leader")
    )


def _links_within_cores(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Count links within each core, where every text links to all rows of the other texts."""
    members = items.filter("core IS NOT NULL").select(
        "item", F.col("core").alias("root")
    )
    with_copies = checkpoint(
        texts.select("item", "copies").join(broadcast_if_small(members), "item")
    )
    core_sizes = checkpoint(
        with_copies.groupBy("root").agg(F.sum("copies").alias("n_rows"))
    )
    with_core_sizes = skew_aware_join(with_copies, core_sizes, ["root"], "n_rows")
    return with_core_sizes.selectExpr("item", "root", "n_rows - copies AS links")


def _make_comparator(ngram_words: int, threshold: float) -> Comparator:
    """Build a comparator that links texts sharing a band if their full n-gram sets meet the threshold."""

    def compare(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> pa.RecordBatch:
        items = batch["item"].to_numpy()
        copies = batch["copies"].to_numpy()
        bands = to_matrix(batch["bands"])
        roots = items.copy()
        link_counts = np.zeros_like(items)
        for tile, left, right in tiles:
            ngrams, offsets = minhash.hash_ngrams(batch["text"][tile], ngram_words)
            intersection_sizes, union_sizes = minhash.intersection_union_sizes(
                ngrams, offsets, left, right
            )
            is_link = intersection_sizes / union_sizes >= threshold
            # Exclude pairs that share a tile but no band, so results do not depend on the tiling.
            is_link &= any_column_equal(bands[tile][left], bands[tile][right])
            if left is right:
                is_link = np.triu(is_link, 1)
            link_counts[tile][left] += is_link @ copies[tile][right]
            link_counts[tile][right] += copies[tile][left] @ is_link
            rows, columns = is_link.nonzero()
            roots[tile] = items[tile][
                union_sets(np.arange(len(offsets) - 1), left[rows], right[columns])
            ]
        return pa.record_batch(
            {"item": items, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    return compare
