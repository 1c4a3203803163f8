"""Exact and fuzzy line-level deduplication across a corpus.

Lines are normalised and hashed, so identical lines share one 64-bit digest. All pairs of distinct
lines that pass a length filter are then compared, unless the caller requests approximate search with
SimHash. The first occurrence in each connected component of matching lines is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.functions.core import to_fraction, let
from redress.llm.components import connected_components
from redress.llm.edit_join import build_similarity_edges
from redress.llm.findings import bloom_join
from redress.llm.kernels import simhash
from redress.llm.kernels.arrays import (
    to_lists,
    chunk_slices,
    any_column_equal,
    concat_ranges,
    rebatch_by_key,
)
from redress.llm.kernels.memory import releasing
from redress.llm.tables import store, unnest_columns, nest_columns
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

# Buckets above this size skip the single-task prefilter and go straight to tiling, which splits them.
CROWDED_BUCKET = 32_768
_HOT_BUCKET_SAMPLE_COUNT = 32
_SIGNATURE_SCHEMA = (
    "line_no int, n_bytes int, item long, sketch long, blocks array<long>, form string"
)


@dataclass(frozen=True)
class LineRule:
    """Criteria for treating two lines as duplicates.

    Normalised lines match when ``1 - edit distance / longer length`` is at least ``similarity``.
    Exact search finds every such pair, at a cost quadratic in the number of distinct lines.

    ``approximate`` search is much cheaper, but misses most pairs near the threshold. The other
    fields apply only to this mode: the SimHashes must also agree in one of ``n_blocks`` blocks and
    differ in at most ``sketch_bits`` of 64 additional bits. Random collisions per line grow as
    ``lines / 2 ** block_bits``, so use 32 blocks of 32 bits above a billion distinct lines.
    """

    similarity: float = 0.8
    n_blocks: int = 12
    block_bits: int = 21
    sketch_bits: int = 12
    approximate: bool = False


def dedupe_lines(
    docs: DataFrame,
    rule: LineRule = LineRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return every row with duplicate lines removed from ``text`` and counted in ``n_lines_removed``.

    Lines are split on line feeds. Normalisation ignores case, punctuation and whitespace, and lines
    without a letter or digit are always kept. The first occurrence by ``key`` (nulls last) and line
    number is kept verbatim. Null text stays null, and text with every line removed becomes empty.
    Rows with the same key and text are treated as one document and get the same result; rows that
    share only a key are ordered by a hash of the text. Other columns pass through, but an existing
    ``n_lines_removed`` is overwritten. Empty input produces empty output.
    """
    document_key = F.struct(
        docs[key].isNull().alias("is_null"),
        docs[key].alias("key"),
        F.xxhash64(docs[text]).alias("version"),
    )
    texts = docs.select(document_key.alias("document"), docs[text].alias("text"))
    lines = store(
        _compute_line_signatures(repartition_if_small(texts), rule),
        "line-signatures",
        "zstd",
    )
    lines = lines.withColumn("place", F.struct("document", "line_no"))

    occurrences = lines.select("item", "place")
    line_stats = occurrences.groupBy("item").agg(
        F.min("place").alias("first"), F.count("*").alias("uses")
    )
    if rule.approximate:
        items = group_candidates(_build_candidate_buckets(lines, rule))
        possible_duplicates = _select_repeated_or_candidates(line_stats, items)
        components = connected_components(
            _match_in_buckets(texts, items, possible_duplicates, rule)
        )
    else:
        normalized_lines = lines.filter(F.col("form").isNotNull())
        components = connected_components(
            build_similarity_edges(normalized_lines, rule.similarity)
        )
        possible_duplicates = _select_repeated_or_candidates(line_stats, components)
    survivors = _select_survivors(possible_duplicates, components)
    lines_to_remove = checkpoint(
        skew_aware_join(occurrences, survivors, ["item"], "uses")
        .filter(F.col("place") != F.col("survivor"))
        .groupBy("place.document")
        .agg(F.collect_set("place.line_no").alias("cuts"))
    )
    rows = bloom_join(
        nest_columns(docs, document=document_key), lines_to_remove, "document", "left"
    )
    n_removed = F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long")
    deduped_text = _remove_lines(F.col("row")[text], F.col("cuts"))
    return unnest_columns(rows, {text: deduped_text, "n_lines_removed": n_removed})


def _select_repeated_or_candidates(
    line_stats: DataFrame, items: DataFrame
) -> DataFrame:
    """Select distinct lines that repeat or appear in ``items``; ``is_candidate`` flags the latter."""
    candidates = items.select("item", F.lit(True).alias("is_candidate"))
    return checkpoint(
        line_stats.join(candidates, "item", "left").filter("uses > 1 OR is_candidate")
    )


def _match_in_buckets(
    texts: DataFrame, items: DataFrame, possible_duplicates: DataFrame, rule: LineRule
) -> DataFrame:
    """Return edges between candidate ``items`` that share a bucket and match."""
    candidate_lines = store(
        _fetch_lines(texts, possible_duplicates.filter("is_candidate")),
        "candidate-lines",
    )
    items = find_cores(items, candidate_lines, _make_comparator(rule))
    matches = compare_in_tiles(items, candidate_lines, _make_comparator(rule)).select(
        "item", "root"
    )
    return matches.union(items.select("item", "core").dropna())


def _compute_line_signatures(texts: DataFrame, rule: LineRule) -> DataFrame:
    """Return one row per line that contains words, with its digest (``item``) and signature.

    Exact search uses the normalised ``form`` instead of blocks. It is set only on a line's first
    occurrence in each chunk, to avoid storing and shuffling copies of frequent lines.
    """
    n_blocks = rule.n_blocks if rule.approximate else 0

    def build_normal_forms(normalized: pa.Array, items: np.ndarray) -> pa.Array:
        if rule.approximate:
            return pa.nulls(len(normalized), pa.string())
        first_indices = np.unique(items, return_index=True)[1]
        forms = np.full(len(normalized), None)
        forms[first_indices] = np.fromiter(
            map(simhash.normal_form, normalized.take(first_indices).tolist()), object
        )
        return pa.array(forms, pa.string())

    def hash_chunk(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_lines = pc.split_pattern(
            simhash.normalize_texts(batch["text"].fill_null("")), "\n"
        )
        lines = doc_lines.flatten()
        n_lines = doc_lines.value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), n_lines)
        line_nos = concat_ranges(np.zeros_like(n_lines), n_lines).astype(np.int32)
        for chunk in chunk_slices(lines, 2 << 20):
            nonempty_indices, items, sketches, blocks = simhash.compute_signatures(
                lines[chunk], n_blocks, rule.block_bits
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(
                        doc_indices[chunk][nonempty_indices]
                    ),
                    "line_no": line_nos[chunk][nonempty_indices],
                    "n_bytes": pc.binary_length(lines[chunk])
                    .take(nonempty_indices)
                    .cast(pa.int32()),
                    "item": items,
                    "sketch": sketches,
                    "blocks": to_lists(blocks * n_blocks + np.arange(n_blocks)),
                    "form": build_normal_forms(
                        lines[chunk].take(nonempty_indices), items
                    ),
                }
            )

    @releasing
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield from hash_chunk(batch[chunk])

    schema = StructType(
        [texts.schema["document"], *StructType.fromDDL(_SIGNATURE_SCHEMA)]
    )
    return texts.mapInArrow(hash_partition, schema)


def _build_candidate_buckets(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Bucket distinct lines so that any pair with a common block and similar sketches shares a bucket.

    Lines in each block are clustered by sketch Hamming distance. A cluster's minimum item is its ID.
    """
    members = (
        lines.groupBy("item", "sketch", "blocks")
        .agg(F.max("n_bytes").alias("n_bytes"))
        .select("item", "sketch", "n_bytes", F.explode("blocks").alias("bucket"))
    )

    @releasing
    def prefilter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            items = batch["item"].to_numpy()
            sketches = batch["sketch"].to_numpy()
            labels = simhash.cluster_by_hamming_distance(
                batch["bucket"].to_numpy(), sketches, rule.sketch_bits
            )
            cluster_ids = items.copy()
            np.minimum.at(cluster_ids, labels, items)
            clustered = batch.select(["item", "n_bytes"]).append_column(
                "bucket", pa.array(cluster_ids[labels])
            )
            yield clustered.filter(np.bincount(labels)[labels] > 1)

    def prefilter_buckets(rows: DataFrame) -> DataFrame:
        by_bucket = rows.repartition("bucket").sortWithinPartitions("bucket")
        return by_bucket.mapInArrow(
            prefilter_partition, "item long, n_bytes int, bucket long"
        ).distinct()

    hot_buckets = _find_hot_buckets(lines)
    if hot_buckets.isEmpty():
        return checkpoint(prefilter_buckets(members))
    hot_buckets = broadcast_if_small(hot_buckets)
    hot_members = members.join(hot_buckets, "bucket", "left_semi").drop("sketch")
    return checkpoint(
        prefilter_buckets(members.join(hot_buckets, "bucket", "left_anti")).unionByName(
            hot_members
        )
    )


def _find_hot_buckets(lines: DataFrame) -> DataFrame:
    """Detect hot buckets from a sample of lines. This affects work distribution, not results."""
    is_sampled = (
        F.pmod("item", F.lit(max(1, CROWDED_BUCKET // _HOT_BUCKET_SAMPLE_COUNT))) == 0
    )
    sample = lines.filter(is_sampled).select("item", "blocks").distinct()
    bucket_counts = (
        sample.select(F.explode("blocks").alias("bucket")).groupBy("bucket").count()
    )
    is_hot = F.col("count") >= min(CROWDED_BUCKET, _HOT_BUCKET_SAMPLE_COUNT)
    return checkpoint(bucket_counts.filter(is_hot).select("bucket"))


def _fetch_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate ``item`` with the text of its first occurrence as ``line``."""
    line_refs = candidates.groupBy("first.document").agg(
        F.collect_list(F.struct("item", "first.line_no")).alias("wanted")
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: F.struct(
                ref["item"].alias("item"), lines[ref["line_no"]].alias("line")
            ),
        )

    matched_docs = bloom_join(texts, checkpoint(line_refs), "document")
    return matched_docs.select(
        F.inline(let(_split_lines(F.col("text")), extract_lines))
    ).dropDuplicates(["item"])


def _make_comparator(rule: LineRule) -> Comparator:
    """Build a comparator that links matching lines, skipping pairs already in the same component."""
    edit_numerator, edit_denominator = (
        1 - to_fraction(rule.similarity)
    ).as_integer_ratio()

    def is_match(first: str, second: str) -> bool:
        max_edits = max(len(first), len(second)) * edit_numerator // edit_denominator
        return simhash.is_within_edit_distance(first, second, max_edits)

    def compare(batch: pa.RecordBatch, tiles: Iterator[Tile]) -> pa.RecordBatch:
        normalized = simhash.normalize_texts(batch["line"])
        signatures = [
            simhash.compute_signatures(
                normalized[chunk], rule.n_blocks, rule.block_bits
            )
            for chunk in chunk_slices(normalized)
        ]
        _, items, sketches, blocks = map(np.concatenate, zip(*signatures))
        forms = [simhash.normal_form(line) for line in normalized.to_pylist()]
        roots = np.arange(len(items))
        for tile, left, right in tiles:
            tile_sketches = sketches[tile].view(np.uint64)
            tile_forms = forms[tile]
            tile_roots = roots[tile]
            is_candidate = (
                np.bitwise_count(tile_sketches[left, None] ^ tile_sketches[right])
                <= rule.sketch_bits
            )
            is_candidate &= any_column_equal(blocks[tile][left], blocks[tile][right])
            is_candidate &= left[:, None] < right
            for row in is_candidate.any(axis=1).nonzero()[0]:
                left_idx = left[row]
                candidates = right[is_candidate[row]]
                for right_idx in candidates[
                    tile_roots[candidates] != tile_roots[left_idx]
                ]:
                    low, high = sorted((tile_roots[left_idx], tile_roots[right_idx]))
                    if low != high and is_match(
                        tile_forms[left_idx], tile_forms[right_idx]
                    ):
                        tile_roots[tile_roots == high] = low
        links = np.bincount(roots)[roots] - 1
        return pa.record_batch(
            {"item": items, "root": items[roots], "links": links}
        ).filter(links > 0)

    return compare


def _select_survivors(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``item`` with its count (``uses``) and its component's first position (``survivor``)."""
    with_roots = checkpoint(
        lines.join(components, "item", "left").withColumn(
            "root", F.coalesce("root", "item")
        )
    )
    component_stats = with_roots.groupBy("root").agg(
        F.min("first").alias("survivor"), F.count("*").alias("n")
    )
    resolved = skew_aware_join(with_roots, checkpoint(component_stats), ["root"], "n")
    return checkpoint(resolved.select("item", "uses", "survivor"))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_nos.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )
