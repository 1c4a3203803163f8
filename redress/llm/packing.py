"""Pack tokenized documents into training sequences with little padding.

Packing is planned from the histogram of chunk lengths alone, using shortest-pack-first histogram
packing (Krell et al., 2021), so planning cost depends on the sequence length, not the corpus size.
Chunks are then ranked by length, and each rank maps to a slot in a packing pattern.
"""

import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.llm.kernels.arrays import lengths_to_offsets, chunk_slices, concat_ranges
from redress.llm.kernels.memory import releasing
from redress.llm.kernels.subwords import Encoder, token_byte_lengths
from redress.llm.tables import store, text_or_empty, unnest_columns, nest_columns
from redress.operators.numbering import with_row_number
from redress.operators.partitioning import broadcast_if_small, repartition_if_small

SEQUENCE_TOKENS = 1024

# The chunk lengths of a sequence in order, run-length encoded as (length, repeats).
Pattern = tuple[tuple[int, int], ...]

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of up to ``max_length`` tokens.

    Each chunk has ``key_col``, its token offset in the document (``start``), its ``length``, the
    document's token count (``doc_tokens``) and its ``ids`` encoded as little-endian uint32. Null or
    empty text yields only the EOS token. Rows with null or duplicate keys are kept, and other
    columns are dropped. The tokenizer is read on the driver and shipped to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    byte_lengths = token_byte_lengths(tokenizer_json)

    def tokenize_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        doc_tokens = np.diff(bounds) + 1
        n_chunks = -(-doc_tokens // max_length)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
        lengths = np.minimum(doc_tokens[doc_idx] - starts, max_length)
        offsets = pa.py_buffer(
            (lengths_to_offsets(lengths) * _ID_BYTES).astype(np.int32)
        )
        binary_ids = pa.Array.from_buffers(
            pa.binary(), len(doc_idx), [None, offsets, pa.py_buffer(ids)]
        )
        columns = [
            batch["key"].take(doc_idx),
            starts,
            lengths,
            doc_tokens[doc_idx],
            binary_ids,
        ]
        return pa.record_batch(columns, ["key", "start", "length", "doc_tokens", "ids"])

    @releasing
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json, byte_lengths)
            for batch_slice in chunk_slices(batch["text"]):
                yield tokenize_batch(batch[batch_slice], encoder)

    texts_df = repartition_if_small(
        docs_df.select(
            docs_df[key_col].alias("key"),
            text_or_empty(docs_df[text_col]).alias("text"),
        )
    )
    schema = StructType([texts_df.schema["key"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "key", key_col
    )


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that cover every chunk in the length ``histogram``.

    Lengths are placed in descending order, each into the shortest packs while it still fits. All
    packs with the same pattern are extended at once, and the group is split when too few chunks of
    that length remain.
    """
    pack_heap: list[tuple[int, Pattern, int]] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and pack_heap and pack_heap[0][0] + length <= max_length:
            pack_length, pattern, n_packs = heapq.heappop(pack_heap)
            n_placed = min(n_packs, n_remaining)
            if n_placed < n_packs:
                heapq.heappush(pack_heap, (pack_length, pattern, n_packs - n_placed))
            heapq.heappush(
                pack_heap,
                (pack_length + length, _extend_pattern(pattern, length), n_placed),
            )
            n_remaining -= n_placed
        n_full, remainder = divmod(n_remaining, max_length // length)
        for repeats, n_packs in ((max_length // length, n_full), (remainder, 1)):
            if repeats and n_packs:
                heapq.heappush(
                    pack_heap, (length * repeats, ((length, repeats),), n_packs)
                )
    return [
        (pattern, n_packs) for _, pattern, n_packs in sorted(pack_heap, reverse=True)
    ]


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, repeats = pattern[-1]
    if last_length == length:
        return (*pattern[:-1], (length, repeats + 1))
    return (*pattern, (length, 1))


def pack(
    chunks_df: DataFrame, max_length: int = SEQUENCE_TOKENS, seed: int = 42
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    ``length`` must be between 1 and ``max_length``. Chunks of equal length are ranked by a seeded
    hash of all their columns, so the result is deterministic. Duplicate rows each get their own
    slot, in different sequences as long as their pattern has enough. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an
    empty DataFrame.
    """
    nested_df = store(nest_columns(chunks_df, length=chunks_df["length"]), "pieces")
    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(nested_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {max_length}"
        )

    placements_df = _build_placements(chunks_df.sparkSession, histogram, max_length)
    ranked_df = with_row_number(
        nested_df, ["length", F.xxhash64(F.lit(seed), "row")], "rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    assigned_df = (
        ranked_df.join(broadcast_if_small(placements_df), "length")
        .filter((relative_rank >= 0) & (relative_rank < F.col("n_ranks")))
        .withColumn("nth", relative_rank)
    )
    # Duplicates have adjacent ranks, so assign ranks to sequences round-robin to separate them.
    sequence_id = F.expr("first_sequence + nth % n_packs")
    offset = F.expr("first_offset + nth div n_packs * length")
    return unnest_columns(assigned_df, {"sequence_id": sequence_id, "offset": offset})


def _build_placements(
    spark: SparkSession, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """Build one row per (pattern, length) with its rank range, first sequence and first offset."""
    column_names = (
        "length",
        "first_rank",
        "n_ranks",
        "n_packs",
        "first_sequence",
        "first_offset",
    )
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    placements, first_sequence = [], 0
    for pattern, n_packs in plan_patterns(histogram, max_length):
        offset = 0
        for length, repeats in pattern:
            rank = next_rank[length]
            placements.append(
                (length, rank, n_packs * repeats, n_packs, first_sequence, offset)
            )
            next_rank[length] = rank + n_packs * repeats
            offset += length * repeats
        first_sequence += n_packs
    columns = np.array(placements, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))


def assemble_sequences(
    packed_df: DataFrame, max_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``piece_lengths`` for the attention mask.

    A sequence is padded to ``max_length`` unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_ids = F.when(F.bit_count("n") == 1, F.col("n")).otherwise(max_length).cast("int")
    padded_ids = F.rpad(
        concatenated_ids, n_ids * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
