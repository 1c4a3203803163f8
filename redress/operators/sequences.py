"""Counting tokens, and encoding texts as fixed-length sequences of token ids."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.kernels.matrices import to_lists, true_column_indices
from redress.kernels.memory import chunk_batches
from redress.kernels.tokens import Tokens
from redress.operators.numbering import with_row_number
from redress.operators.partitioning import fits_broadcast, skew_aware_join
from redress.sources.workspace import checkpoint

SEQUENCE_LENGTH = 128
PADDING_ID = 0

# The most frequent tokens cover nearly all text, so they are broadcast to avoid a shuffle.
MAX_BROADCAST_TOKENS = 500_000


def count_tokens(
    df: DataFrame, text: str, lowercase: bool = False, min_length: int = 1
) -> DataFrame:
    """Return ``n_occurrences`` and ``n_documents`` for each ``token`` in the untruncated texts."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, text):
            yield Tokens.of(batch[text], lowercase, min_length).totals()

    return (
        df.select(text)
        .mapInArrow(
            count_batch_tokens, "token string, n_occurrences long, n_documents long"
        )
        .groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in ("n_occurrences", "n_documents")))
    )


def build_token_vocabulary(df: DataFrame, text: str) -> DataFrame:
    """Return the ``count_tokens`` result with a 1-based ``token_id``, by descending frequency.

    The vocabulary grows with the corpus and stays distributed.
    """
    frequency_order = [F.desc("n_occurrences"), "token"]
    return with_row_number(
        count_tokens(df, text), frequency_order, "token_id", PADDING_ID + 1
    )


def encode(
    df: DataFrame,
    keys: Sequence[str],
    text: str,
    vocabulary_df: DataFrame,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Replace the text column with padded ``token_ids``, ``attention_mask`` and ``n_tokens``.

    ``n_tokens`` is the count before truncation. ``keys`` must uniquely identify a row.
    Out-of-vocabulary tokens get the last vocabulary id plus one.
    """
    vocabulary_size = vocabulary_df.count()
    ids = vocabulary_df.select("token", "token_id")
    is_common = F.col("token_id") <= MAX_BROADCAST_TOKENS
    common_tokens = ids.filter(
        is_common & F.lit(fits_broadcast(ids.filter(is_common)))
    ).toArrow()
    encoding = _encode_common_tokens(
        df, text, common_tokens, vocabulary_size + 1, length
    )
    encoded_df = df.withColumn(text, encoding).select(
        *df.drop(text).columns, f"{text}.*"
    )
    if len(common_tokens) < vocabulary_size:
        encoded_df = _join_rare_tokens(checkpoint(encoded_df), keys, ids)
    return encoded_df.drop("pending")


def _encode_common_tokens(
    df: DataFrame, text: str, common_tokens: pa.Table, unknown_id: int, length: int
) -> Column:
    """Encode common tokens by broadcast lookup; record the rest in ``pending`` by position."""
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(
        dict(zip(*common_tokens.to_pydict().values()))
    )

    @F.arrow_udf(
        "token_ids array<long>, attention_mask array<int>, n_tokens int, pending map<long, string>"
    )
    def encode_batch(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        codes, n_tokens = tokens.leading(length)
        ids_by_code = [
            broadcast_lookup.value.get(token, unknown_id)
            for token in tokens.spellings.to_pylist()
        ]
        token_ids = np.array([*ids_by_code, PADDING_ID])[codes]
        is_pending = token_ids == unknown_id
        positions = true_column_indices(is_pending)
        pending_tokens = tokens.spellings.take(codes[is_pending])
        fields = {
            "token_ids": to_lists(token_ids),
            "attention_mask": to_lists((codes >= 0).astype(np.int32)),
            "n_tokens": n_tokens.astype(np.int32),
            "pending": pa.MapArray.from_arrays(
                positions.offsets, positions.values, pending_tokens
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return encode_batch(text)


def _join_rare_tokens(
    encoded_df: DataFrame, keys: Sequence[str], ids: DataFrame
) -> DataFrame:
    pending_df = encoded_df.select(*keys, F.explode("pending").alias("place", "token"))
    # A token that was rare in the vocabulary's corpus may be frequent here and skew the join.
    lookup_df = checkpoint(
        pending_df.groupBy("token").count().join(ids, "token", "left")
    )
    resolved_df = (
        skew_aware_join(pending_df, lookup_df, ["token"], "count")
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "token_id"))).alias(
                "found"
            )
        )
    )
    merged_ids = F.expr(
        "transform(token_ids, (id, place) -> coalesce(found[place], id))"
    )
    joined_df = encoded_df.join(resolved_df, list(keys), "left").withColumn(
        "token_ids", merged_ids
    )
    return joined_df.select(encoded_df.columns)
