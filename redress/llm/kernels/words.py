"""Vectorized word hashing for batches of texts, without allocating a string per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redress.llm.kernels.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    text_bytes,
)

# The fractional bits of the golden ratio: an odd multiplier whose multiples are well distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)


def hash_words(texts: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word, in input order, and the offsets of each text's words.

    A word is a run of bytes that map to 1 in the 256-entry lookup table ``word_bytes``.
    """
    data, offsets = text_bytes(
        pc.binary_join_element_wise(_to_non_null_strings(texts), " " * _CHUNK_BYTES, "")
    )
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), np.bool_)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]

    # Strided view with an overlapping eight-byte chunk starting at every byte offset.
    chunks = np.ndarray(max(len(data) - _CHUNK_BYTES + 1, 0), "<u8", data, strides=(1,))
    hashes = mix64(chunks[starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)])
    long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_extra = (lengths[long_words] - 1) // _CHUNK_BYTES
    word_idx = np.repeat(long_words, n_extra)
    pos = concat_ranges(np.ones_like(n_extra), n_extra) * _CHUNK_BYTES
    extra_chunks = (
        chunks[starts[word_idx] + pos]
        & _CHUNK_MASKS[np.minimum(lengths[word_idx] - pos, _CHUNK_BYTES)]
    )
    hashes[long_words] += hash_sequences(
        mix64(extra_chunks), lengths_to_offsets(n_extra)
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each segment of ``hashes``, or 0 for an empty segment."""
    lengths = np.diff(offsets)
    positions = concat_ranges(np.ones_like(lengths), lengths).view(np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix64(hashes + positions * GOLDEN_RATIO_64), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _to_non_null_strings(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.string()).fill_null("")
