"""Line normalisation, SimHash signatures and edit distance verification of candidate matches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redress.llm.kernels.arrays import (
    lengths_to_offsets,
    run_bounds,
    mix64,
    concat_ranges,
    union_sets,
)
from redress.llm.kernels.words import GOLDEN_RATIO_64, hash_sequences, hash_words

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_SEPARATORS_TO_SPACES = bytes(
    byte if is_word else ord(" ") for byte, is_word in enumerate(_WORD_BYTES)
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"

# Eight one-byte counters are packed into a uint64, so each can count at most 255 words at a time.
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_COUNTER = 255
_FEATURE_BITS = np.uint64(40)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation, symbols and whitespace with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " ")


def normal_form(normalized_line: str) -> str:
    """Return the alphanumeric runs of a normalised line, joined by single spaces."""
    return b" ".join(
        normalized_line.encode().translate(_SEPARATORS_TO_SPACES).split()
    ).decode()


def compute_signatures(
    normalized_lines: pa.Array, n_blocks: int, block_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the indices, digests, sketches and blocks of the lines that contain words.

    The digest identifies the normal form. The sketch is the first 64 bits of a SimHash and the
    blocks are its remaining bits. Each distinct word of the line has equal weight in the SimHash.
    """
    word_hashes, offsets = hash_words(normalized_lines, _WORD_BYTES)
    n_words = np.diff(offsets)
    (nonempty_idx,) = n_words.nonzero()
    line_idx = np.repeat(
        np.arange(len(nonempty_idx), dtype=np.uint64), n_words[nonempty_idx]
    )
    packed_keys = np.sort(
        line_idx << _FEATURE_BITS | word_hashes >> (64 - _FEATURE_BITS)
    )
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    bits = _majority_bits(
        packed_keys << (64 - _FEATURE_BITS),
        run_bounds(packed_keys >> _FEATURE_BITS),
        64 + n_blocks * block_bits,
    )
    sketches = np.packbits(bits[:, :64], axis=1).view(np.int64)[:, 0]
    blocks = bits[:, 64:].reshape(len(nonempty_idx), n_blocks, block_bits) @ (
        1 << np.arange(block_bits)
    )
    return (
        nonempty_idx,
        hash_sequences(word_hashes, offsets)[nonempty_idx].view(np.int64),
        sketches,
        blocks,
    )


def _majority_bits(
    features: np.ndarray, offsets: np.ndarray, n_bits: int
) -> np.ndarray:
    """Return, for each feature segment and bit, whether most of the segment's hashes have it set."""
    n_votes = np.diff(offsets)
    n_counters = -(-n_votes // _VOTES_PER_COUNTER)
    counter_idx = concat_ranges(np.zeros_like(n_counters), n_counters)
    starts = np.repeat(offsets[:-1], n_counters) + counter_idx * _VOTES_PER_COUNTER
    seeds = np.arange(1, -(-n_bits // 64) + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    counters = np.empty((len(starts), len(seeds), 8), np.uint64)
    lanes = np.empty_like(features)
    for seed_idx, seed in enumerate(seeds):
        hashes = mix64(features + seed)
        for shift in range(8):
            np.bitwise_and(hashes, _LOW_BIT_OF_EACH_BYTE, out=lanes)
            counters[:, seed_idx, shift] = np.add.reduceat(lanes, starts)
            hashes >>= np.uint64(1)
    counts = counters.view(np.uint8).reshape(len(starts), 64 * len(seeds))[:, :n_bits]
    set_bit_counts = counts[lengths_to_offsets(n_counters)[:-1]].astype(np.int32)
    is_overflow = counter_idx > 0
    np.add.at(
        set_bit_counts,
        np.repeat(np.arange(len(n_votes)), n_counters)[is_overflow],
        counts[is_overflow],
    )
    return set_bit_counts > (n_votes // 2).astype(np.int32)[:, None]


def cluster_by_hamming_distance(
    buckets: np.ndarray, sketches: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each row with the first row of its connected component.

    Rows in the same bucket are connected if their sketches differ by at most ``max_distance`` bits.
    The input must be sorted by bucket.
    """
    roots = rows = np.arange(len(buckets))
    offsets = run_bounds(buckets)
    n_following = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
    for gap in range(1, n_following.max(initial=0) + 1):
        rows = rows[n_following[rows] >= gap]
        distances = np.bitwise_count(
            (sketches[rows] ^ sketches[rows + gap]).view(np.uint64)
        )
        matched_rows = rows[distances <= max_distance]
        roots = union_sets(roots, matched_rows, matched_rows + gap)
    return roots


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_distance``."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        _word_alignment_cost(left, right) <= max_distance
        or edit_distance(left, right) <= max_distance
    )


def _word_alignment_cost(left: str, right: str) -> int:
    """Return the cost of replacing differing words, a cheap and often sufficient edit distance bound."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    if len(left_words) != len(right_words):
        return max(len(left), len(right))
    return sum(max(len(a), len(b)) for a, b in zip(left_words, right_words) if a != b)


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vertical_pos, vertical_neg = column_mask, 0
    for character in right:
        match_mask = char_masks.get(character, 0) | vertical_neg
        diagonal_zero = (
            (match_mask & vertical_pos) + vertical_pos ^ vertical_pos
        ) | match_mask
        horizontal_pos = (
            vertical_neg | (diagonal_zero | vertical_pos) ^ column_mask
        ) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_neg = horizontal_pos & diagonal_zero & column_mask
        vertical_pos = (
            horizontal_neg | (horizontal_pos | diagonal_zero) ^ column_mask
        ) & column_mask
    return len(right) + vertical_pos.bit_count() - vertical_neg.bit_count()
