"""Count character n-grams, with each n-gram packed into a single integer."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redress.llm.kernels.arrays import lengths_to_offsets, run_bounds

# A code point takes 21 bits, so three fit in a signed 64-bit integer.
_CODE_BITS = 21
_SPACE = ord(" ")
_LETTERS_PER_BATCH = 1 << 20


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert texts to lowercase code points, replacing all but letters and marks with spaces.

    Return the code points, the text offsets (each pointing at a separator space), and a mask of
    the texts that contain a letter.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = " ".join(["", *lowered.to_pylist(), ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)

    is_used = np.zeros(codes.max() + 1, np.bool_)
    is_used[codes] = True
    code_map = np.full(len(is_used), _SPACE, np.int32)
    is_letter = np.zeros_like(is_used)
    for code in is_used.nonzero()[0].tolist():
        category = unicodedata.category(chr(code))[0]
        is_letter[code] = category == "L"
        code_map[code] = code if category in "LM" else _SPACE
    return (
        code_map[codes],
        offsets,
        np.logical_or.reduceat(is_letter[codes], offsets[:-1]),
    )


def count_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 1-, 2- and 3-grams within words, and their counts.

    ``codes`` must start and end with a space. An n-gram may include the space before or after
    its word.
    """
    batch_starts = range(0, max(len(codes) - 2, 1), _LETTERS_PER_BATCH)
    parts = [
        _count_trigrams(codes[start : start + _LETTERS_PER_BATCH + 2])
        for start in batch_starts
    ]
    trigrams, counts = map(np.concatenate, zip(*parts)) if len(parts) > 1 else parts[0]

    # Each letter is the middle of exactly one trigram, so shorter n-grams can be derived from them.
    unigram_mask = (1 << _CODE_BITS) - 1
    bigram_mask = (1 << 2 * _CODE_BITS) - 1
    prefixes = trigrams >> _CODE_BITS
    ends_word = trigrams & unigram_mask == _SPACE
    ngrams = np.concatenate(
        [prefixes & unigram_mask, prefixes, trigrams[ends_word] & bigram_mask, trigrams]
    )
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    counts = np.concatenate([counts, counts, counts[ends_word], counts])[order]
    starts = run_bounds(ngrams)[:-1]
    return ngrams[starts], np.add.reduceat(counts, starts)


def _count_trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes64 = codes.astype(np.int64)
    trigrams = (
        codes64[:-2] << 2 * _CODE_BITS | codes64[1:-1] << _CODE_BITS | codes64[2:]
    )[codes[1:-1] != _SPACE]
    trigrams.sort()
    offsets = run_bounds(trigrams)
    return trigrams[offsets[:-1]], offsets[1:] - offsets[:-1]


def to_text(gram: int) -> str:
    """Decode a packed n-gram to a string."""
    codes = (gram >> shift * _CODE_BITS & (1 << _CODE_BITS) - 1 for shift in (2, 1, 0))
    return "".join(chr(code) for code in codes if code)


def encode_ngram(gram: str) -> int:
    """Pack an n-gram into an integer."""
    return sum(
        ord(char) << shift * _CODE_BITS for shift, char in enumerate(reversed(gram))
    )
