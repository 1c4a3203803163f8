"""Word n-gram hashing, MinHash LSH banding, and exact n-gram set overlap."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redress.llm.kernels.arrays import (
    lengths_to_offsets,
    run_bounds,
    mix64,
    concat_ranges,
)
from redress.llm.kernels.words import GOLDEN_RATIO_64, hash_words

_ABOVE_SPACE = bytes(byte > ord(" ") for byte in range(256))
_MATRIX_ENTRIES = 1 << 22


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercase word n-grams, and each text's offsets into them.

    A text with fewer than ``n`` words yields one n-gram of all its words, or none if it has no words.
    """
    word_hashes, offsets = hash_words(pc.utf8_lower(texts), _ABOVE_SPACE)
    n_words = np.diff(offsets)
    # Zero-pad between texts so that n-grams do not cross text boundaries.
    starts = offsets[:-1] + np.arange(len(texts)) * n
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * n, np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    hashes = padded[:-n].copy()
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift - n]
    ngram_counts = np.maximum(n_words - n + 1, n_words > 0)
    return mix64(hashes[concat_ranges(starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def band_hashes(
    ngrams: np.ndarray, starts: np.ndarray, n_bands: int, n_rows: int, seed: int
) -> np.ndarray:
    """Hash each band of ``n_rows`` MinHash values for each non-empty segment of ``ngrams``."""
    factors = np.random.default_rng(seed).integers(
        1 << 32, size=(n_bands, n_rows), dtype=np.uint32
    )
    # Multiplying by an odd number permutes the odd 32-bit integers.
    hashes32 = ngrams.astype(np.uint32) | 1
    permuted = np.empty_like(hashes32)
    bands = np.empty((len(starts), n_bands), np.uint64)
    for band, band_factors in enumerate(factors | 1):
        band_hash = np.full(len(starts), band + 1, np.uint64)
        for factor in band_factors:
            min_hashes = np.minimum.reduceat(
                np.multiply(hashes32, factor, out=permuted), starts
            )
            band_hash = mix64(band_hash * GOLDEN_RATIO_64 + min_hashes)
        bands[:, band] = band_hash
    return bands.view(np.int64)


def intersection_union_sizes(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram set intersection and union sizes for every (left, right) pair of texts."""
    n_texts = len(offsets) - 1
    ngram_sets = [
        _distinct(ngrams[offsets[i] : offsets[i + 1]]) for i in range(n_texts)
    ]
    sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
    ngrams = np.concatenate(ngram_sets)
    order = np.argsort(ngrams)
    doc_freqs = np.diff(run_bounds(ngrams[order]))

    # Only n-grams found in multiple texts contribute to intersections; each gets a matrix column.
    text_ids = np.repeat(np.arange(n_texts), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_offsets = lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(left), len(right)), np.int64)
    batch_size = max(1, _MATRIX_ENTRIES // n_texts)
    for start in range(0, len(doc_freqs), batch_size):
        counts = doc_freqs[start : start + batch_size]
        rows = text_ids[column_offsets[start] : column_offsets[start + len(counts)]]
        incidence = np.zeros((n_texts, len(counts)), np.float32)
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersections, sizes[left, None] + sizes[right] - intersections


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]
