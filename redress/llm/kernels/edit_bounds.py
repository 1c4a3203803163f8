"""Cluster texts whose normalized edit distance is within a threshold.

Three lower bounds, applied cheapest first, prune most pairs before the full edit distance is
computed: the length difference, the number of non-overlapping n-grams of one text missing from the
other, and the edit distance between their prefixes. None of them produces false negatives.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np

from redress.llm.kernels.placed_grams import (
    NGRAM_SIZE,
    PASSAGE_LENGTH,
    PositionalNgrams,
    EncodedTexts,
    fast_mod,
)
from redress.llm.kernels.simhash import is_within_edit_distance

# Tuning parameters: these affect performance only, not results.
_TABLE_BITS = 1 << 28
_SLAB_TEXTS = 8192
_SPLIT_VARIANCE = 0.15
_LETTER_CLASSES = 61
_PROFILE_CHARACTERS = 192
_WORDS_PER_BATCH = 16_384
_POSITIONS_PER_BATCH = 8 * NGRAM_SIZE
_MAX_FOLDS = 3
_SAMPLE_WORDS = 256
_MAX_FILL_RATIO = 0.3
_MAX_CANDIDATE_RATIO = 0.15
_FEW_PAIRS = 4


def cluster_by_edit_distance(
    texts: Sequence[str], n_left: int, share: Fraction
) -> np.ndarray:
    """Return the lowest index in each text's connected component.

    Two texts are connected if their edit distance is at most ``share * longer length``. The first
    ``n_left`` texts are compared with the rest, or with each other if there are no other texts.
    """
    encoded, (numerator, denominator) = EncodedTexts(texts), share.as_integer_ratio()
    lengths = encoded.lengths
    max_edits = np.array([len(t) * numerator // denominator for t in texts])

    # Unrelated texts typically exceed their edit limit within a prefix of this length.
    depth = min(int(max_edits.max()) * 8 // 5 + 8, int(lengths.max()) + 1)
    batch_size = max(1, _WORDS_PER_BATCH // -(-depth // 64))
    roots = np.arange(len(texts))
    for pairs in _coalesce_batches(
        _generate_candidate_pairs(encoded, max_edits, n_left), batch_size
    ):
        for start in range(0, len(pairs), batch_size):
            batch = pairs[start : start + batch_size]
            batch = batch[roots[batch[:, 0]] != roots[batch[:, 1]]]
            if len(batch) > _FEW_PAIRS:
                text_ids, inverse = np.unique(batch, return_inverse=True)
                lower_bounds = _least_edits(
                    *_encode_prefixes(encoded, text_ids, depth),
                    lengths[text_ids],
                    *inverse.T,
                )
                batch = batch[lower_bounds <= max_edits[batch[:, 1]]]
            for shorter, longer in batch.tolist():
                low, high = sorted((roots[shorter], roots[longer]))
                if low != high and is_within_edit_distance(
                    texts[shorter], texts[longer], max_edits[longer]
                ):
                    roots[roots == high] = low
    return roots


def _generate_candidate_pairs(
    encoded: EncodedTexts, max_edits: np.ndarray, n_left: int
) -> Iterator[np.ndarray]:
    """Yield batches of (shorter, longer) pairs that pass the length and n-gram filters."""
    lengths = encoded.lengths
    min_lengths = encoded.lengths - max_edits
    profiles = _letter_profiles(encoded)
    by_length = np.argsort(lengths, kind="stable")
    ranks = np.argsort(by_length)
    left = by_length[by_length < n_left]
    right = by_length[by_length >= n_left]

    def find_candidates(
        ngrams: PositionalNgrams, shorter: np.ndarray, queries: list[tuple]
    ) -> Iterator[np.ndarray]:
        tables = _build_folded_tables(ngrams, shorter)
        in_length_range = (ranks > ranks[shorter[0]]) & (
            min_lengths <= lengths[shorter[-1]]
        )
        for longer, slots in queries:
            if not (eligible := in_length_range[longer]).any():
                continue
            if not eligible.all():
                longer = longer[eligible]
                slots = slots.compress(eligible, axis=1)
            if len(shorter) * len(longer) <= _FEW_PAIRS:
                candidate_bits = ~np.zeros((len(longer), 1), np.uint64)
            elif len(ngrams.shifts):
                candidate_bits = _filter_by_passages(
                    tables[0], slots, max_edits[longer], ngrams.shifts
                )
            else:
                longer, candidate_bits = _filter_whole_texts(
                    tables, slots, max_edits, longer
                )
            for batch in _split_into_chunks(
                np.arange(len(longer)), _WORDS_PER_BATCH // candidate_bits.shape[1]
            ):
                rows, candidates = _set_bits(candidate_bits[batch], len(shorter))
                first = shorter[candidates]
                second = longer[batch[rows]]
                is_valid = (ranks[first] < ranks[second]) & (
                    lengths[first] >= min_lengths[second]
                )
                yield np.stack([first[is_valid], second[is_valid]], axis=1)

    for indexed_ids, query_ids in (
        [(left, right), (right, left)] if len(right) else [(left, left)]
    ):
        indexed_ids = indexed_ids[
            (ranks[indexed_ids] < ranks[query_ids[-1]])
            & (lengths[indexed_ids] >= min_lengths[query_ids[0]])
        ]
        if len(indexed_ids):
            ngrams = PositionalNgrams(encoded, max_edits, indexed_ids, query_ids)
            query_ids = query_ids[min_lengths[query_ids] <= lengths[indexed_ids[-1]]]
            queries = [
                (chunk, ngrams.sought(chunk))
                for chunk in _chunk_by_profile(query_ids, profiles, _SLAB_TEXTS)
            ]
            for shorter in _chunk_by_profile(
                indexed_ids, profiles, min(_SLAB_TEXTS, _TABLE_BITS // ngrams.n_slots)
            ):
                yield from find_candidates(ngrams, shorter, queries)
            queries.clear()


def _build_folded_tables(
    ngrams: PositionalNgrams, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Build missing-n-gram bitmaps with one text per bit, then two, four, and so on.

    A bit is set if the n-gram is missing from every text in its group. The last table has one
    64-bit word per slot, and therefore 64 groups of texts.
    """
    n_folds = min(_MAX_FOLDS, ((len(text_ids) - 1) // 128).bit_length()) * (
        not len(ngrams.shifts)
    )
    tables = [ngrams.lacking(text_ids, -(-len(text_ids) // (64 << n_folds)) << n_folds)]
    for _ in range(n_folds):
        words = tables[-1].reshape(-1)
        tables.append((words[0::2] & words[1::2]).reshape(ngrams.n_slots, -1))
    chunks = _split_into_chunks(tables[-1], _WORDS_PER_BATCH // tables[-1].shape[1])
    return [
        *tables,
        np.concatenate([reduce(np.bitwise_and, chunk.T) for chunk in chunks])[:, None],
    ]


def _filter_whole_texts(
    tables: list[np.ndarray],
    slots: np.ndarray,
    max_edits: np.ndarray,
    text_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``text_ids`` that may match within their edit limit, and their candidate bitmaps.

    A sample of the texts selects the most heavily folded table that still prunes most candidates.
    Only the bitmap words that survive are rechecked against the unfolded table.
    """
    (*folded, group_table), max_edits, remaining = (
        tables,
        max_edits[text_ids],
        np.arange(len(text_ids)),
    )

    def probe(table: np.ndarray, batch: np.ndarray) -> np.ndarray:
        return _few_lacking(table, _rows(slots, batch), max_edits[batch])

    def is_selective(table: np.ndarray) -> bool:
        sample = remaining[:: len(remaining) * table.shape[1] // _SAMPLE_WORDS + 1]
        sample_slots = slots[:: NGRAM_SIZE + 1].take(sample, 1)
        n_hits = np.bitwise_count(
            ~table.take(sample_slots[sample_slots > 0], 0)
        ).sum() / (64 * table.shape[1])
        is_sparse = n_hits < sample_slots.size * _MAX_FILL_RATIO
        return is_sparse and np.mean(probe(table, sample) > 0) < _MAX_CANDIDATE_RATIO

    # The coarsest table is enough to prune texts written in a different alphabet.
    if len(folded) > 1 and is_selective(group_table):
        remaining = remaining[probe(group_table, remaining).any(axis=1)]
    n_folds = next(
        (n for n in range(len(folded) - 1, 0, -1) if is_selective(folded[n])), 0
    )
    n_words = folded[n_folds].shape[1]
    candidate_bits = np.empty((len(remaining), n_words), np.uint64)
    for batch in _split_into_chunks(
        np.arange(len(remaining)), _WORDS_PER_BATCH // n_words
    ):
        candidate_bits[batch] = probe(folded[n_folds], remaining[batch])
    if n_folds:
        recheck_cells = np.flatnonzero(candidate_bits > 0)
        unfolded = folded[0].reshape(-1, 1 << n_folds)
        candidate_bits = np.zeros((candidate_bits.size, 1 << n_folds), np.uint64)
        for cells in _split_into_chunks(recheck_cells, _WORDS_PER_BATCH >> n_folds):
            batch = remaining[cells // n_words]
            rows = _rows(slots, batch, n_words, cells % n_words)
            candidate_bits[cells] = _few_lacking(unfolded, rows, max_edits[batch])
    return text_ids[remaining], candidate_bits.reshape(-1, n_words << n_folds)


def _filter_by_passages(
    missing_table: np.ndarray,
    slots: np.ndarray,
    max_edits: np.ndarray,
    shifts: np.ndarray,
) -> np.ndarray:
    """Return each text's bitmap of candidates within its limit, using the best shift per passage."""
    passages = (
        slots.reshape(-1, PASSAGE_LENGTH, len(max_edits))
        .transpose(1, 0, 2)
        .reshape(PASSAGE_LENGTH, -1)
    )
    n_words = missing_table.shape[1]
    lower_bounds = np.zeros((len(max_edits), 64 * n_words), np.int32)
    for batch in _split_into_chunks(
        np.arange(passages.shape[1]), _WORDS_PER_BATCH // (n_words * len(shifts))
    ):
        rows = _rows(
            passages, np.tile(batch, len(shifts)), 1, np.repeat(shifts, len(batch))
        )
        counts = sum(
            np.unpackbits(plane.astype("<u8").view(np.uint8), bitorder="little") << bit
            for bit, plane in enumerate(
                _count_missing_ngrams(missing_table, rows, len(batch) * len(shifts))
            )
        )
        min_counts = counts.reshape(len(shifts), len(batch), -1).min(axis=0)
        np.add.at(lower_bounds, batch % len(max_edits), min_counts.astype(np.int32))
    return np.packbits(
        lower_bounds <= max_edits[:, None], axis=1, bitorder="little"
    ).view("<u8")


def _rows(
    slots: np.ndarray,
    columns: np.ndarray,
    scale: int = 1,
    offsets: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield table row indices for these columns of ``slots``, ``NGRAM_SIZE`` positions at a time."""
    for start in range(0, len(slots), _POSITIONS_PER_BATCH):
        rows = slots[start : start + _POSITIONS_PER_BATCH].take(columns, 1, mode="clip")
        rows = rows.astype(np.intp) if offsets is None else rows * scale + offsets
        yield from rows.reshape(-1, NGRAM_SIZE, len(columns))


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return (
        np.array_split(values, -(-len(values) // max(1, size))) if len(values) else []
    )


def _letter_profiles(encoded: EncodedTexts) -> np.ndarray:
    """Return the square root of the character class histogram of each text's prefix."""
    width = min(_PROFILE_CHARACTERS, encoded.lengths.min() + 1)
    profiles = []
    for batch in _split_into_chunks(
        np.arange(len(encoded.lengths)), _WORDS_PER_BATCH // _LETTER_CLASSES
    ):
        row_offsets = np.arange(len(batch))[:, None] * _LETTER_CLASSES
        bins = row_offsets + _classes(encoded.first(batch, width))
        counts = np.bincount(bins.ravel(), minlength=len(batch) * _LETTER_CLASSES)
        profiles.append(np.sqrt(counts.astype(np.float32)).reshape(len(batch), -1))
    return np.concatenate(profiles, dtype=np.float16)


def _classes(codes: np.ndarray) -> np.ndarray:
    return codes - codes // _LETTER_CLASSES * _LETTER_CLASSES


def _chunk_by_profile(
    text_ids: np.ndarray, profiles: np.ndarray, size: int
) -> list[np.ndarray]:
    """Group texts with similar letter profiles into chunks of at most ``size``, each in input order."""
    if len(text_ids) <= max(1, size // 4):
        return _split_into_chunks(text_ids, size)
    centred = profiles[text_ids].astype(np.float32)
    centred -= centred.mean(axis=0)
    projection = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    ordered = np.sort(projection)
    n_below = np.arange(1, len(text_ids))
    threshold = ordered[
        np.argmax(np.cumsum(ordered)[:-1] ** 2 / (n_below * n_below[::-1]))
    ]
    splits = text_ids[projection <= threshold], text_ids[projection > threshold]
    is_separable = (
        np.square(projection).sum() > _SPLIT_VARIANCE * np.square(centred).sum()
    )
    if not is_separable or min(map(len, splits)) * 16 < len(text_ids):
        return _split_into_chunks(text_ids, size)
    return [
        chunk for split in splits for chunk in _chunk_by_profile(split, profiles, size)
    ]


def _coalesce_batches(batches: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate small batches until they reach ``size`` rows; the last may be smaller."""
    buffer: list[np.ndarray] = []
    n_buffered = 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= size:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _few_lacking(
    missing_table: np.ndarray, rows: Iterator[np.ndarray], max_edits: np.ndarray
) -> np.ndarray:
    """Return each text's bitmap of candidates whose missing n-gram count is within its edit limit."""
    planes = _count_missing_ngrams(missing_table, rows, len(max_edits))
    limits = np.minimum(max_edits, (1 << len(planes)) - 1)[:, None]
    exceeds_limit = np.uint64(0)
    for bit, plane in enumerate(planes):
        limit_bit_unset = (
            ((limits >> bit & 1) - 1).view(np.uint64).repeat(plane.shape[1], axis=1)
        )
        exceeds_limit = plane & limit_bit_unset | exceeds_limit & (
            plane | limit_bit_unset
        )
    return ~exceeds_limit


def _count_missing_ngrams(
    missing_table: np.ndarray, rows: Iterator[np.ndarray], n_texts: int
) -> list:
    """Count each text's non-overlapping n-grams missing from each candidate, as bit planes.

    Each non-overlapping missing n-gram requires one edit. A cursor therefore skips past a missing
    n-gram and otherwise advances by one position. Cursors are stored as bits and advance in parallel.
    """
    shape = n_texts, missing_table.shape[1]
    cursors = ~np.zeros(shape, np.uint64)
    skips = list(np.zeros((NGRAM_SIZE, *shape), np.uint64))

    def iter_skip_masks() -> Iterator[np.ndarray]:
        for window in rows:
            for skip, row in zip(skips, window):
                np.bitwise_or(cursors, skip, cursors)
                missing_table.take(row, 0, skip, "clip")
                np.bitwise_and(skip, cursors, skip)
                np.bitwise_xor(cursors, skip, cursors)
            yield ~cursors

    return _count_bits(iter_skip_masks())


def _set_bits(
    candidate_bits: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and candidate index of every set bit."""
    rows, words = np.divmod(
        np.flatnonzero(candidate_bits != 0), candidate_bits.shape[1]
    )
    unpacked = np.unpackbits(
        candidate_bits[rows, words].astype("<u8").view(np.uint8), bitorder="little"
    )
    hits, bits = np.divmod(np.flatnonzero(unpacked.view(np.bool_)), 64)
    candidates = bits * candidate_bits.shape[1] + words[hits]
    in_bounds = candidates < n_candidates
    return rows[hits][in_bounds], candidates[in_bounds]


def _count_bits(masks: Iterator[np.ndarray]) -> list[np.ndarray]:
    """Count the masks that have each bit set, using carry-save addition.

    Counts are returned as bit planes, least significant first. The masks are modified in place.
    """
    levels: list[list[np.ndarray]] = []

    def add(mask: np.ndarray, bit: int) -> None:
        for level in levels[bit:]:
            if len(level) < 2:
                return level.append(mask)
            total, other = level[0], level.pop()
            carry = total & other
            total ^= other
            carry |= np.bitwise_and(total, mask, other)
            total ^= mask
            mask = carry
        return levels.append([mask])

    for mask in masks:
        add(mask, 0)
    for bit, level in enumerate(levels):
        if len(level) == 2:
            add(np.zeros_like(level[0]), bit)
    return [level[0] for level in levels]


def _encode_prefixes(
    encoded: EncodedTexts, text_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character classes of each prefix, and position bitmasks per class and text.

    Values past the end of a text are undefined.
    """
    classes = _classes(encoded.first(text_ids, -(-depth // 64) * 64))
    n_bits = _LETTER_CLASSES.bit_length()
    position_masks = np.empty(
        (1 << n_bits, len(text_ids), classes.shape[1] // 64), np.uint64
    )
    position_masks[0] = ~np.uint64(0)
    for value in (1 << bit for bit in range(n_bits)):
        plane = np.packbits(classes & value, axis=1, bitorder="little").view("<u8")
        np.bitwise_and(position_masks[:value], plane, position_masks[value : 2 * value])
        position_masks[:value] &= ~plane
    return classes[:, :depth], position_masks


def _least_edits(
    prefixes: np.ndarray,
    places: np.ndarray,
    lengths: np.ndarray,
    shorter: np.ndarray,
    longer: np.ndarray,
) -> np.ndarray:
    """Compute a lower bound on each pair's edit distance from its prefixes.

    The bound is an entry on the DP matrix diagonal that ends in the edit distance, which is valid
    because diagonals are non-decreasing. All pairs are computed at once using bit vectors (Myers,
    1999), with each 64-row word lagging one column behind the word above it.
    """
    n_columns = min(prefixes.shape[1], lengths[longer].min())
    n_words = places.shape[2]
    words = np.arange(n_words)[:, None]
    reversed_prefixes = prefixes[longer, :n_columns].T[::-1].copy()
    mask_offsets = shorter * n_words + words
    class_stride = np.int64(places[0].size)
    v_neg = np.zeros(mask_offsets.shape, np.uint64)
    v_pos = ~v_neg
    h_pos_carry, h_neg_carry = np.zeros((2, n_words + 1, len(shorter)), np.uint64)
    h_pos_carry[0] = 1
    for lag in range(n_columns - 1, -n_words, -1):
        low = max(0, -lag)
        high = min(n_words, n_columns - lag)
        active = slice(low, high)
        below = slice(low + 1, high + 1)
        matches = places.take(
            mask_offsets[active]
            + reversed_prefixes[lag + low : lag + high] * class_stride
        )
        matches |= v_neg[active] | h_neg_carry[active]
        diagonal_zero = (
            (matches & v_pos[active]) + v_pos[active] ^ v_pos[active]
        ) | matches
        h_pos = v_neg[active] | ~(diagonal_zero | v_pos[active])
        h_neg = v_pos[active] & diagonal_zero
        h_pos_shifted = h_pos << 1 | h_pos_carry[active]
        h_neg_shifted = h_neg << 1 | h_neg_carry[active]
        h_pos_carry[below], h_neg_carry[below] = h_pos >> 63, h_neg >> 63
        v_neg[active] = h_pos_shifted & diagonal_zero
        v_pos[active] = h_neg_shifted | ~(h_pos_shifted | diagonal_zero)

    row = n_columns - (lengths[longer] - lengths[shorter])
    row_mask = ~(~np.uint64(0) << np.clip(row - 64 * words, 0, 64).astype(np.uint64))
    n_pos, n_neg = np.bitwise_count(np.stack([v_pos, v_neg]) & row_mask).sum(
        1, np.int64
    )
    return n_columns + n_pos - n_neg
