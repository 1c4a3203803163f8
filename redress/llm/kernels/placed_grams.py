"""Positional n-gram index, with bitmaps of the candidate texts missing each n-gram.

An unedited n-gram stays close to its original position. Positions are bucketed into *zones*, so an
n-gram in zone ``z`` of a query text only needs to be looked up in the ``_SPAN`` zones starting at
``z`` in each candidate. A *slot* is an n-gram's hash plus its zone.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from redress.llm.kernels.arrays import lengths_to_offsets, run_bounds
from redress.llm.kernels.words import GOLDEN_RATIO_64

# Tuning parameters: these affect performance only, not results.
NGRAM_SIZE = 4
PASSAGE_LENGTH = 120 * NGRAM_SIZE
_MAX_UNSPLIT_LENGTH = 1800
_SPAN = 5
_SLOTS_PER_GRAM = 64
_SPARE_SLOTS = 1 << 14
_MAX_SLOTS = 1 << 21
_CHARACTERS_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 8192
_STEPS = 1024
_CODES = 251
_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))

# A common suffix preserves edit distances and lets an n-gram start at every character.
_END_PADDING = "\0" * (NGRAM_SIZE - 1)

# Maps positions and text lengths to non-negative zone indices.
ZoneFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class EncodedTexts:
    """Texts encoded as one byte per character. Collisions can only reduce the edit distance."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self._bounds = lengths_to_offsets(self.lengths + len(_END_PADDING))
        self._codes = np.zeros(
            self._bounds[-1] + self.lengths.max() + PASSAGE_LENGTH + 64, np.uint8
        )
        for start, end in pairwise(
            run_bounds(self._bounds[:-1] // _CHARACTERS_PER_BATCH)
        ):
            joined = _END_PADDING.join(texts[start:end]) + _END_PADDING
            code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
            self._codes[self._bounds[start] : self._bounds[end]] = fast_mod(
                code_points, _CODES
            )

    def first(self, text_ids: np.ndarray, width: int) -> np.ndarray:
        """Return each text's first ``width`` codes; values past its end padding are undefined."""
        return sliding_window_view(self._codes, width)[self._bounds[text_ids]]


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is much faster in NumPy."""
    return values - values // divisor * divisor


class PositionalNgrams:
    """Positional n-grams for matching ``longer`` texts to ``shorter`` ones within ``max_edits``.

    In a long text, an n-gram can shift so far that every candidate contains it somewhere in range.
    Such texts are matched by passage: all n-grams in a passage move by roughly the same offset from
    ``shifts``. ``shifts`` is empty when texts are matched whole.
    """

    def __init__(
        self,
        encoded: EncodedTexts,
        max_edits: np.ndarray,
        shorter: np.ndarray,
        longer: np.ndarray,
    ) -> None:
        self._letters = encoded
        lengths = encoded.lengths + len(_END_PADDING)
        max_length = lengths[longer].max()
        if max_length > _MAX_UNSPLIT_LENGTH:
            zone_scheme = _uniform_zones(max_length, max_edits[longer].max())
        else:
            zone_scheme = _tapering_zones(
                lengths[shorter], lengths[longer], max_edits[longer]
            )
        self._own_zones, self._partner_zones, self.shifts = zone_scheme
        self._n_hashes = min(
            _SLOTS_PER_GRAM * int(max_length) + _SPARE_SLOTS, _MAX_SLOTS
        )
        n_zones = int(self._partner_zones(max_length, max_length)) + 1
        self.n_slots = self._n_hashes + n_zones + len(self.shifts)

    def sought(self, text_ids: np.ndarray) -> np.ndarray:
        """Return a column of lookup slots per longer text, padded to whole n-grams or passages.

        Negative slots mark positions with no n-gram to look up, and are clipped to slot 0.
        """
        lengths = self._letters.lengths[text_ids]
        alignment = PASSAGE_LENGTH if len(self.shifts) else NGRAM_SIZE
        width = -(-max(1, lengths.max()) // alignment) * alignment
        slots = np.empty((width, len(text_ids)), np.int32)
        for start, batch_slots in self._slots(text_ids, width, self._own_zones, 1):
            slots[:, start : start + len(batch_slots)] = batch_slots.T
        tails = slots[lengths.min() :]
        tails[np.arange(lengths.min(), width)[:, None] >= lengths] = -self.n_slots
        if len(self.shifts):
            slots.reshape(-1, PASSAGE_LENGTH, len(text_ids))[
                :, 1 - NGRAM_SIZE :
            ] = -self.n_slots
        return slots

    def lacking(self, text_ids: np.ndarray, n_words: int) -> np.ndarray:
        """Build a bitmap per slot of the shorter texts missing it; slot 0 is never missing.

        Text ``t`` maps to bit ``t // n_words`` of word ``t % n_words``.
        """
        table = np.zeros((self.n_slots + _SPAN - 1, n_words), np.uint64)
        cells = table.reshape(-1)
        width = max(1, self._letters.lengths[text_ids].max())
        for batch_start, slots in self._slots(
            text_ids, width, self._partner_zones, n_words
        ):
            cell_indices = slots * n_words + np.arange(len(slots))[:, None] % n_words
            for start in range(0, len(cell_indices), n_words):
                indices = cell_indices[start : start + n_words].ravel()
                bit = (batch_start + start) // n_words
                cells[indices] = cells.take(indices, mode="clip") | np.uint64(1 << bit)
        batch_size = max(1, _WORDS_PER_BATCH // n_words)
        for start in range(0, self.n_slots, batch_size):
            end = min(start + batch_size, self.n_slots)
            present = table[start:end] | table[start + 1 : end + 1]
            for offset in range(2, _SPAN):
                present |= table[start + offset : end + offset]
            np.invert(present, table[start:end])
        table[0] = 0
        return table[: self.n_slots]

    def _slots(
        self, text_ids: np.ndarray, width: int, zone_fn: ZoneFunction, alignment: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's start index (a multiple of ``alignment``) and a row of slots per text."""
        batch_size = alignment * max(
            1, _CHARACTERS_PER_BATCH // (alignment * int(width))
        )
        for start in range(0, len(text_ids), batch_size):
            batch = text_ids[start : start + batch_size]
            lengths, inverse = np.unique(
                self._letters.lengths[batch], return_inverse=True
            )
            ends = lengths[:, None] + len(_END_PADDING)
            zones = (
                zone_fn(np.minimum(np.arange(width), ends), ends).astype(np.int32) + 1
            )
            codes = self._letters.first(batch, width + len(_END_PADDING)).astype(
                np.uint32
            )
            hashes = codes[:, :width] * _MULTIPLIER
            for offset in range(1, NGRAM_SIZE):
                hashes += codes[:, offset : offset + width]
                hashes *= _MULTIPLIER
            hashes //= (1 << 32) // self._n_hashes + 1
            yield start, hashes.view(np.int32) + zones[inverse]


def _tapering_zones(
    shorter_lens: np.ndarray, longer_lens: np.ndarray, max_edits: np.ndarray
) -> tuple[ZoneFunction, ZoneFunction, np.ndarray]:
    """Return query and candidate zone functions for whole-text matching, with no shifts.

    Given more non-overlapping n-grams than edits, some unedited n-gram has no more edits than n-grams
    on either side of it (Li et al., 2011). Its shift relative to either end is therefore at most
    ``1 / NGRAM_SIZE`` of its distance from that end, and its shift relative to the midpoint is at
    most half the edit limit.
    """
    ratios = np.array(
        [
            [shorter_lens.min() / longer_lens.max()],
            [min(1, shorter_lens.max() / longer_lens.min())],
        ]
    )
    grid = np.arange(_STEPS + 2) / _STEPS
    half_limit = (max_edits / longer_lens).max() / 2

    def compute_bounds(sign: int) -> np.ndarray:
        from_start = grid * (1 + sign / NGRAM_SIZE)
        from_end = (grid - 1) * (1 - sign / NGRAM_SIZE)
        shifted = (
            np.stack([from_start, grid - 0.5 + sign * half_limit, from_end])[:, None]
            / ratios
        )
        return (shifted + np.array([0, 0.5, 1])[:, None, None]) * _STEPS

    # Widen the bounds by one step to allow for rounding.
    low = np.floor(compute_bounds(-1).min(axis=1).max(axis=0)) - 1
    high = np.floor(compute_bounds(1).max(axis=1).min(axis=0)) + 1
    min_window = _STEPS // 12
    starts = [zone * min_window // (_SPAN - 1) for zone in range(_SPAN - 1)]
    while starts[-1] <= _STEPS:
        end = starts[1 - _SPAN]
        starts.append(max(np.searchsorted(low, high[end], "right"), end + min_window))
    steps, edges = np.arange(_STEPS + 1), starts[1:-1]
    query_zones, candidate_zones = (
        np.searchsorted(bounds, steps, "right") for bounds in (edges, low[edges])
    )
    return (
        lambda positions, lengths: query_zones[positions * _STEPS // lengths],
        lambda positions, lengths: candidate_zones[positions * _STEPS // lengths],
        np.arange(0),
    )


def _uniform_zones(
    max_length: int, max_edits: int
) -> tuple[ZoneFunction, ZoneFunction, np.ndarray]:
    """Return query and candidate zone functions for passage matching, and the shifts to try.

    Measured in half characters from each text's midpoint, an unedited n-gram shifts by at most
    ``max_edits``, and two shifts within a passage differ by at most twice that passage's edit count.
    The zones tolerate one edit per non-overlapping n-gram in a passage, since no more than that
    many can be missing.
    """
    width = 2 * (PASSAGE_LENGTH // NGRAM_SIZE) // (_SPAN - 2) + 1
    radius = _SPAN // 2
    max_shift = max(0, -(-max_edits // width) - radius)

    def get_query_zones(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (2 * positions - lengths + max_length) // width

    def get_candidate_zones(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return get_query_zones(positions, lengths) + radius

    return get_query_zones, get_candidate_zones, np.arange(-max_shift, max_shift + 1)
