"""Tests that the edit distance bounds prune candidate pairs without causing false negatives.

All texts are synthetic.
"""

import random
from fractions import Fraction

import numpy as np
import pytest

from redress.llm.kernels import edit_bounds

SYLLABLES = "th he in er an re on at en nd ti es or te".split()
MAX_EDIT_RATIO = Fraction(1, 5)


def prose(rng: random.Random, length: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=3)) for _ in range(length // 7 + 1)
    )[:length]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply runs of insertions, deletions and substitutions to create large alignment shifts."""
    n_inserted = rng.choice([0, n_edits // 2, rng.randint(0, n_edits // 2)])
    n_deleted = rng.choice([n_inserted, n_edits - n_inserted])
    runs = [
        ["{}é"] * n_inserted,
        [""] * n_deleted,
        ["é"] * (n_edits - n_inserted - n_deleted),
    ]
    edits = [edit for run in rng.sample(runs, 3) for edit in run]
    positions = range(0, len(text), rng.randint(1, 4))
    n_leading = rng.randint(0, n_edits)
    chars = list(text)
    for pos, edit in zip(
        [*positions[:n_leading], *positions[len(positions) - n_edits + n_leading :]],
        edits,
    ):
        chars[pos] = edit.format(chars[pos])
    return "".join(chars)


@pytest.mark.parametrize("share", [MAX_EDIT_RATIO, Fraction(1, 10)])
@pytest.mark.parametrize(
    "length, n_pairs", [(30, 1500), (90, 1500), (700, 200), (2500, 40)]
)
def test_finds_matches_despite_large_alignment_shifts(length, n_pairs, share):
    rng = random.Random(length)
    texts = [prose(rng, length + rng.randint(0, length // 16)) for _ in range(n_pairs)]
    edited_texts = [
        apply_random_edits(rng, text, int(len(text) * share)) for text in texts
    ]
    # A narrower range of lengths on each side tightens the n-gram search window.
    for indices in np.array_split(
        np.argsort([len(edited) for edited in edited_texts]), 4
    ):
        batch_texts = [side[i] for side in (texts, edited_texts) for i in indices]
        roots = edit_bounds.cluster_by_edit_distance(batch_texts, len(indices), share)
        assert roots[: len(indices)].tolist() == roots[len(indices) :].tolist()


def test_prunes_unrelated_paragraphs_before_computing_edit_distance(monkeypatch):
    rng = random.Random(1)
    dp_table_counts = []
    original_fn = edit_bounds._least_edits

    def count_dp_tables(*args: np.ndarray) -> np.ndarray:
        dp_table_counts.append(len(args[-1]))
        return original_fn(*args)

    monkeypatch.setattr(edit_bounds, "_least_edits", count_dp_tables)
    texts = [prose(rng, 4000) for _ in range(60)]
    texts += [apply_random_edits(rng, text, 800) for text in texts[:5]]
    roots = edit_bounds.cluster_by_edit_distance(texts, len(texts), MAX_EDIT_RATIO)
    assert roots.tolist() == [*range(60), *range(5)] and sum(dp_table_counts) < 100


def test_prefilter_prunes_multiple_short_texts_per_bit(monkeypatch):
    rng = random.Random(2)
    bit_counts = []
    original_fn = edit_bounds._few_lacking

    def count_mask_bits(*args: np.ndarray) -> np.ndarray:
        candidate_mask = original_fn(*args)
        bit_counts.append(64 * candidate_mask.size)
        return candidate_mask

    monkeypatch.setattr(edit_bounds, "_few_lacking", count_mask_bits)
    texts = [prose(rng, 120) for _ in range(8000)]
    texts += [text[:50] + "é" * 24 + text[74:] for text in texts[:20]]
    roots = edit_bounds.cluster_by_edit_distance(texts, 4000, MAX_EDIT_RATIO)
    assert (
        roots.tolist() == [*range(8000), *range(20)]
        and sum(bit_counts) < 0.6 * 4000 * 4020
    )
