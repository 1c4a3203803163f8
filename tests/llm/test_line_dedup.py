"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from redress.llm import edit_join, line_dedup, queries
from redress.llm.kernels import edit_bounds, simhash
from redress.llm.line_dedup import LineRule, dedupe_lines
from tests.helpers import assert_same_rows, make_df, read_records
from tests.llm.corpus import (
    DOCUMENT_DDL,
    make_documents_df,
    find_connected_components,
    generate_random_words,
    with_conflicting_columns,
    replace_random_words,
)

RULE = LineRule()
APPROXIMATE_RULE = LineRule(approximate=True)


def levenshtein(first: str, second: str) -> int:
    row = offsets = np.arange(len(second) + 1)
    code_points = np.array([ord(char) for char in second])
    for n, char in enumerate(first, 1):
        row = np.concatenate(
            [[n], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def normalised(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def candidate_pairs(forms: list[str]) -> list[tuple[int, int]]:
    _, _, sketches, blocks = simhash.compute_signatures(
        pa.array(forms), RULE.n_blocks, RULE.block_bits
    )
    hamming_distances = np.bitwise_count((sketches[:, None] ^ sketches).view(np.uint64))
    is_candidate = (blocks[:, None] == blocks).any(axis=2) & (
        hamming_distances <= RULE.sketch_bits
    )
    return [tuple(pair) for pair in np.argwhere(np.triu(is_candidate, 1)).tolist()]


def matching_pairs(forms: list[str]) -> list[tuple[int, int]]:
    # DuckDB computes edit distance over bytes, so map each character to a distinct single byte.
    char_to_byte = {ord(char): n for n, char in enumerate(set("".join(forms)), 1)}
    assert len(char_to_byte) < 128
    table = pa.table(
        {"n": range(len(forms)), "form": [f.translate(char_to_byte) for f in forms]}
    )
    query = """
        SELECT a.n, b.n FROM forms a JOIN forms b ON a.n < b.n
        WHERE CASE WHEN 5 * least(len(a.form), len(b.form)) >= 4 * greatest(len(a.form), len(b.form))
            THEN 5 * levenshtein(a.form, b.form) <= greatest(len(a.form), len(b.form)) END
    """
    return duckdb.from_arrow(table).query("forms", query).fetchall()


def equal_after_deletions(forms: list[str]) -> set[tuple[int, int]]:
    """Return all pairs of short normalised lines whose common subsequence is long enough to allow a match."""
    inverted_index: dict[str, list[int]] = {}
    for n, form in enumerate(forms):
        lengths = {
            longer - longer // 5 for longer in range(len(form), len(form) * 5 // 4 + 1)
        }
        for subsequence in {
            "".join(chars) for length in lengths for chars in combinations(form, length)
        }:
            inverted_index.setdefault(subsequence, []).append(n)
    return {
        pair
        for form_ids in inverted_index.values()
        for pair in combinations(form_ids, 2)
    }


def add_typos(rng: random.Random, line: str, n_typos: int) -> str:
    chars = list(line)
    for position in rng.sample(range(len(line)), n_typos):
        chars[position] = rng.choice(["", "é", chars[position] + "é"])
    return "".join(chars)


def brute_force_line_dedup(texts: list[str], find_pairs=matching_pairs) -> list[tuple]:
    lines = [line for text in texts for line in text.split("\n")]
    forms = [form for form in dict.fromkeys(map(normalised, lines)) if form]
    matches = [
        (forms[a], forms[b])
        for a, b in find_pairs(forms)
        if 5 * levenshtein(forms[a], forms[b]) <= max(len(forms[a]), len(forms[b]))
    ]
    clusters = find_connected_components(forms, matches)
    seen = set()
    results = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            cluster = clusters.get(normalised(line))
            retained_lines += [line] * (cluster is None or cluster not in seen)
            seen.add(cluster)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abé ", max_size=14), st.text("abé ", max_size=14), st.integers(0, 6))
def test_edit_distance_matches_reference_levenshtein(first, second, limit):
    assert simhash.edit_distance(first, second) == levenshtein(first, second)
    assert simhash.is_within_edit_distance(first, second, limit) == (
        levenshtein(first, second) <= limit
    )


def test_candidates_include_most_single_word_edits_and_no_unrelated_lines():
    rng, lines = random.Random(0), []
    for n_words in [40] * 190 + [600] * 10:
        words = generate_random_words(rng, n_words)
        lines += [" ".join(words), " ".join(replace_random_words(rng, words, 1))]
    pairs = candidate_pairs(lines)
    assert (
        all(first // 2 == second // 2 for first, second in pairs) and len(pairs) >= 175
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_deduplication_matches_brute_force(spark, request, monkeypatch, is_crowded):
    if is_crowded:
        request.getfixturevalue("tiny_limits")
        monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", 6)
        monkeypatch.setattr(edit_join, "CELL_ITEMS", 6)
    rng = random.Random(1)
    base_words, mutated = generate_random_words(rng, 45), generate_random_words(rng, 35)
    lines = [
        replace_random_words(rng, base_words, rng.randint(0, 2)) for _ in range(60)
    ]
    lines += [mutated := replace_random_words(rng, mutated, 1) for _ in range(20)]
    # Reordered words have the same SimHash but fail the edit distance check.
    lines += [rng.sample(base_words, len(base_words)) for _ in range(4)]
    lines += [generate_random_words(rng, rng.randint(0, 30)) for _ in range(96)]
    lines = [" ".join(words) for words in rng.sample(lines, len(lines))]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    assert_same_rows(
        dedupe_lines(make_documents_df(spark, texts)).collect(),
        brute_force_line_dedup(texts),
    )
    approximate_df = dedupe_lines(make_documents_df(spark, texts), APPROXIMATE_RULE)
    assert_same_rows(
        approximate_df.collect(), brute_force_line_dedup(texts, candidate_pairs)
    )


def test_removes_lines_at_threshold_regardless_of_edit_position(spark):
    rng, texts = random.Random(4), []
    for n_words in (2, 5, 12, 30, 60, 150):
        lines = [" ".join(generate_random_words(rng, n_words)) for _ in range(4)]
        texts += [
            *lines,
            add_typos(rng, lines[0], len(lines[0]) // 5),
            "".join("é" if n % 5 == 4 else char for n, char in enumerate(lines[1])),
            "é" * (len(lines[2]) // 4) + lines[2],
            "é" * (len(lines[3]) // 4 + 1) + lines[3],
        ]
    expected = brute_force_line_dedup(
        texts, lambda forms: combinations(range(len(forms)), 2)
    )
    assert sum(n_removed for _, _, n_removed in expected) == 18
    assert_same_rows(dedupe_lines(make_documents_df(spark, texts)).collect(), expected)


@pytest.mark.parametrize("length", [1, 5, 11, 40, 180, 500])
def test_edit_distance_bounds_have_no_false_negatives(monkeypatch, length):
    monkeypatch.setattr(edit_bounds, "_SLAB_TEXTS", 50)
    monkeypatch.setattr(edit_bounds, "_FEW_PAIRS", 0)
    rng, texts = random.Random(length), []
    for n in range(60):
        line = "".join(rng.choices("abcdefgh", k=length + rng.randint(0, length // 8)))
        n_edits = len(line) // 5 + (length > 1) * rng.randint(0, 2)
        shifted = "é" * (n_edits // 2) + line[: len(line) - n_edits // 2]
        texts += [line, (add_typos(rng, line, n_edits), shifted, line[n_edits:])[n % 3]]
    rng.shuffle(texts)
    matches = matching_pairs(texts)
    for n_left, pairs in (120, matches), (
        45,
        [(a, b) for a, b in matches if a < 45 <= b],
    ):
        roots = edit_bounds.cluster_by_edit_distance(texts, n_left, Fraction(1, 5))
        assert dict(enumerate(roots.tolist())) == find_connected_components(
            range(120), pairs
        )


def generate_random_text(rng: random.Random, syllables: str, length: int) -> str:
    """Generate text from a small set of syllables so that unrelated lines share many n-grams."""
    words = ("".join(rng.choices(syllables.split(), k=3)) for _ in range(length // 3))
    return " ".join(words)[:length]


def test_prunes_unrelated_long_lines_before_computing_edit_distance(monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_least_edits = edit_bounds._least_edits

    def spy_least_edits(*args: np.ndarray) -> np.ndarray:
        pair_counts.append(len(args[-1]))
        return original_least_edits(*args)

    monkeypatch.setattr(edit_bounds, "_least_edits", spy_least_edits)
    syllables = "th he in er an re on at en nd ti es or te"
    texts = [generate_random_text(rng, syllables, 700) for _ in range(200)]
    texts += [add_typos(rng, text, 125) for text in texts[:20]]
    roots = edit_bounds.cluster_by_edit_distance(texts, len(texts), Fraction(1, 5))
    assert roots.tolist() == [*range(200), *range(20)] and sum(pair_counts) < 1000


@pytest.mark.parametrize("n_left", [700, 1500])
def test_bulk_prunes_lines_with_different_alphabets_without_false_negatives(
    monkeypatch, n_left
):
    rng = random.Random(6)
    pair_counts = []
    original_set_bits = edit_bounds._set_bits

    def spy_set_bits(candidate_mask: np.ndarray, n_partners: int) -> tuple:
        pair_counts.append(len(candidate_mask) * n_partners)
        return original_set_bits(candidate_mask, n_partners)

    monkeypatch.setattr(edit_bounds, "_set_bits", spy_set_bits)
    monkeypatch.setattr(edit_bounds, "_SLAB_TEXTS", 1024)
    languages = ["th he in er an", "ou ç ub vu ql", "ks zy wm gd fp"] * 250
    texts = [
        generate_random_text(rng, syllables, rng.randint(40, 44))
        for syllables in languages
    ]
    texts += [add_typos(rng, text, rng.randint(7, 9)) for text in texts]
    rng.shuffle(texts)
    pairs = [
        (a, b)
        for a, b in matching_pairs(texts)
        if a < n_left <= b or n_left == len(texts)
    ]
    roots = edit_bounds.cluster_by_edit_distance(texts, n_left, Fraction(1, 5))
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(len(texts)), pairs
    )
    assert sum(pair_counts) < 0.7 * (n_left * (len(texts) - n_left) or n_left**2 / 2)


def test_short_simhash_blocks_find_all_pairs_within_edit_threshold(spark):
    rng = random.Random(2)
    originals = [generate_random_words(rng, 12) for _ in range(10)]
    texts = [
        " ".join(replace_random_words(rng, words, n))
        for words in originals
        for n in (0, 1, 2)
    ]
    rule = LineRule(n_blocks=32, block_bits=3, sketch_bits=64, approximate=True)
    deduped_df = dedupe_lines(make_documents_df(spark, texts), rule)
    expected = brute_force_line_dedup(
        texts, lambda forms: combinations(range(len(forms)), 2)
    )
    assert_same_rows(deduped_df.collect(), expected)


def test_deduplication_matches_brute_force_on_sample_documents(spark, small_dir):
    texts = [row["text"] for row in read_records(small_dir, "documents")]
    assert_same_rows(
        queries.dedupe_lines(spark, small_dir).collect(), brute_force_line_dedup(texts)
    )


@pytest.mark.parametrize("rule", [RULE, APPROXIMATE_RULE])
def test_handles_edge_case_rows(spark, rule):
    words = generate_random_words(random.Random(3), 100_000)
    long_line = " ".join(words)
    many_lines = "\n".join(f"{n} {words[n]}" for n in range(30_000))
    distinct_lines, n_near_duplicates = many_lines, 0
    if not rule.approximate:
        # Some of the numbered lines match by chance.
        ((_, distinct_lines, n_near_duplicates),) = brute_force_line_dedup(
            [many_lines], equal_after_deletions
        )
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (
            3,
            "Read more!\n\n---\n\n---\nread  «MORE»\n",
            "Read more!\n\n---\n\n---\n",
            1,
        ),
        (4, "read more", "", 1),
        *[(5, "twice\ntwice", "twice", 1)] * 2,
        (None, "twice\nno id", "no id", 1),
        (
            6,
            f"{long_line}\n{many_lines}",
            f"{long_line}\n{distinct_lines}",
            n_near_duplicates,
        ),
        (7, f"{many_lines}\n{long_line} end\nown", "own", 30_001),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_DDL, [case[:2] for case in cases])
    )
    deduped_df = dedupe_lines(docs_df, rule)
    assert deduped_df.columns == [*docs_df.columns, "n_lines_removed"]
    expected = [
        (doc_id, text, n_removed, "theirs") for doc_id, _, text, n_removed in cases
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines_removed", "cuts").collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).collect() == []
