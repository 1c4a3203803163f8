"""Tests for Merkle fingerprints against a reference tree and direct paragraph comparison."""

import random
from hashlib import sha256
from itertools import zip_longest

import pytest

from redress.llm.fingerprints import compare_versions, fingerprint, diff_paragraphs
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import DOCUMENT_DDL, make_documents_df, with_conflicting_columns


def compute_merkle_root(text: str | None) -> str:
    def digest(content: str) -> str:
        return sha256(content.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += digest(f"p{paragraph}")
        sections += [""] * (not paragraph or digest(f"p{paragraph}") < "2")
    return digest("d" + "".join(digest(f"s{leaves}") for leaves in sections if leaves))


def test_roots_match_reference_on_edge_cases_without_python_udfs(spark):
    long_text = "\n".join(f"paragraph {n}" for n in range(100_000))
    texts = [None, "", "\n", "a", "a\n", "a\n\nb", "é\U0001f620\r\n", long_text]
    rows = [*enumerate(texts), (None, "a"), (3, "a")]
    trees_df = fingerprint(with_conflicting_columns(make_df(spark, DOCUMENT_DDL, rows)))
    assert_same_rows(
        trees_df.select("doc_id", "tree.root").collect(),
        [(n, compute_merkle_root(t)) for n, t in rows],
    )
    assert "Python" not in trees_df._jdf.queryExecution().executedPlan().toString()


def test_similarity_and_first_edit_match_direct_paragraph_comparison(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        old = [
            rng.choice(["", "x" * rng.randint(1, 40)])
            for _ in range(rng.randint(1, 30))
        ]
        edit_index = rng.randint(0, len(old))
        new = (
            old[:edit_index]
            + ["new"] * rng.randint(0, 1)
            + old[edit_index + rng.choice([0, 1, 99]) :]
        )
        rows.append((doc_id, "\n".join(old), "\n".join(new) or None))
    pairs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, later string", rows)
    )

    for result in compare_versions(pairs_df, "doc_id", "text", "later").collect():
        old, new = ((text or "").split("\n") for text in rows[result.doc_id][1:])
        intersection_size, union_size = (
            sum(len(p) + 1 for p in s) for s in ({*old} & {*new}, {*old, *new})
        )
        diff_indices = (n for n, (a, b) in enumerate(zip_longest(old, new)) if a != b)
        assert result.later.likeness == pytest.approx(intersection_size / union_size)
        assert result.later.first_edit == next(diff_indices, None)
        assert (result.later.fingerprint == result.fingerprint) == (old == new)


def test_diff_reports_added_and_removed_paragraphs(spark):
    lines = [f"paragraph {n}" for n in range(200)]
    text = "\n".join(lines)
    edited = "\n".join([*lines[:10], "put in", *lines[10:150], *lines[151:]])
    before_df = make_df(
        spark, DOCUMENT_DDL, [(1, text), (2, text), (2, text), (3, "gone"), (None, "a")]
    )
    after_df = make_df(
        spark, DOCUMENT_DDL, [(1, edited), (2, text), (4, None), (None, "a")]
    )
    edits = diff_paragraphs(fingerprint(before_df), fingerprint(after_df)).collect()
    assert sorted(edits) == [
        (1, "added", 10),
        (1, "removed", 150),
        (3, "removed", 0),
        (4, "added", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    trees_df = fingerprint(make_documents_df(spark, []))
    assert trees_df.collect() == diff_paragraphs(trees_df, trees_df).collect() == []
