"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from redress.llm.jaccard_join import JaccardRule, deduplicate_similar, link_similar
from redress.llm.kernels import minhash
from redress.llm.queries import link_near_duplicates
from tests.helpers import assert_same_rows, make_df, read_records
from tests.llm.corpus import (
    DOCUMENT_DDL,
    make_documents_df,
    find_connected_components,
    generate_random_words,
    with_conflicting_columns,
    replace_random_words,
)


def brute_force_jaccard_join(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 5 * (n_shared := len(shingles[a] & shingles[b]))
        >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    clusters = find_connected_components(range(len(shingles)), edges)
    sizes = Counter(clusters.values())
    degrees = Counter(n for edge in edges for n in edge)
    return [(n, clusters[n], sizes[clusters[n]], degrees[n]) for n in clusters]


def test_banding_meets_target_recall_within_hash_budget():
    for threshold in (0.5, 0.8, 0.95, 1.0):
        n_bands, n_rows = JaccardRule(threshold=threshold).banding()
        assert (
            n_bands * n_rows <= 256 and 1 - (1 - threshold**n_rows) ** n_bands >= 0.999
        )
    with pytest.raises(ValueError):
        JaccardRule(threshold=0.01, max_hashes=8).banding()


def test_band_collision_rate_matches_theoretical_probability():
    rng, texts = random.Random(0), []
    for _ in range(400):
        words = generate_random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:84])]
    ngram_hashes, offsets = minhash.hash_ngrams(pa.array(texts), 5)
    bands = minhash.band_hashes(ngram_hashes, offsets[:-1], 30, 7, seed=1)
    assert np.mean(bands[0::2] == bands[1::2]) == pytest.approx(0.8**7, abs=0.015)


def test_links_and_clusters_match_brute_force(spark, any_limits):
    rng = random.Random(1)
    base_words, prefix, mutated = (
        generate_random_words(rng, n) for n in (120, 60, 100)
    )
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 3)) for _ in range(70)
    ]
    texts += [
        prefix + generate_random_words(rng, rng.randint(2, 30)) for _ in range(40)
    ]
    texts += [mutated := replace_random_words(rng, mutated, 1) for _ in range(25)]
    texts += [generate_random_words(rng, rng.randint(1, 50)) for _ in range(60)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    assert_same_rows(
        link_similar(make_documents_df(spark, texts)).collect(),
        brute_force_jaccard_join(texts),
    )


def test_links_match_brute_force_on_sample_documents(spark, medium_dir):
    texts = [row["text"] for row in read_records(medium_dir, "documents")]
    assert_same_rows(
        link_near_duplicates(spark, medium_dir).collect(),
        brute_force_jaccard_join(texts),
    )


def test_links_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rng = random.Random(2)
    long_doc = generate_random_words(rng, 200_000)
    words = generate_random_words(rng, 14)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]
    rows += [
        (7, "repeated row"),
        (7, "repeated row"),
        (None, "repeated row"),
        (None, "no id"),
    ]
    rows += [
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[:-1])),
        (10, " ".join(long_doc[:100_000])),
    ]
    # These two have a Jaccard similarity of exactly 8 / 10.
    rows += [(11, " ".join(words)), (12, " ".join(words[:12]))]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_DDL, rows))

    singletons = [(n, n, 1, 0) for n in (1, 2, 3, 4, None, 10)]
    pairs = [
        (n, first_id, 2, 1) for first_id in (5, 8, 11) for n in (first_id, first_id + 1)
    ]
    exact_duplicates = [(7, 7, 3, 2), (7, 7, 3, 2), (None, 7, 3, 2)]
    assert_same_rows(
        link_similar(docs_df).collect(), singletons + pairs + exact_duplicates
    )
    deduped_df = deduplicate_similar(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, None, 8, 10, 11]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar(make_documents_df(spark, [])).collect() == []
