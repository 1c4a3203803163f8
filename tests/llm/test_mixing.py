"""Tests for source mixing: target sizes, min-cost flow against brute force, and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from redress.llm.mixing import MixConfig, mix, plan_mix
from redress.llm.queries import mix_sources
from redress.llm.quota_flow import (
    COST_STEPS_PER_PASS,
    capped_targets,
    min_cost_max_flow,
)
from tests.helpers import make_df, read_records
from tests.llm.corpus import with_conflicting_columns

DOCUMENT_WITH_SOURCE_DDL = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 9, "c": 90, "empty": 0, "unwanted": 5}
    targets = capped_targets(sizes, {"a": 2, "b": 1, "c": 1, "empty": 1}, 100, 3)
    assert targets == {"a": 3, "b": 27, "c": 70, "empty": 0, "unwanted": 0}


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    capacities = {pattern: rng.randint(1, 3) for pattern in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flows(flows) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, flows):
            outflow[pattern] += flow
            inflow[source] += flow
        if any(
            outflow[p] > 2 * capacities[p] for p in outflow
        ) or not inflow <= Counter(quotas):
            return -1, 0
        negated_costs = (
            -n * COST_STEPS_PER_PASS // capacities[p]
            for p in outflow
            for n in range(outflow[p] + 1)
        )
        return outflow.total(), sum(negated_costs)

    allocation = min_cost_max_flow(capacities, quotas, max_repeats=2)
    best_score = max(
        map(score_flows, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flows([allocation[source].get(pattern, 0) for pattern, source in arcs])
        == best_score
    )


def test_assigns_shared_documents_to_source_that_would_otherwise_be_upsampled(spark):
    memberships = (
        [["web"]] * 60
        + [["web", "news"], ["news", "web", "news"]] * 15
        + [["news"]] * 10
    )
    rows = [
        (n, "one two", sources) for n, sources in enumerate([*memberships, None, []])
    ]
    docs_df = make_df(spark, "doc_id long, text string, source array<string>", rows)
    plan = (
        plan_mix(docs_df, MixConfig({"web": 3, "news": 2}, share=200 / 204))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.credited for row in plan] == [["web"]] * 60 + [["news"]] * 40 + [[], []]


def test_sources_meet_targets_within_tolerance_on_sample_documents(spark, medium_dir):
    docs = {row["doc_id"]: row for row in read_records(medium_dir, "documents")}
    by_source = defaultdict(list)
    for row in mix_sources(spark, medium_dir).collect():
        by_source[docs[row.doc_id]["source"]].append(row)
        assert row.size == len(docs.pop(row.doc_id)["text"].encode().split())
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)

    assert not docs
    total = sum(rows[0].source_size for rows in by_source.values())
    targets_per_weight = []
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(total)
    for position, (_, rows) in enumerate(sorted(by_source.items())):
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)
        targets_per_weight += [rows[0].target / (position % 3 + 1)] * (
            rows[0].target < 3 * rows[0].source_size
        )
    assert min(targets_per_weight) == pytest.approx(max(targets_per_weight))


def test_sampling_depends_on_seed_but_not_partitioning(spark, tiny_limits):
    rows = [
        (n, "word " * (n % 7 + 1), "hot" if n % 3 else f"s{n % 12}") for n in range(300)
    ]
    docs_df = make_df(spark, DOCUMENT_WITH_SOURCE_DDL, rows)
    planned_copies = {row.doc_id: row.copies for row in plan_mix(docs_df).collect()}
    assert Counter(
        row.doc_id for row in mix(docs_df.repartition(5)).collect()
    ) == Counter(planned_copies)
    assert planned_copies != {
        row.doc_id: row.copies for row in plan_mix(docs_df, MixConfig(seed=1)).collect()
    }


def test_avoids_shuffling_texts_when_document_list_exceeds_broadcast_limit(
    spark, tiny_limits
):
    docs_df = make_df(
        spark,
        DOCUMENT_WITH_SOURCE_DDL,
        [(n, "word " * (n % 7 + 1), "ab"[n % 2]) for n in range(300)],
    )
    mixed_df = mix(docs_df)
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    word_counts = Counter(
        row.source for row in mixed_df.collect() for _ in row.text.split()
    )
    assert word_counts == {"a": 399, "b": 798}


def test_short_documents_fill_quota_when_long_document_does_not_fit(spark):
    rows = [(n, "word " * (n % 3 + 1 if n else 20_000), "a") for n in range(1_000)]
    docs_df = make_df(spark, DOCUMENT_WITH_SOURCE_DDL, rows)
    total = sum(len(row[1].split()) for row in rows)
    config = MixConfig(share=1_900 / total)
    plan = plan_mix(docs_df, config).collect()
    assert sum(row.size * row.copies for row in plan) == 1_900
    actual_copies = Counter(
        row.doc_id for row in mix(docs_df.repartition(3), config).collect()
    )
    assert actual_copies == Counter({row.doc_id: row.copies for row in plan})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\x0b", "a"),
        (3, "x\xa0y z", "Z"),
        (None, "no id", None),
    ]
    rows += [(4, "same", "é"), (4, "same", "é"), (5, "w " * 500_000, "b")]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_WITH_SOURCE_DDL, rows))
    plan = Counter(plan_mix(docs_df).select("doc_id", "size", "copies").collect())
    capped = [(3, 2, 3), (None, 2, 3), (4, 1, 3), (4, 1, 3)]
    assert plan == Counter([(1, 0, 0), (2, 0, 0), *capped, (5, 500_000, 1)])
    mixed_df = mix(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        3: 3,
        None: 3,
        4: 6,
        5: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_df(spark, DOCUMENT_WITH_SOURCE_DDL, [])).collect() == []
