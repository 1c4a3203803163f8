"""Tests for request admission, triage, logging and agent assignment."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from redress.models.naive_bayes import fit_naive_bayes
from redress.models.tfidf import Vocabulary
from redress.operators import routing, sampling
from redress.queries import intake as queries
from redress.queries import drift_sql, intake_sql
from redress.sources.parquet import read_table
from tests.helpers import assert_same_rows, collect_column, read_records, run_sql


def test_logged_events_match_request_outcomes(spark, odd_dir):
    drift_results = {
        row[:2]: row[2:] for row in run_sql(odd_dir, drift_sql.DRIFT_VERDICTS)[1]
    }
    expected = []
    for request_id, _, lang, error_code in run_sql(
        odd_dir, intake_sql.ADMISSION_VERDICTS
    )[1]:
        score, match, has_drifted = (
            (None, None, False) if error_code else drift_results[request_id, lang]
        )
        should_log = {
            ("REQUEST-RECEIVED", "INFO", None, score, match): True,
            ("Language-UNRECOGNISED", "WARNING", lang, None, None): lang
            not in ("EN", "HI"),
            ("VALIDATION-ERROR", "WARNING", None, None, None): error_code,
            ("DRIFT-DETECTED", "WARNING", None, None, None): has_drifted,
            ("DRIFT-DETECTION-FAILED", "ERROR", None, None, None): not error_code
            and score is None,
            ("PRODUCT-PREDICTION-SUCCESS", "INFO", None, None, None): not (
                error_code or has_drifted
            ),
            ("DEPARTMENT-PREDICTION-SUCCESS", "INFO", None, None, None): not (
                error_code or has_drifted
            ),
        }
        expected += [
            (request_id, *event)
            for event in should_log
            if should_log[event] and error_code != 422
        ]

    events_df = queries.triage_service_events(spark, odd_dir)
    assert_same_rows(events_df.drop("log_id", "ts", "event_count").collect(), expected)
    log_ids = collect_column(events_df, "log_id")
    assert len(set(log_ids)) == len(log_ids)
    assert min(log_ids) > max(
        entry["log_id"] for entry in read_records(odd_dir, "service_logs")
    )


def test_triage_mostly_agrees_with_english_baseline(spark, medium_dir):
    train_df = read_table(spark, medium_dir, "labeled_complaints").filter(
        sampling.in_years()
    )
    vocabulary = Vocabulary.fit(train_df, "complaint_english")
    baseline = fit_naive_bayes(train_df, "complaint_english", "product", vocabulary)
    triaged_df = queries.triage_requests(spark, medium_dir)
    accepted_df = triaged_df.filter("error_code IS NULL AND lang = 'EN'")
    predictions_df = baseline.predict(accepted_df, "processed_text", "second_opinion")
    assert (
        predictions_df.select(F.expr("avg(int(product = second_opinion))")).first()[0]
        > 0.5
    )

    streamed_df = queries.stream_triage(spark, medium_dir).drop(
        "logged_in", "entity_id"
    )
    assert_same_rows(
        streamed_df.collect(), triaged_df.select(streamed_df.columns).collect()
    )


def test_append_predictions_preserves_existing_rows(spark, odd_dir):
    existing_rows = read_records(odd_dir, "prediction_log")
    log_df = queries.append_predictions(spark, odd_dir)
    preserved_df = log_df.filter("request_id IS NULL").drop("request_id")
    assert_same_rows(
        preserved_df.collect(), [tuple(row.values()) for row in existing_rows]
    )

    new_rows = log_df.filter("request_id IS NOT NULL").orderBy("entity_id").collect()
    first_id = max(row["entity_id"] for row in existing_rows) + 1
    assert new_rows and [row.entity_id - first_id for row in new_rows] == list(
        range(len(new_rows))
    )
    assert len({row.request_id for row in new_rows}) == len(new_rows)
    for row in new_rows:
        assert (row.abuse_free_complaint is None) != (
            row.abuse_free_complaint_hindi is None
        )


def test_masking_before_normalization_redacts_emails_in_all_languages(
    spark, medium_dir
):
    def count_leaks(query):
        return (
            query(spark, medium_dir)
            .filter(F.col("processed_text").contains("example"))
            .count()
        )

    assert count_leaks(queries.normalize_intake) > 0
    assert count_leaks(queries.normalize_intake_masking_first) == 0


def test_assign_agents_balances_load_within_each_pool(spark, odd_dir, many_partitions):
    def get_pool_key(row):
        return (
            (row["spoken_language"] or "?").lower(),
            (row["department"] or "?").lower(),
        )

    pools = {}
    for agent in read_records(odd_dir, "agents"):
        if agent["availability"] and "?" not in get_pool_key(agent):
            pools.setdefault(get_pool_key(agent), []).append(agent["agent_id"])
    assignments = queries.assign_agents(spark, odd_dir).collect()
    loads = Counter(row.agent_id for row in assignments)

    assert len(assignments) == len(
        {tuple(r.values()) for r in read_records(odd_dir, "prediction_log")}
    )
    assert loads[None] > 0
    for row in assignments:
        assert row.pool_size == len(pools.get(get_pool_key(row), []))
        assert row.agent_id in pools.get(get_pool_key(row), [None])
    for members in pools.values():
        assert (
            max(loads[agent] for agent in members)
            - min(loads[agent] for agent in members)
            <= 1
        )

    log_df, agents_df = (
        read_table(spark, odd_dir, name) for name in ("prediction_log", "agents")
    )
    reassigned_df = routing.assign_agents(
        log_df.repartition(5), agents_df.repartition(3)
    )
    assert_same_rows(reassigned_df.collect(), assignments)
