"""Test report queries against small, hand-computed examples. All personal data is synthetic."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from redress.queries import curation, datasets, evaluation, intake, profiling
from redress.sources.schemas import TABLES
from tests.helpers import make_arrow_table, assert_same_rows

MAY, JUNE = date(2020, 5, 1), date(2020, 6, 1)
MONDAY = datetime(2024, 9, 2, 23, 59)
TUESDAY = datetime(2024, 9, 3)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


CATALOG = records(
    "target label label_index", ("department", "loans", 0), ("product", "card", 3)
)
SCORES = [
    {"target": "department", "model_name": "m", **score}
    for score in records(
        "score_id entity_id lang true_label logits",
        (1, 1, "EN", 0, [3, 1]),
        (2, 1, "HI", 0, [2, 2]),
        (3, 2, "EN", 1, [2, 0]),
        (4, 3, "EN", 0, [1, 4]),
        (5, 3, "HI", 1, [math.nan, 1]),
    )
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given records, leaving other tables empty."""

    def run_query(query, **tables):
        for name in TABLES:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path)).collect()

    return run_query


def test_decodes_predictions(run):
    actual = run(
        evaluation.decode_predictions, holdout_scores=SCORES, label_catalog=CATALOG
    )
    correct = [(n, 0, "loans", "loans", True) for n in (1, 2)]
    incorrect = [(3, 0, "loans", None, False), (4, 1, None, "loans", False)]
    assert_same_rows(actual, [*correct, *incorrect, (5, None, None, None, None)])


def test_accuracy_per_label(run):
    actual = run(
        evaluation.audit_model_bias, holdout_scores=SCORES, label_catalog=CATALOG
    )
    expected = [(0, "loans", 3, 2, 2 / 3, False), (1, "Unknown", 1, 0, 0.0, True)]
    assert_same_rows([row[2:] for row in actual], expected)


def test_accuracy_per_slice(run):
    labeled = records(
        "entity_id product department", (1, "card", "loans"), (2, "card", "fraud")
    )
    actual = run(
        evaluation.slice_accuracy, holdout_scores=SCORES, labeled_complaints=labeled
    )
    matched_slices = [
        ("m", "card", "loans", 2, 1.0, False),
        ("m", "card", "fraud", 1, 0.0, True),
    ]
    assert_same_rows(actual, [*matched_slices, ("m", None, None, 1, 0.0, True)])


def test_rates_per_language(run):
    english = [("EN", 0, 3, 0.5, 1.0, 2 / 3), ("EN", 1, 3, 0.0, 0.5, 1 / 3)]
    hindi = [("HI", 0, 1, 1.0, None, 1.0), ("HI", 1, 1, None, 0.0, 0.0)]
    actual = run(evaluation.slice_rates, holdout_scores=SCORES)
    assert_same_rows([row[2:] for row in actual], english + hindi)


def test_selects_best_threshold_per_slice(run):
    actual = run(evaluation.tune_slice_thresholds, holdout_scores=SCORES)
    expected = [
        ("EN", 0, 2, 1.0, 3, 0.8),
        ("EN", 1, 1, 0.0, 3, 0.5),
        ("HI", 0, 1, 2.0, 1, 1.0),
    ]
    assert_same_rows([row[2:] for row in actual], expected)


def test_daily_service_success_rates(run):
    logs = records(
        "log_id ts event_type event_count",
        *[(1, MONDAY, "REQUEST-RECEIVED", 4)] * 2,
        (2, MONDAY, "PRODUCT-PREDICTION-SUCCESS", 3),
        (3, MONDAY, "PRODUCT-PREDICTION-ERROR\ntimed out", 1),
        (4, MONDAY, "drift-detected", 1),
        (5, TUESDAY, None, None),
    )
    expected = [
        (MONDAY.date(), 4, 0, 0, 0, 0.75, None),
        (TUESDAY.date(), 0, 0, 0, 0, None, None),
    ]
    assert_same_rows(run(intake.service_success_rates, service_logs=logs), expected)


def test_reassigns_colliding_entity_ids(run):
    log = records(
        "entity_id abuse_free_complaint",
        (5, "b"),
        (5, None),
        (5, "a"),
        (5, "a"),
        (9, "c"),
    )
    actual = run(intake.assign_entity_ids, prediction_log=log)
    assert sorted(row[:3] for row in actual) == [
        (5, 5, "a"),
        (9, 9, "c"),
        (10, 5, "b"),
        (11, 5, None),
    ]


def test_encodes_labels(run):
    labeled = records(
        "entity_id product department", (1, "card", "loans"), (2, "Card", "loans")
    )
    actual = run(
        datasets.encode_labels, labeled_complaints=labeled, label_catalog=CATALOG
    )
    products = [(1, "product", "card", 3, 1), (2, "product", "Card", None, 0)]
    assert_same_rows(
        actual, products + [(n, "department", "loans", 0, 0) for n in (1, 2)]
    )


def test_profiling_reports_on_small_export(run):
    complaints = records(
        "complaint_id date_received date_resolved complaint zipcode",
        *[(9, JUNE, MAY, "fee", "12345")] * 2,
        (10, MAY, None, "Fee", "1234"),
        (None, None, None, "x" * 6_003, None),
    )
    profiles = {
        row[0]: row[1:] for row in run(profiling.profile_columns, complaints=complaints)
    }
    assert profiles["complaint_id"] == (1, 0.25, 2, "9", "10", None)
    assert profiles["complaint"] == (0, 0.0, 3, "Fee", "x" * 6_003, 1_503.0)
    assert profiles["tags"] == (4, 1.0, 0, None, None, None)
    assert run(profiling.dataset_summary, complaints=complaints) == [
        (4, 22, MAY, JUNE, 2, 2, 1, 1)
    ]
    assert run(profiling.duplicate_texts, complaints=complaints) == [("fee", 2)]
    assert [
        row.complaint_id for row in run(profiling.duplicate_rows, complaints=complaints)
    ] == [9, 9]
    violations = [(9, "resolved_before_received", "2020-05-01")] * 2 + [
        (10, "bad_zipcode", "1234")
    ]
    assert (
        sorted(run(profiling.quality_violations, complaints=complaints)) == violations
    )


def test_curation_funnel_drops_one_row_per_stage(run):
    valid_fields = {
        "date_received": MAY,
        "product": "Card",
        "department": "d",
        "complaint_hindi": "क " * 6,
    }
    overrides = [
        {},
        {"complaint_id": 0},
        {"date_resolved": date(2019, 1, 1)},
        {"complaint": None},
        {"complaint": "the end"},
        {"complaint": "no known word in this one"},
        {"complaint": "THE fee is too high 1"},
        {"department": None},
        {"product": "Other financial service"},
    ]
    complaints = [
        {
            **valid_fields,
            "complaint_id": n,
            "complaint": f"the fee is too high {n}",
            **override,
        }
        for n, override in enumerate(overrides, 1)
    ]
    actual = run(
        curation.curation_funnel,
        complaints=complaints,
        lexicon=records("term lang kind", ("the", "EN", "stop")),
    )
    assert [row[2:] for row in sorted(actual)] == [
        (9, 0),
        *((n, 1) for n in range(8, 0, -1)),
    ]


def test_undersampling_and_oversampling_balance_classes(run):
    products = ["big"] * 16 + ["small"] * 5 + ["rare"]
    labeled = records("entity_id product", *enumerate(products))
    undersampled = run(datasets.undersample_labels, labeled_complaints=labeled)
    assert sorted(row[:3] for row in undersampled) == [
        (p, n, products.count(p)) for p in ("big", "small") for n in range(1, 6)
    ]
    oversampled = run(datasets.oversample_labels, labeled_complaints=labeled)
    assert sorted(row[:2] for row in oversampled) == [
        (p, n) for p in ("big", "rare", "small") for n in range(1, 17)
    ]
    assert all(
        products[row.entity_id] == row.product for row in undersampled + oversampled
    )
