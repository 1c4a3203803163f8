"""Copy a data directory, injecting nulls, duplicates, hot keys and adversarial values."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from redress.sources.schemas import TABLES
from tests.helpers import make_arrow_table, read_records

NON_NULLABLE_COLUMNS = {
    "labeled_complaints": {"entity_id", "feature_timestamp", "product", "department"},
    "intake_requests": {"request_id", "received_at"},
    "service_logs": {"log_id", "severity", "ts"},
    "prediction_log": {"entity_id"},
    "drift_log": {"entity_id", "max_cosine_similarity"},
    "complaints": set(),
    "agents": {"agent_id"},
    "lexicon": {"kind", "lang"},
    "documents": {"doc_id"},
}
TABLES_ALLOWING_DUPLICATES = (
    "complaints",
    "intake_requests",
    "service_logs",
    "prediction_log",
    "drift_log",
)

# These texts, including the PII they contain, are synthetic test data.
ADVERSARIAL_TEXTS = [
    "",
    " \t\u00a0\u2003\r\n",
    'the "quoted", \\"escaped\\" text\r\nthat I sent by mail\rto the bank \\',
    "my café123456789 and the 123456789वां form, then 123456789 and $5$6$7 by the man",
    "the éxxxx xxé XX/XX/2020 a_xx form that I sent to pat_q@mail.example by <date>",
    "THE ÉCOLE OF MY BANK IS IN THE ${home} 😠 OF A SOUTH ASIAN WOMAN",
    "1, " + "the word " * 3_000,
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in TABLES:
        rows = read_records(source_dir, name)
        if name in NON_NULLABLE_COLUMNS:
            rows = [_inject_nulls(row, NON_NULLABLE_COLUMNS[name]) for row in rows]
        rows += _EDGE_CASE_BUILDERS.get(name, lambda _: [])(rows)
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, 5) + [rows[-1]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(name, rows),
            target_dir / f"{name}.parquet",
            row_group_size=50,
        )


def _inject_nulls(row: dict, non_nullable_columns: set[str]) -> dict:
    """Randomly set nullable columns to null, seeding by row so that duplicates stay identical."""
    rng = random.Random(repr(row))
    return {
        column: value if column in non_nullable_columns or rng.random() > 0.03 else None
        for column, value in row.items()
    }


def _make_complaint_edge_cases(rows: list[dict]) -> list[dict]:
    base_row = {
        "date_received": date(2019, 5, 1),
        "product": "Mortgage",
        "department": "Loans",
    }
    adversarial_rows = [
        {**base_row, "complaint_id": 10 + n, "complaint": text, "complaint_hindi": text}
        for n, text in enumerate(ADVERSARIAL_TEXTS)
    ]
    untranslated_rows = [
        {**base_row, "complaint": text + "!"} for text in ADVERSARIAL_TEXTS
    ]
    sent_dates = ["2019-5-2", "2019-05-02 ", "2019-05-02\n", "0000-01-01", "2019-02-29"]
    invalid_date_rows = [
        {
            **base_row,
            "complaint_id": 30 + n,
            "date_sent_to_company": sent_date,
            "zipcode": "१२३४५",
        }
        for n, sent_date in enumerate(sent_dates)
    ]
    return [
        {},
        *untranslated_rows,
        *invalid_date_rows,
        *adversarial_rows,
        {**base_row, "complaint": ADVERSARIAL_TEXTS[2]},
    ]


def _make_intake_request_edge_cases(rows: list[dict]) -> list[dict]:
    base_row = {"received_at": rows[0]["received_at"], "embedding": [0.0] * 64}
    bodies = [
        json.dumps({"complaint_text": text}) for text in reversed(ADVERSARIAL_TEXTS)
    ]
    bodies += [
        '{"complaint_text": "cut',
        '{"complaint_text": "a"} and more',
        "[]",
        bodies[1],
    ]
    return [
        {**base_row, "request_id": -n, "body": body} for n, body in enumerate(bodies, 1)
    ]


def _make_holdout_score_edge_cases(rows: list[dict]) -> list[dict]:
    logits = [
        [],
        [None, 1.0],
        [float("inf"), 0.0],
        [-0.0, 0.0],
        [0.0] * 20 + [90.0],
        [1.0],
    ]
    edge_cases = [
        {**rows[0], "score_id": -n, "logits": vector}
        for n, vector in enumerate(logits, 1)
    ]
    unmatched_row = {
        **rows[0],
        "target": "department",
        "entity_id": -1,
        "true_label": 77,
    }
    return [
        *edge_cases,
        {**unmatched_row, "score_id": -50},
        {**edge_cases[0], "score_id": -51, "model_name": "mute"},
    ]


def _make_reference_embedding_edge_cases(rows: list[dict]) -> list[dict]:
    vectors = [
        [],
        [float("nan")] * 64,
        [None] * 64,
        [0.0] * 64,
        *[rows[0]["embedding"]] * 5,
    ]
    edge_cases = [
        {**rows[0], "ref_id": 1000 + n, "embedding": vector}
        for n, vector in enumerate(vectors)
    ]
    return [*edge_cases, {**rows[0], "ref_id": -1, "lang": "FR"}]


def _make_labeled_complaint_edge_cases(rows: list[dict]) -> list[dict]:
    return [
        {**row, "entity_id": -n, "complaint_english": text, "complaint_hindi": text}
        for n, (row, text) in enumerate(zip(rows[::10], ADVERSARIAL_TEXTS), 1)
    ]


def _make_prediction_log_edge_cases(rows: list[dict]) -> list[dict]:
    return [{**row, "entity_id": rows[0]["entity_id"]} for row in rows]


_EDGE_CASE_BUILDERS = {
    "complaints": _make_complaint_edge_cases,
    "intake_requests": _make_intake_request_edge_cases,
    "holdout_scores": _make_holdout_score_edge_cases,
    "reference_embeddings": _make_reference_embedding_edge_cases,
    "labeled_complaints": _make_labeled_complaint_edge_cases,
    "prediction_log": _make_prediction_log_edge_cases,
}
