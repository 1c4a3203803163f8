"""Tests for validation, filtering and the staged daily run."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from redress.operators import duplicates, labels, quality, validation
from redress.plans import curation, translation
from redress.plans.stages import StagedRun
from redress.queries import curation_sql
from redress.sources import schemas
from redress.sources.features import feature_table
from redress.sources.parquet import read_parquet, read_table
from redress.sources.stored import AppendOnlyTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    with_read_counter,
    make_table_df,
)

TODAY = date(2025, 1, 1)
SIX_TOKEN_TEXT = "one two three four  six"


def make_complaints_df(spark, *records):
    return make_table_df(spark, "complaints", records)


def test_validation_reports_counts_per_rule(spark, tmp_path):
    may, june = date(2020, 5, 1), date(2020, 6, 1)
    raw_df = make_complaints_df(
        spark,
        *({"complaint_id": invalid_id} for invalid_id in (None, 0, -1)),
        {"complaint_id": 1, "date_received": may, "date_resolved": date(2020, 4, 30)},
        {"complaint_id": 1, "date_received": june, "date_resolved": june},
        {"complaint_id": 2, "date_received": date(2025, 1, 2)},
        {
            "complaint_id": 3,
            "date_received": TODAY,
            "time_resolved_in_days": -3,
            "tags": "Old",
        },
        {
            "complaint_id": 4,
            "complaint": "é" * 5_001,
            "timely_response": "yes",
            "zipcode": "021XX",
        },
    )
    report = curation.write_validated(raw_df, str(tmp_path / "validated"), TODAY)
    valid_by_id = {
        row.complaint_id: row
        for row in spark.read.parquet(f"{tmp_path}/validated").collect()
    }

    assert sorted(valid_by_id) == [3, 4]
    assert (
        valid_by_id[3].time_resolved_in_days,
        valid_by_id[4].time_resolved_in_days,
    ) == (0, None)
    assert (
        len(valid_by_id[4].complaint),
        valid_by_id[4].timely_response,
        valid_by_id[4].tags,
    ) == (5_000, None, "None")
    assert report["dropped"] == {
        "bad_id": 3,
        "repeated_id": 1,
        "future_receipt": 1,
        "resolved_before_received": 1,
    }
    assert (
        report["rows_in"] - sum(report["dropped"].values()) == report["rows_out"] == 2
    )
    change_counts = {rule: n for rule, n in report["changed"].items() if n}
    assert change_counts == {
        "missing_tags": 4,
        "negative_days": 1,
        "long_text": 1,
        "bad_timely": 1,
    }
    triggered_warnings = {rule for rule, n in report["warnings"].items() if n}
    assert triggered_warnings == {"non_ascii_text", "bad_zipcode"}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
@pytest.mark.parametrize(
    ("ids", "n_bad", "n_repeated", "kept"),
    [
        ([], 0, 0, []),
        ([None, None, 0, 0], 4, 0, []),
        ([None, None, -1, 7, 7, 7, 8], 3, 2, [7, 8]),
    ],
)
def test_validation_handles_null_ids_duplicate_ids_and_empty_input(
    spark, tmp_path, monkeypatch, broadcast_bytes, ids, n_bad, n_repeated, kept
):
    monkeypatch.setattr(
        "redress.operators.partitioning.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    make_complaints_df(spark, *({"complaint_id": n} for n in ids)).write.parquet(
        f"{tmp_path}/raw"
    )
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    report = curation.write_validated(raw_df, f"{tmp_path}/validated", TODAY)

    assert (
        sorted(
            collect_column(spark.read.parquet(f"{tmp_path}/validated"), "complaint_id")
        )
        == kept
    )
    assert (report["rows_in"], report["rows_out"]) == (len(ids), len(kept))
    assert (report["dropped"]["bad_id"], report["dropped"]["repeated_id"]) == (
        n_bad,
        n_repeated,
    )
    assert report["changed"]["missing_tags"] == len(ids) - n_bad
    violation_counts = quality.count_rule_violations(raw_df, TODAY).collect()
    assert sorted(
        quality.count_rule_violations(raw_df, TODAY, n_repeated).collect()
    ) == sorted(violation_counts)


def test_daily_run_avoids_extra_scans_for_row_counts(
    spark, odd_dir, tmp_path, monkeypatch
):
    raw_df = read_table(spark, odd_dir, "complaints")
    instrumented_df, raw_read_counter = with_read_counter(raw_df, "complaint_id")
    original_read = StagedRun.read
    validated_read_counters = []

    def read_stage_with_counter(run, name):
        if name != "validated":
            return original_read(run, name)
        df, counter = with_read_counter(original_read(run, name), "complaint_id")
        validated_read_counters.append(counter)
        return df

    monkeypatch.setattr(curation, "read_parquet", lambda *_: instrumented_df)
    monkeypatch.setattr(StagedRun, "read", read_stage_with_counter)
    curation.curate(
        spark, f"{odd_dir}/complaints.parquet", str(tmp_path), TODAY, odd_dir
    )
    reports = json.loads((tmp_path / "reports/run.json").read_text())["stages"]

    n_validated = spark.read.parquet(f"{tmp_path}/validated").count()
    assert raw_read_counter.value == 4 * raw_df.count()
    assert sum(counter.value for counter in validated_read_counters) == 2 * n_validated
    assert reports["quality"] == dict(
        quality.count_rule_violations(raw_df, TODAY).collect()
    )
    assert reports["filtered"]["rows_in"] == n_validated


def test_empty_export_produces_empty_curated_table(spark, small_dir, tmp_path):
    make_complaints_df(spark).write.parquet(f"{tmp_path}/export")
    curated_df = curation.curate(
        spark, f"{tmp_path}/export", f"{tmp_path}/out", TODAY, small_dir
    )
    assert (
        curated_df.isEmpty() and spark.read.parquet(f"{tmp_path}/out/profile").isEmpty()
    )


def test_missing_tags_are_filled_before_deduplication(spark):
    raw_df = make_complaints_df(
        spark, {"complaint_id": 1, "tags": "Older"}, {"complaint_id": 1}
    )
    assert collect_column(validation.validate(raw_df, TODAY), "tags") == ["None"]


def test_text_length_limits_are_exclusive(spark):
    raw_df = make_complaints_df(
        spark, *({"complaint": "a" * length} for length in (9, 10, 5_000, 5_001))
    )
    counts = dict(quality.count_rule_violations(raw_df, TODAY).collect())
    assert (len(counts), counts["short_text"], counts["long_text"]) == (16, 1, 1)


@pytest.mark.parametrize("max_inline_terms", [0, 100])
def test_filtering_reports_row_counts_after_each_filter(
    spark, lexicon, tmp_path, monkeypatch, max_inline_terms
):
    monkeypatch.setattr("redress.operators.lexicon.MAX_INLINE_TERMS", max_inline_terms)
    texts = ["the " * 6, "शिकायत " * 6, "une " * 6, "the end"]
    base_row = {"complaint_hindi": SIX_TOKEN_TEXT, "date_received": date(2020, 1, 1)}
    df = make_complaints_df(spark, *({**base_row, "complaint": text} for text in texts))
    report = curation.write_filtered(df, f"{tmp_path}/filtered", lexicon)
    assert report == {"rows_in": 4, "rows_eligible": 3, "rows_out": 2}
    assert (
        sorted(collect_column(spark.read.parquet(f"{tmp_path}/filtered"), "complaint"))
        == texts[:2]
    )


def test_deduplication_does_not_fall_back_when_retained_row_is_unlabeled(spark):
    fields = ("complaint_id", "product", "complaint", "department")
    records = [(2, "A", "Fee", "d"), (1, "A", "FEE", "d"), (3, "B", "fee", "d")]
    records += [(4, "A", "late", None), (5, "A", "late", "d")]
    df = make_complaints_df(spark, *(dict(zip(fields, record)) for record in records))
    result_df = duplicates.drop_incomplete(duplicates.deduplicate_by_text(df))
    assert sorted(collect_column(result_df, "complaint_id")) == [1, 3]


def test_synonyms_map_to_smallest_label_without_chaining(spark):
    entries = [("b", ["x"]), ("a", ["x", "x"]), ("c", ["a"])]
    catalog_df = make_table_df(
        spark,
        "label_catalog",
        [
            {"target": "product", "label": label, "synonyms": synonyms}
            for label, synonyms in entries
        ],
    )
    products = ["X", "x ", "Unknown", "Other Financial Service", None]
    df = make_complaints_df(spark, *({"product": product} for product in products))
    assert sorted(collect_column(labels.standardize(df, catalog_df), "product")) == [
        "a",
        "unknown",
        "x ",
    ]


def test_failed_run_publishes_nothing_and_resumes(
    spark, small_dir, tmp_path, monkeypatch
):
    def run():
        export_path = f"{small_dir}/complaints.parquet"
        return curation.curate(spark, export_path, str(tmp_path), TODAY, small_dir)

    def fail(*_):
        raise OSError("disk gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(curation, "write_curated", fail)
        run()
    assert not (tmp_path / "curated").exists()
    assert json.loads((tmp_path / "reports/run.json").read_text())["status"] == "failed"

    for completed_writer in ("write_validated", "write_filtered", "write_profile"):
        monkeypatch.setattr(curation, completed_writer, fail)
    curated_df = run()
    assert_matches_sql(curated_df, small_dir, curation_sql.CURATED_COMPLAINTS)
    report = json.loads((tmp_path / "reports/run.json").read_text())
    assert report["status"] == "succeeded"
    assert set(report["stages"]) == {
        "validated",
        "quality",
        "profile",
        "filtered",
        "curated",
    }
    assert report["stages"]["curated"]["rows_out"] == curated_df.count()


def test_write_failure_on_rerun_preserves_curated_table(
    spark, small_dir, tmp_path, monkeypatch
):
    def run(run_date):
        export_path = f"{small_dir}/complaints.parquet"
        return curation.curate(spark, export_path, str(tmp_path), run_date, small_dir)

    def inject_failure(df, _):
        return df.withColumn(
            "state",
            F.when(df.complaint_id % 9 == 0, F.raise_error("disk gone")).otherwise("x"),
        )

    schema = run(TODAY).schema
    monkeypatch.setattr(curation.abuse, "mask_narratives", inject_failure)
    with pytest.raises(Exception, match="disk gone"):
        run(date(2020, 1, 1))
    curated_df = read_parquet(spark, f"{tmp_path}/curated", schema)
    assert_matches_sql(curated_df, small_dir, curation_sql.CURATED_COMPLAINTS)


def test_stage_reruns_when_input_or_settings_change(spark, small_dir, tmp_path):
    export_path = tmp_path / "export.parquet"
    calls = []

    def run(settings):
        with StagedRun(
            spark, str(tmp_path / "out"), [str(export_path)], settings
        ) as staged_run:
            staged_run.stage("only", lambda _: calls.append(settings) or {})

    shutil.copyfile(f"{small_dir}/complaints.parquet", export_path)
    for settings in ("first", "first", "second"):
        run(settings)
    shutil.copyfile(f"{small_dir}/agents.parquet", export_path)
    run("second")
    assert calls == ["first", "second", "second"]


def test_load_features_appends_only_new_ids(spark, small_dir, tmp_path):
    source_df = read_table(spark, small_dir, "labeled_complaints")
    existing_df = make_table_df(
        spark, "labeled_complaints", [{"entity_id": source_df.first().entity_id}]
    )
    target = AppendOnlyTable(spark, str(tmp_path), schemas.LABELED_COMPLAINTS)
    target.seed(existing_df)
    n = source_df.count()

    assert curation.load_features(source_df, target) == {
        "offered": n,
        "added": n - 1,
        "skipped": 1,
    }
    assert curation.load_features(source_df, target) == {
        "offered": n,
        "added": 0,
        "skipped": n,
    }
    assert target.read().filter("product IS NULL").collect() == existing_df.collect()
    with pytest.raises(schemas.SchemaMismatchError):
        curation.load_features(
            source_df.withColumn("product", source_df.entity_id), target
        )


@pytest.mark.parametrize(
    ("ids", "added", "n_reads"),
    [
        ([], [], 0),
        ([1, 2, 2], [], 1),
        ([None, None], [None, None], 2),
        ([7, 7, 8], [7, 7, 8], 2),
        ([1, 1, 2, 3, None, 7], [None, 7], 2),
        ([3, 3, None, 0, 7, 7], [None, 0, 7, 7], 2),
    ],
)
def test_load_features_scans_source_once_for_ids_and_once_for_new_rows(
    spark, tmp_path, many_partitions, ids, added, n_reads
):
    def make_features_df(entity_ids):
        return make_table_df(
            spark, "labeled_complaints", ({"entity_id": n} for n in entity_ids)
        )

    target = feature_table(spark, str(tmp_path))
    target.seed(make_features_df([1, 2, 3, None]))
    source_df, read_counter = with_read_counter(make_features_df(ids), "entity_id")
    report = curation.load_features(source_df, target)

    assert report == {
        "offered": len(ids),
        "added": len(added),
        "skipped": len(ids) - len(added),
    }
    assert_same_rows(
        target.read_last().select("entity_id").collect(), [(n,) for n in added]
    )
    assert target.read().count() == 4 + len(added)
    assert read_counter.value == n_reads * len(ids)


def test_restarted_backfill_translates_each_text_once(spark, tmp_path):
    texts = [f"text {n}" for n in range(12)]
    df = make_complaints_df(
        spark, *({"complaint": text} for text in texts * 3 + ["text\t 0"])
    )
    call_log_path = tmp_path / "calls.txt"
    output_dir = str(tmp_path / "out")

    def make_translator_factory(is_flaky: bool):
        def translate(batch):
            if (
                is_flaky
                and Path(output_dir, "translations/version=0/_commit.json").exists()
            ):
                raise ConnectionError("translator went away")
            with call_log_path.open("a") as log:
                log.write("".join(f"{text}\n" for text in batch))
            return [text.upper() for text in batch]

        return lambda: translate

    with pytest.raises(Exception, match="translator went away"):
        translation.backfill(
            df, output_dir, make_translator_factory(is_flaky=True), texts_per_commit=6
        )
    assert 0 < len(call_log_path.read_text().splitlines()) < len(texts)

    backfilled_df = translation.backfill(
        df, output_dir, make_translator_factory(is_flaky=False), texts_per_commit=6
    )
    assert sorted(call_log_path.read_text().splitlines()) == sorted(texts)
    expected = [text.upper() for text in texts * 3 + ["text 0"]]
    assert sorted(collect_column(backfilled_df, "complaint_hindi")) == sorted(expected)
