"""Tests that streaming jobs match batch results across micro-batches, restarts and replays."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from redress.plans import schema_checks
from redress.queries import curation_sql, drift_sql, intake_sql, profiling_sql
from redress.sources.parquet import read_parquet, read_table, stream_parquet
from redress.sources.schemas import TABLES, VALIDATED_COMPLAINTS
from redress.streaming.ingest import ComplaintIngest
from redress.streaming.job import StreamingJob
from redress.streaming.monitors import (
    UnseenCategoryMonitor,
    DriftMonitor,
    OutcomeCounter,
)
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    read_records,
)

TODAY = date(2025, 1, 1)


class LandingDirectory:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, spark, tmp_path: Path, table_name: str):
        self.folder = tmp_path / "inbox"
        self.table = table_name
        self.folder.mkdir()
        self.stream = stream_parquet(
            spark, str(self.folder), TABLES[table_name], files_per_batch=1
        )

    def deliver(self, records: list[dict]) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, records), self.folder / file_name)


def run_with_crash_before_commit(
    spark, tmp_path, data_dir, table_name, job_factory: Callable[[str], StreamingJob]
):
    """Stream a table as three files, restarting after a crash between a batch's write and commit."""
    landing_dir = LandingDirectory(spark, tmp_path, table_name)
    records = read_records(data_dir, table_name)
    landing_dir.deliver(records[0::3])
    landing_dir.deliver(records[1::3])
    failing_job = job_factory(f"{tmp_path}/job")
    original_store = failing_job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    failing_job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(landing_dir.stream)

    landing_dir.deliver(records[2::3])
    restarted_job = job_factory(f"{tmp_path}/job")
    restarted_job.catch_up(landing_dir.stream)
    return restarted_job


def test_streaming_ingest_matches_batch_validation(spark, tmp_path, odd_dir):
    job = run_with_crash_before_commit(
        spark,
        tmp_path,
        odd_dir,
        "complaints",
        lambda output_dir: ComplaintIngest(spark, output_dir, TODAY),
    )
    assert_matches_sql(job.result(), odd_dir, curation_sql.VALIDATED_COMPLAINTS)
    validated_df = read_parquet(spark, f"{job.folder}/validated", VALIDATED_COMPLAINTS)
    assert_same_rows(validated_df.collect(), job.result().collect())


def test_top_ranked_version_with_invalid_dates_excludes_id_until_superseded(
    spark, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path, "complaints")
    job = ComplaintIngest(spark, f"{tmp_path}/job", TODAY)

    def ingest_and_get_received_days(day, resolved=None):
        received = date(2020, 1, day)
        landing_dir.deliver(
            [{"complaint_id": 1, "date_received": received, "date_resolved": resolved}]
        )
        return [
            stored_date.day
            for stored_date in collect_column(
                job.catch_up(landing_dir.stream), "date_received"
            )
        ]

    assert ingest_and_get_received_days(20) == [20]
    assert ingest_and_get_received_days(10, resolved=date(2019, 1, 1)) == []
    assert ingest_and_get_received_days(15) == []
    assert ingest_and_get_received_days(5) == [5]


def test_drift_monitor_does_not_double_count_replayed_batch(spark, tmp_path, odd_dir):
    job = run_with_crash_before_commit(
        spark,
        tmp_path,
        odd_dir,
        "drift_log",
        lambda output_dir: DriftMonitor(spark, output_dir),
    )
    assert_matches_sql(job.result(), odd_dir, drift_sql.DRIFT_LOG_STATUS)
    assert job.history.read().count() == 3


def test_retrain_flag_is_set_at_sixth_drift_record(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path, "drift_log")
    monitor = DriftMonitor(spark, f"{tmp_path}/job")
    assert monitor.catch_up(landing_dir.stream).collect() == [(0, 0, 0, None, False)]
    for n_new_records, is_due in ((5, False), (1, True)):
        landing_dir.deliver([{"entity_id": 1}] * n_new_records)
        assert monitor.catch_up(landing_dir.stream).first().retrain_due == is_due


def test_hourly_counts_include_late_events_and_skip_duplicates(
    spark, tmp_path, odd_dir
):
    job = run_with_crash_before_commit(
        spark,
        tmp_path,
        odd_dir,
        "service_logs",
        lambda output_dir: OutcomeCounter(spark, output_dir),
    )
    assert_matches_sql(job.result(), odd_dir, intake_sql.HOURLY_OUTCOMES)


def test_watermark_evicts_deduplication_state_without_dropping_late_events(
    spark, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path, "service_logs")
    counter = OutcomeCounter(spark, f"{tmp_path}/job", remember_for="1 millisecond")
    for log_id, year in enumerate([2024, 2001, 2024]):
        event = {
            "log_id": log_id,
            "ts": datetime(year, 1, 1),
            "event_type": "A",
            "event_count": 1,
        }
        landing_dir.deliver([event, event])
    query = counter.start(landing_dir.stream)
    query.awaitTermination()

    counts_by_year = {
        row.window_start.year: row.n_events for row in counter.result().collect()
    }
    assert counts_by_year == {2024: 2, 2001: 1}
    state_row_counts = {
        operator.operatorName: operator.numRowsTotal
        for operator in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupeWithinWatermark"] == 1
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "spark.sql.streaming.stateStore.providerClass" not in spark.conf.getAll


def test_each_unexpected_value_raises_one_alert(spark, tmp_path, odd_dir):
    baseline_df = read_table(spark, odd_dir, "complaints").filter(
        "date_received < DATE '2023-01-01'"
    )
    schema_checks.freeze(baseline_df, f"{tmp_path}/schema")
    columns = schema_checks.CATEGORY_COLUMNS
    expectations = schema_checks.load_expectations(spark, f"{tmp_path}/schema", columns)
    job = run_with_crash_before_commit(
        spark,
        tmp_path,
        odd_dir,
        "complaints",
        lambda output_dir: UnseenCategoryMonitor(spark, output_dir, expectations),
    )
    assert_matches_sql(job.result(), odd_dir, profiling_sql.UNEXPECTED_VALUES)
    keys = ["column_name", "unexpected_value"]
    assert_same_rows(
        job.alerts.read().select(keys).collect(), job.result().select(keys).collect()
    )


def test_stream_parquet_reads_single_file_with_glob_characters_in_name(spark, tmp_path):
    path = tmp_path / "log [a], b.parquet"
    pq.write_table(make_arrow_table("drift_log", [{"entity_id": 1}]), path)
    stream_df = stream_parquet(spark, str(path), TABLES["drift_log"])
    assert (
        DriftMonitor(spark, f"{tmp_path}/job").catch_up(stream_df).first().n_drift == 1
    )
