"""Streaming aggregations over the drift log, the service log and incoming complaints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from redress.operators import drift, frozen_schema, service
from redress.session import run_concurrently
from redress.sources.schemas import (
    BOOLEAN,
    DATE,
    DRIFT_LOG,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from redress.sources.stored import AppendOnlyTable, KeyedTable
from redress.streaming.job import StreamingJob

DRIFT_STATUS_SCHEMA = build_schema(
    n_drift=LONG, n_english=LONG, n_hindi=LONG, latest_ts=TIMESTAMP, retrain_due=BOOLEAN
)

HOURLY_COUNT_SCHEMA = build_schema(
    window_start=TIMESTAMP, outcome=STRING, n_events=LONG
)

UNEXPECTED_VALUE_SCHEMA = build_schema(
    column_name=STRING,
    unexpected_value=STRING,
    n_rows=LONG,
    first_received=DATE,
    last_received=DATE,
)


class DriftMonitor(StreamingJob):
    """Publishes the number of drift records, and whether retraining is due, after every batch."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retrain_threshold: int = drift.RETRAIN_AFTER,
    ) -> None:
        super().__init__(spark, folder)
        self.history = AppendOnlyTable(spark, f"{folder}/status", DRIFT_STATUS_SCHEMA)
        self._retrain_after = retrain_threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Compute running counts of drift records."""
        return drift.log_status(stream_df, self._retrain_after)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the new status to the history table."""
        self.history.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the latest status, or the status of an empty log before the first batch."""
        if self.history.n_versions():
            return self.history.read_last()
        return self.transform(self.spark.createDataFrame([], DRIFT_LOG))


class OutcomeCounter(StreamingJob):
    """Maintains the service's hourly outcome counts, writing only those changed by each batch."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, remember_for: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._remember_for = remember_for
        keys = ["window_start", "outcome"]
        self._counts = KeyedTable(
            spark, f"{folder}/hourly_counts", HOURLY_COUNT_SCHEMA, keys
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count distinct log entries per hour and outcome."""
        return service.count_hourly_outcomes(stream_df, self._remember_for)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts."""
        self._counts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the hourly counts."""
        return self._counts.read()


class UnseenCategoryMonitor(StreamingJob):
    """Counts categorical values that are not in the frozen schema and alerts once per value."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expectations: Sequence[frozen_schema.Expectation],
    ) -> None:
        super().__init__(spark, folder)
        keys = ["column_name", "unexpected_value"]
        schema = UNEXPECTED_VALUE_SCHEMA
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", schema)
        self._values = KeyedTable(spark, f"{folder}/values", schema, keys)
        self._expected = expectations

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Count rows for each value outside its column's expected domain."""
        return frozen_schema.find_unexpected_values(stream_df, self._expected)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts and append an alert for each newly seen value."""
        new_values_df = self.alerts.missing(batch_df, self._values.keys)
        run_concurrently(
            self.spark,
            lambda: self._values.merge(batch_df, batch_id),
            lambda: self.alerts.append(new_values_df, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the unexpected values and their counts."""
        return self._values.read()
