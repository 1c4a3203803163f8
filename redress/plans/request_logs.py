"""Prediction, drift and service logs that assign consecutive ids to new entries."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.operators.intake import DRIFTED
from redress.operators.language import ENGLISH, HINDI
from redress.operators.numbering import with_row_number
from redress.operators.service import triage_events
from redress.session import map_concurrently
from redress.sources import schemas
from redress.sources.parquet import read_table
from redress.sources.stored import AppendOnlyTable

# The id assigned to the first row appended to an empty log.
FIRST_ENTITY_ID = 9_641_756

TEXT_COLUMNS = {ENGLISH: "abuse_free_complaint", HINDI: "abuse_free_complaint_hindi"}

SERVICE_EVENTS_SCHEMA = schemas.extend_schema(
    schemas.SERVICE_LOGS,
    max_cosine_similarity=schemas.DOUBLE,
    most_similar_ref_id=schemas.LONG,
)


class RequestLog:
    """An append-only log of the entries that ``build_entries`` derives from triage outcomes.

    The schema's first column is the id, and every new entry also stores its ``request_id``. Each
    append commits its rows and their maximum id atomically, so an interrupted append never causes
    skipped or duplicate ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        build_entries: Callable[[DataFrame], DataFrame],
    ) -> None:
        table_schema = schemas.extend_schema(schema, request_id=schemas.LONG)
        self.table = AppendOnlyTable(spark, path, table_schema, span="request_id")
        self._id = schema.names[0]
        self._entries_of = build_entries

    def read(self) -> DataFrame:
        """Return all log rows. Seeded rows have a null ``request_id``."""
        return self.table.read()

    def seed(self, seed_df: DataFrame) -> None:
        """Initialize the log with the rows of an earlier log, unless it already exists."""
        self.table.seed(seed_df.to(self.table.schema), max_id=F.max(self._id))

    def append(self, outcomes: DataFrame, batch_id: int | None = None) -> int:
        """Append the outcomes in arrival order and return the number of rows added.

        Already logged requests are skipped. The lookup reads only folders whose request id ranges
        overlap the new ids. Streaming callers deduplicate upstream and pass a ``batch_id``, so
        their requests are checked only up to the highest request id logged by a batch job.
        """
        if self.table.has_batch(batch_id):
            return 0
        totals, new_entries = self.table.latest()["totals"], self._entries_of(outcomes)
        high_water_marks = {"max_id": F.max(self._id)}
        if batch_id is None:
            new_entries = self.table.missing(new_entries, ["request_id"])
            high_water_marks["max_batch_request"] = F.max("request_id")
        elif "max_batch_request" in totals:
            above_batch_max = F.col("request_id") > totals["max_batch_request"]
            earlier_entries = self.table.missing(
                new_entries.filter(~above_batch_max), ["request_id"]
            )
            new_entries = new_entries.filter(above_batch_max).unionByName(
                earlier_entries
            )

        sort_columns = [
            name
            for name in ("received_at", "request_id", "event_no")
            if name in new_entries.columns
        ]
        first_id = totals.get("max_id", FIRST_ENTITY_ID - 1) + 1
        numbered = with_row_number(new_entries, sort_columns, self._id, first_id)
        if numbered.isEmpty():
            return 0
        output_df = numbered.withColumn("ts", F.col("received_at")).to(
            self.table.schema
        )
        return self.table.append(output_df, batch_id, **high_water_marks)


def _make_entry_builder(condition: Column) -> Callable[[DataFrame], DataFrame]:
    text_exprs = {
        column: F.when(F.col("lang") == lang, F.col("processed_text"))
        for lang, column in TEXT_COLUMNS.items()
    }
    return (
        lambda outcomes: outcomes.filter(condition)
        .withColumns(text_exprs)
        .drop("processed_text")
    )


def prediction_log(spark: SparkSession, folder: str) -> RequestLog:
    """Open the log of accepted requests in ``folder``."""
    build_entries = _make_entry_builder(F.col("error_code").isNull())
    return RequestLog(
        spark, f"{folder}/prediction_log", schemas.PREDICTION_LOG, build_entries
    )


def drift_log(spark: SparkSession, folder: str) -> RequestLog:
    """Open the log of drifted requests in ``folder``."""
    build_entries = _make_entry_builder(F.col("error_code") == DRIFTED)
    return RequestLog(spark, f"{folder}/drift_log", schemas.DRIFT_LOG, build_entries)


def open_service_log(spark: SparkSession, folder: str) -> RequestLog:
    """Open the service event log in ``folder``, which feeds the dashboards."""
    return RequestLog(
        spark, f"{folder}/service_logs", SERVICE_EVENTS_SCHEMA, triage_events
    )


def both_logs(spark: SparkSession, folder: str) -> dict[str, RequestLog]:
    """Return the prediction and drift logs in ``folder``, keyed by table name."""
    return {
        "prediction_log": prediction_log(spark, folder),
        "drift_log": drift_log(spark, folder),
    }


def all_logs(spark: SparkSession, folder: str) -> dict[str, RequestLog]:
    """Return the prediction, drift and service logs in ``folder``, keyed by table name."""
    return {**both_logs(spark, folder), "service_logs": open_service_log(spark, folder)}


def seed_logs(
    spark: SparkSession, data_dir: str, logs: Mapping[str, RequestLog]
) -> None:
    """Initialize each log that does not exist yet from the same-named table in ``data_dir``."""
    map_concurrently(
        spark, lambda name: logs[name].seed(read_table(spark, data_dir, name)), logs
    )
