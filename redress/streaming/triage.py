"""Streaming triage of intake requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models.router import Router
from redress.operators import intake
from redress.plans.request_logs import all_logs, both_logs
from redress.plans.triage import OUTCOME_SCHEMA, Screening, decide
from redress.session import map_concurrently
from redress.sources.stored import AppendOnlyTable
from redress.streaming.job import StreamingJob


class StreamingTriage(StreamingJob):
    """Writes one outcome and at most one log entry per request, even with duplicate deliveries."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        screening: Screening,
        router: Router,
        remember_for: str | None = None,
        with_events: bool = False,
    ) -> None:
        """Set ``with_events`` to write the service log as well as the prediction and drift logs."""
        super().__init__(spark, folder)
        self.logs = (all_logs if with_events else both_logs)(spark, folder)
        self._outcomes = AppendOnlyTable(spark, f"{folder}/outcomes", OUTCOME_SCHEMA)
        self._screening = screening
        self._router = router
        self._remember_for = remember_for

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate requests, which can be redelivered days later."""
        return intake.without_redeliveries(stream_df, self._remember_for)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the outcomes, then log from the committed rows so replays do not recompute them."""
        if not self._outcomes.has_batch(batch_id):
            self._outcomes.append(
                decide(batch_df, self._screening, self._router), batch_id
            )
        outcomes_df = self._outcomes.read_last()
        map_concurrently(
            self.spark,
            lambda log: log.append(outcomes_df, batch_id),
            self.logs.values(),
        )

    def result(self) -> DataFrame:
        """Return all outcomes with the log name (``logged_in``) and ``entity_id`` of any log entry."""
        log_dfs = (
            log.read().select("request_id", F.lit(name).alias("logged_in"), "entity_id")
            for name, log in both_logs(self.spark, self.folder).items()
        )
        return self._outcomes.read().join(
            reduce(DataFrame.union, log_dfs), "request_id", "left"
        )
