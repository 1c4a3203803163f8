"""Streaming ingestion of export files into the validated complaints table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.operators import validation
from redress.session import run_concurrently
from redress.sources import schemas
from redress.sources.stored import KeyedTable
from redress.sources.workspace import checkpoint
from redress.streaming.job import StreamingJob


class ComplaintIngest(StreamingJob):
    """Merges incoming complaints incrementally, with the same result as a full batch validation.

    ``versions`` holds the deduplicated raw record for each ID, even if it fails a date rule,
    because later versions must be compared against it. This state is kept in tables because the
    state store would otherwise have to hold every complaint narrative.
    """

    is_stateful = False

    def __init__(
        self, spark: SparkSession, folder: str, run_date: date | None = None
    ) -> None:
        """If ``run_date`` is omitted, each batch is validated against its processing date."""
        super().__init__(spark, folder)
        self._run_date = run_date
        self._versions = self._table("versions", schemas.COMPLAINTS)
        self._validated = self._table("validated", schemas.VALIDATED_COMPLAINTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert or delete the stored row for each complaint ID in the batch."""
        ids_df = (
            batch_df.select("complaint_id").filter(F.col("complaint_id") > 0).distinct()
        )
        candidates_df = batch_df.unionByName(self._versions.look_up(ids_df))
        deduplicated_df = checkpoint(validation.deduplicate_by_id(candidates_df))
        valid_df = validation.enforce_row_rules(
            deduplicated_df, self._run_date or date.today()
        )
        run_concurrently(
            self.spark,
            lambda: self._versions.merge(deduplicated_df, batch_id),
            lambda: self._validated.merge(valid_df, batch_id, keys=deduplicated_df),
        )

    def result(self) -> DataFrame:
        """Return the validated complaints."""
        return self._validated.read()

    def _table(self, name: str, schema: StructType) -> KeyedTable:
        key = "complaint_id"
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, [key], span=key)
