"""Base class for streaming jobs with an output directory, a checkpoint and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from redress.session import STATE_STORE_SETTINGS
from redress.sources.workspace import checkpoint


class StreamingJob(ABC):
    """Maintains output tables in ``folder``, along with the checkpoint used to resume on restart."""

    output_mode = "append"
    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables. Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a ``trigger_interval`` such as ``1 minute``, the query polls for new files. Otherwise
        it processes the available files and stops. The state store is RocksDB unless the session
        configures another provider.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_whole)
            .trigger(**trigger)
        )
        # The query copies the config on start, so the caller's session can be restored afterwards.
        conf = stream_df.sparkSession.conf
        temporary_keys = STATE_STORE_SETTINGS.keys() - conf.getAll.keys()
        try:
            for key in temporary_keys:
                conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in temporary_keys:
                conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available files and return ``result()``."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_whole(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.is_stateful:
            # State is committed as the batch is computed, so fully materialize it even on replay.
            batch_df = checkpoint(
                batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
            )
        self.store(batch_df, batch_id)
