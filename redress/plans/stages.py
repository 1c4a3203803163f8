"""Run a job in stages so that it can resume after an interruption."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from redress.sources.files import find_document, fingerprint, write_json
from redress.sources.stored import read_stored_table

logger = logging.getLogger(__name__)


def compute_fingerprint(
    spark: SparkSession, input_paths: Sequence[str], settings: object
) -> str:
    """Return a short hash that changes with the input files or the ``repr`` of the settings."""
    hash_input = f"{fingerprint(spark, input_paths)} {settings!r}"
    return hashlib.sha256(hash_input.encode()).hexdigest()[:16]


def publish_report(spark: SparkSession, folder: str, name: str, report: dict) -> None:
    """Log a report and write it to ``reports/<name>.json`` in the job's folder."""
    logger.info("%s: %s", name, report)
    write_json(spark, f"{folder}/reports/{name}.json", report)


class StagedRun:
    """A resumable job run with one output subfolder and one report per stage.

    A stage is skipped if its report shows that it completed with the same input files and settings.
    Exiting the ``with`` block writes the run's outcome to ``reports/run.json``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_paths: Sequence[str],
        settings: object,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.reports: dict[str, dict] = {}
        self.signature = compute_fingerprint(spark, input_paths, settings)

    def __enter__(self) -> "StagedRun":
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        failure = {"status": "failed", "error": f"{type(error).__name__}: {error}"}
        outcome = failure if error else {"status": "succeeded"}
        publish_report(
            self.spark, self.folder, "run", {**outcome, "stages": self.reports}
        )

    def path(self, name: str) -> str:
        """Return a stage's output path."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a stage's output as a published table, falling back to plain Parquet."""
        published = read_stored_table(self.spark, self.path(name))
        return (
            self.spark.read.parquet(self.path(name)) if published is None else published
        )

    def stage(self, name: str, stage_fn: Callable[[str], dict]) -> dict:
        """Call ``stage_fn`` with the stage's path, unless already complete; return its report."""
        state = find_document(self.spark, f"{self.folder}/reports/{name}.json") or {}
        if state.get("finished_on") != self.signature:
            # Invalidate the old report first so partially overwritten output never looks complete.
            write_json(self.spark, f"{self.folder}/reports/{name}.json", {})
            state = {"report": stage_fn(self.path(name)), "finished_on": self.signature}
            publish_report(self.spark, self.folder, name, state)
        self.reports[name] = state["report"]
        return state["report"]
