"""Model registry that tracks the active model for each target."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import utc_now
from redress.operators.labels import TARGETS
from redress.sources.files import qualify_path
from redress.sources.schemas import DOUBLE, INT, STRING, TIMESTAMP, build_schema
from redress.sources.stored import AppendOnlyTable

REGISTRY_SCHEMA = build_schema(
    target=STRING,
    model_version=INT,
    model_name=STRING,
    candidate=INT,
    model_path=STRING,
    f1_score=DOUBLE,
    registered_at=TIMESTAMP,
)


class Registry:
    """History of promoted models, with one table per target. The latest entry is the active one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def history(self, target: str) -> DataFrame:
        """Return all registry entries for a target."""
        return self._table(target).read()

    def current(self, target: str) -> Row | None:
        """Return the active model's entry, or ``None`` if no model is registered."""
        return self.history(target).orderBy(F.desc("model_version")).first()

    def model_paths(self, targets: Sequence[str] = TARGETS) -> dict[str, str]:
        """Return the active model path for each target, in the format ``Router.load`` expects."""
        entries = {target: self.current(target) for target in targets}
        if missing_targets := [
            target for target, entry in entries.items() if entry is None
        ]:
            raise LookupError(
                f"{self.folder} lists no model for {', '.join(missing_targets)}"
            )
        return {target: entry.model_path for target, entry in entries.items()}

    def register(
        self,
        target: str,
        name: str,
        f1_score: float,
        path: str | None = None,
        candidate: int | None = None,
    ) -> None:
        """Register a model as active, unless it already is. External models have no ``path``."""
        table = self._table(target)
        model_path = qualify_path(self.spark, path) if path else None
        entry = {"model_name": name, "model_path": model_path, "f1_score": f1_score}
        current = self.current(target) if table.n_versions() else None
        if current is None or any(
            current[column] != value for column, value in entry.items()
        ):
            entry |= {
                "model_version": table.n_versions() + 1,
                "registered_at": utc_now(),
            }
            table.append_record(target=target, candidate=candidate, **entry)

    def _table(self, target: str) -> AppendOnlyTable:
        path = f"{self.folder}/{quote(target, safe='')}-models"
        return AppendOnlyTable(self.spark, path, REGISTRY_SCHEMA)
