"""Versioned Parquet sinks with atomic commits and a write cost proportional to the change.

Each change is written to its own directory and becomes visible once the commit marker exists in
``version=N``, so an interrupted job can be restarted safely. A marker lists all active directories,
so readers only need the latest one. Recent directories are periodically compacted to keep that list
short. Committed directories are never renamed or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redress.sources.counters import ObservedCounters
from redress.sources.files import claim_output_dir, find_document, is_file, write_json
from redress.sources.schemas import BOOLEAN, LONG, extend_schema, require_schema

# Compact the most recent directories once there are at least this many and their combined row
# count is at least twice that of the oldest among them.
FOLDERS_PER_MERGE = 8


class _VersionedTable:
    """Base class for Parquet tables versioned by commit markers.

    ``span`` names an integer column whose min and max are tracked per directory for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        span: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys: list[str] = []
        self._span = span
        self._stored_schema = schema
        self._partitions: Mapping[str, str] = {}
        self._mark = {"version": -1, "batch_id": None, "totals": {}, "parts": []}

    def latest(self) -> dict:
        """Return the latest commit marker, found by exponential search. Versions start at 0."""
        step, is_doubling = 1, True
        while step:
            marker = find_document(
                self.spark, _commit_marker_path(self.path, self._mark["version"] + step)
            )
            self._mark = marker or self._mark
            is_doubling = is_doubling and marker is not None
            step = step * 2 if is_doubling else step // 2
        return self._mark

    def n_versions(self) -> int:
        """Return the number of committed versions."""
        return self.latest()["version"] + 1

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        last_batch_id = self.latest()["batch_id"]
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def superseded_folders(self, since_version: int = 0) -> list[str]:
        """List directories whose Parquet files are no longer used, for a retention job to expire."""
        versions = range(since_version, self.n_versions())
        markers = (
            find_document(self.spark, _commit_marker_path(self.path, version))
            for version in versions
        )
        written_dirs = {
            part["folder"] for marker in markers for part in marker["parts"]
        }
        active_dirs = {part["folder"] for part in self._mark["parts"]}
        return [
            f"{self.path}/{folder}" for folder in sorted(written_dirs - active_dirs)
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        require_schema(df.schema, self.schema, f"the data offered to {self.path}")
        return df.select(self.schema.names)

    def _record(self, values: dict) -> DataFrame:
        fields = self._stored_schema
        columns = [
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields
        ]
        return self.spark.range(1, numPartitions=1).select(columns)

    def _read(self, parts: Iterable[dict]) -> DataFrame:
        paths = [f"{self.path}/{part['folder']}" for part in parts]
        reader = self.spark.read.schema(self._stored_schema)
        if not paths:
            return self._record({}).limit(0)
        if self._partitions:
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _parts_around(self, df: DataFrame, bounds: tuple | None = None) -> list[dict]:
        """Return the parts whose ``span`` column range may overlap that of ``df``."""
        parts = self.latest()["parts"]
        if self._span not in df.columns:
            return parts
        parts = [part for part in parts if part.get("low", 0) is not None]
        if not parts:
            return []
        low, high = bounds or df.agg(F.min(self._span), F.max(self._span)).first()
        if low is None:
            return []
        return [
            p for p in parts if p.get("low", high) <= high and p.get("high", low) >= low
        ]

    def _merge_parts(self, parts: list[dict]) -> DataFrame:
        return self._read(parts)

    def _compacted_parts(self) -> list[dict]:
        """Return the active parts, compacting the most recent if enough are of similar size."""
        parts = self._mark["parts"]
        for start in range(len(parts) - FOLDERS_PER_MERGE + 1):
            if 2 * parts[start]["n_rows"] <= sum(
                part["n_rows"] for part in parts[start:]
            ):
                compacted_df = self._merge_parts(parts[start:]).hint("rebalance")
                return [
                    *parts[:start],
                    self._write(compacted_df, f"_merged/{uuid.uuid4().hex}"),
                ]
        return parts

    def _write(
        self, df: DataFrame, folder: str, mode: str = "error", **totals: Column
    ) -> dict:
        counters = ObservedCounters()
        totals = {"n_rows": F.count("*"), **totals}
        if self._span:
            totals |= {"low": F.min(self._span), "high": F.max(self._span)}
        output_df = df.withColumns(
            {name: F.expr(sql) for name, sql in self._partitions.items()}
        )
        writer = (
            counters.watch(output_df, **totals)
            .write.mode(mode)
            .partitionBy(*self._partitions)
        )
        writer.parquet(f"{self.path}/{folder}")
        return {"folder": folder, **counters.values()}

    def _next_version(self) -> int:
        if not self.n_versions():
            claim_output_dir(self.spark, self.path)
        return self._mark["version"] + 1

    def _commit(self, parts: list[dict], batch_id: int | None, totals: dict) -> None:
        marker = {
            "version": self._mark["version"] + 1,
            "batch_id": self._mark["batch_id"] if batch_id is None else batch_id,
            "totals": totals,
            "parts": [part for part in parts if part["n_rows"]],
            "keys": self.keys,
            "partitions": dict(self._partitions),
            "schema": self.schema.jsonValue(),
        }
        write_json(
            self.spark, _commit_marker_path(self.path, marker["version"]), marker
        )


class AppendOnlyTable(_VersionedTable):
    """A table that supports appends and full overwrites, but no row-level updates.

    ``partitions`` maps each partition column to the SQL expression that computes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        span: str | None = None,
        partitions: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, path, schema, span)
        self._partitions = partitions or {}

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self.read_with_partitions().select(self.schema.names)

    def read_with_partitions(self) -> DataFrame:
        """Return all committed rows with their partition columns, to allow partition pruning."""
        return self._read(self.latest()["parts"])

    def read_last(self) -> DataFrame:
        """Return the rows added by the latest commit."""
        marker = self.latest()
        return self._read(
            p for p in marker["parts"] if p["folder"] == f"version={marker['version']}"
        )

    def seed(self, df: DataFrame, **high_water_marks: Column) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.n_versions():
            self.append(df, **high_water_marks)

    def append(
        self, df: DataFrame, batch_id: int | None = None, **high_water_marks: Column
    ) -> int:
        """Append ``df`` and return the number of rows written. Replaying a ``batch_id`` is a no-op.

        ``high_water_marks`` are aggregates over the new rows. The running maximum of each is
        stored in the commit marker's ``totals``.
        """
        if self.has_batch(batch_id):
            return 0
        new_part = self._write_version(df, **high_water_marks)
        totals = dict(self._mark["totals"])
        for name in (name for name in high_water_marks if new_part[name] is not None):
            totals[name] = max(new_part[name], totals.get(name, new_part[name]))
        self._commit([*self._compacted_parts(), new_part], batch_id, totals)
        return new_part["n_rows"]

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``. Readers see the previous version until the commit."""
        new_part = self._write_version(df)
        self._commit([new_part], None, {})
        return new_part["n_rows"]

    def append_record(self, **values: object) -> None:
        """Append a single row, given as a literal or an expression per column."""
        self.append(self._record(values))

    def missing(
        self, df: DataFrame, keys: Sequence[str], bounds: tuple | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Pass ``bounds``, the min and max of the ``span`` column in ``df``, to avoid an extra scan.
        """
        parts = self._parts_around(df.select(*keys), bounds)
        if not parts:
            return df
        return df.join(
            self._read(parts).select(*keys).dropna(), list(keys), "left_anti"
        )

    def _write_version(self, df: DataFrame, **totals: Column) -> dict:
        df = self._conform(df)
        folder = f"version={self._next_version()}"
        claim_output_dir(self.spark, f"{self.path}/{folder}")
        return self._write(df, folder, "overwrite", **totals)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    Each commit stores only its upserts and tombstones, and reads resolve the latest version of each
    key. Changes go in hidden directories because a plain Parquet reader would misinterpret them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        span: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, span)
        self.keys = list(keys)
        self._stored_schema = extend_schema(schema, _version=LONG, _removed=BOOLEAN)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._merge_parts(self.latest()["parts"]))

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, skipping directories outside their range."""
        matched_df = self._read(self._parts_around(keys)).join(
            keys, self.keys, "left_semi"
        )
        return self._current(self._last_words(matched_df))

    def merge(
        self, df: DataFrame, batch_id: int, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` into the table. Replaying a ``batch_id`` is a no-op.

        Any key that is in ``keys`` but not in ``df`` is deleted.
        """
        if self.has_batch(batch_id):
            return
        changes_df = self._conform(df).withColumn("_removed", F.lit(False))
        if keys is not None:
            tombstones_df = keys.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(
                tombstones_df.join(df, self.keys, "left_anti"), True
            )
        changes_df = changes_df.withColumn(
            "_version", F.lit(self._next_version()).cast("long")
        )
        new_part = self._write(changes_df, f"_changes/{uuid.uuid4().hex}")
        self._commit([*self._compacted_parts(), new_part], batch_id, {})

    def _merge_parts(self, parts: list[dict]) -> DataFrame:
        """Return the latest record for each key.

        The oldest part is the largest, so it is only filtered with an anti join, not aggregated.
        """
        base_df = self._read(parts[:1])
        changes_df = self._read(parts[1:])
        if len(parts) < 2:
            return base_df
        return base_df.join(changes_df, self.keys, "left_anti").unionByName(
            self._last_words(changes_df)
        )

    def _last_words(self, changes_df: DataFrame) -> DataFrame:
        latest_record = F.max_by(F.struct(*changes_df.columns), "_version").alias(
            "last"
        )
        return changes_df.groupBy(self.keys).agg(latest_record).select("last.*")

    def _current(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~F.col("_removed")).select(self.schema.names)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the current snapshot of the append-only or keyed table at ``path``, or None if absent."""
    first_marker = (
        None
        if is_file(spark, path)
        else find_document(spark, _commit_marker_path(path, 0))
    )
    if first_marker is None:
        return None
    marker = _VersionedTable(spark, path, StructType()).latest()
    schema = StructType.fromJson(marker["schema"])
    if marker["keys"]:
        return KeyedTable(spark, path, schema, marker["keys"]).read()
    table = AppendOnlyTable(spark, path, schema, partitions=marker["partitions"])
    return table.read_with_partitions()


def _commit_marker_path(path: str, version: int) -> str:
    return f"{path}/version={version}/_commit.json"
