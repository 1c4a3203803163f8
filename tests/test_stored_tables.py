"""Tests that stored tables stay readable and I/O scales with change size, not history length."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from redress.sources import files, stored
from redress.sources.parquet import read_parquet
from redress.sources.stored import AppendOnlyTable, KeyedTable
from tests.test_sources import NOTES_SCHEMA, make_notes_df


def count_rows_on_disk(table_dir) -> int:
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_merge_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], span="id")
    table.merge(
        make_notes_df(spark, (1, "a"), (2, "b"), (11, "c"), (21, "d")), batch_id=0
    )
    upserts_df = make_notes_df(spark, (1, "A"), (3, "new"))
    table.merge(
        upserts_df, batch_id=1, keys=upserts_df.union(make_notes_df(spark, (21, None)))
    )
    table.merge(make_notes_df(spark, (1, "replayed")), batch_id=1)

    expected = [(1, "A"), (2, "b"), (3, "new"), (11, "c")]
    assert sorted(table.read().collect()) == expected
    assert (
        sorted(read_parquet(spark, str(tmp_path), NOTES_SCHEMA).collect()) == expected
    )
    assert count_rows_on_disk(tmp_path) == 4 + 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_compaction_preserves_rows_and_does_not_restore_deleted_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDERS_PER_MERGE", 2)
    rng, expected = random.Random(0), {n: "first" for n in range(20)}
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], span="id")
    table.merge(make_notes_df(spark, *expected.items()), batch_id=0)
    for batch_id in range(1, 9):
        deleted_id, *upserted_ids = rng.sample(range(24), 4)
        upserts_df = make_notes_df(spark, *((n, str(batch_id)) for n in upserted_ids))
        table.merge(
            upserts_df,
            batch_id,
            keys=upserts_df.union(make_notes_df(spark, (deleted_id, None))),
        )
        expected = {n: note for n, note in expected.items() if n != deleted_id} | dict(
            upserts_df.collect()
        )

    assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(table.look_up(spark.range(24)).collect()) == sorted(expected.items())
    assert len(table.latest()["parts"]) <= 4 and table.superseded_folders()


def test_table_with_long_history_reads_few_commit_markers_and_directories(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA, span="id")
    for batch_id in range(21):
        table.append(
            make_notes_df(spark, (batch_id, "a")), batch_id, highest=F.max(-F.col("id"))
        )
    marker_reads = []
    monkeypatch.setattr(
        stored,
        "find_document",
        lambda *args: marker_reads.append(args) or files.find_document(*args),
    )

    reopened_table = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA, span="id")
    assert (
        reopened_table.latest()["totals"] == {"highest": 0} and len(marker_reads) <= 10
    )
    assert len(reopened_table.latest()["parts"]) <= stored.FOLDERS_PER_MERGE
    assert (
        reopened_table.read().count() == spark.read.parquet(str(tmp_path)).count() == 21
    )
    assert reopened_table.read_last().collect() == [(20, "a")]
    missing_df = reopened_table.missing(
        make_notes_df(spark, (20, "b"), (21, "b")), ["id"]
    )
    assert missing_df.collect() == [(21, "b")]
    assert all("version=20" in file for file in missing_df.inputFiles())


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(make_notes_df(spark, (1, "good")))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'new', raise_error('disk gone')) AS note"
    )
    with pytest.raises(Exception, match="disk gone"):
        table.replace(failing_df)
    assert read_parquet(spark, str(tmp_path), NOTES_SCHEMA).collect() == [(1, "good")]
    table.replace(make_notes_df(spark, (2, "better")))
    assert read_parquet(spark, str(tmp_path), NOTES_SCHEMA).collect() == [(2, "better")]
