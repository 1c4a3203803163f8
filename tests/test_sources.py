"""Tests for readers, sinks and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from redress.sources import csv, files, schemas, workspace
from redress.sources.csv import read_csv, write_csv
from redress.sources.parquet import read_parquet, write_parquet
from redress.sources.schemas import LONG, STRING, SchemaMismatchError, build_schema
from redress.sources.stored import AppendOnlyTable
from tests.helpers import assert_same_rows, make_df

NOTES_SCHEMA = build_schema(id=LONG, note=STRING)


def make_notes_df(spark, *rows):
    return make_df(spark, "id long, note string", rows)


def test_read_parquet_fails_fast_on_missing_file_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_parquet(spark, f"{tmp_path}/absent", NOTES_SCHEMA)
    spark.range(1).write.parquet(f"{tmp_path}/ids")
    with pytest.raises(SchemaMismatchError, match="note"):
        read_parquet(spark, f"{tmp_path}/ids", NOTES_SCHEMA)


def test_read_parquet_decodes_binary_text_as_string(spark, tmp_path):
    make_df(spark, "id long, note binary", [(1, "शिकायत".encode())]).write.parquet(
        f"{tmp_path}/t"
    )
    assert read_parquet(spark, f"{tmp_path}/t", NOTES_SCHEMA).first().note == "शिकायत"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"',
        "N/A",
        "007",
    ]
    values += ["#note", ",", "null", "\t", "\0", "शिकायत \U0001f620"]
    rows = [(value, row_id, value) for row_id, value in enumerate(values)] + [
        (None, None, None)
    ]
    df = make_df(spark, "first string, id long, last string", rows)
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema).collect(), rows)


@pytest.mark.parametrize("length", [60, 900])
def test_write_csv_limits_file_size_when_long_rows_are_clustered(
    spark, tmp_path, monkeypatch, length
):
    monkeypatch.setattr(csv, "BYTES_PER_FILE", 100_000)
    rows = [(n, "श\n" * (length if 2_000 <= n < 2_900 else 1)) for n in range(5_000)]
    write_csv(make_notes_df(spark, *rows).coalesce(1), str(tmp_path / "csv"))
    file_sizes = [file.stat().st_size for file in (tmp_path / "csv").glob("*.csv")]
    assert 50_000 < max(file_sizes) <= 100_000 + len("id,note\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), NOTES_SCHEMA).collect(), rows
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,remark\n1,a\n")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_csv(spark, str(tmp_path / "notes.csv"), NOTES_SCHEMA).collect()


def test_read_csv_without_schema_infers_types_and_line_endings(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'note,id\r\n"a, b",1\r\nc,\r\n')
    assert read_csv(spark, str(tmp_path / "notes.csv")).collect() == [
        ("a, b", 1),
        ("c", None),
    ]


@pytest.mark.parametrize(
    "write",
    [
        write_parquet,
        write_csv,
        lambda df, path: AppendOnlyTable(df.sparkSession, path, NOTES_SCHEMA).append(
            df
        ),
    ],
)
def test_writers_reject_directory_with_unmanaged_data(spark, tmp_path, write):
    make_notes_df(spark, (1, "precious")).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        write(make_notes_df(spark, (2, "new")), f"{tmp_path}/theirs")
    assert spark.read.parquet(f"{tmp_path}/theirs").collect() == [(1, "precious")]


def test_write_parquet_overwrites_previous_output(spark, tmp_path):
    write_parquet(make_notes_df(spark, (1, "old")), f"{tmp_path}/ours/")
    assert write_parquet(
        make_notes_df(spark, (2, "new")), f"{tmp_path}/ours"
    ).collect() == [(2, "new")]


def test_uncommitted_append_is_ignored_and_overwritten(spark, tmp_path):
    path = str(tmp_path / "table")
    AppendOnlyTable(spark, path, NOTES_SCHEMA).seed(make_notes_df(spark, (1, "stored")))
    AppendOnlyTable(spark, path, NOTES_SCHEMA).append(
        make_notes_df(spark, (2, "never committed"))
    )
    # Truncate the commit marker to simulate a writer crash.
    Path(path, "version=1", "_commit.json").write_text('{"batch_id": nu')
    assert read_parquet(spark, path, NOTES_SCHEMA).collect() == [(1, "stored")]

    reopened_table = AppendOnlyTable(spark, path, NOTES_SCHEMA)
    reopened_table.seed(make_notes_df(spark, (1, "stored")))
    assert reopened_table.append(make_notes_df(spark, (2, "added"))) == 1
    assert sorted(reopened_table.read().collect()) == [(1, "stored"), (2, "added")]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert table.read().collect() == []
    assert [
        table.append(make_notes_df(spark, (1, "a")), batch_id) for batch_id in (0, 1, 0)
    ] == [1, 1, 0]


@pytest.mark.parametrize(
    "ddl", ["id long", "id int, note string", "id long, note string, n int"]
)
def test_append_rejects_schema_mismatch(spark, tmp_path, ddl):
    with pytest.raises(SchemaMismatchError):
        AppendOnlyTable(spark, str(tmp_path), NOTES_SCHEMA).append(
            make_df(spark, ddl, [])
        )


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    original_fingerprint = files.fingerprint(spark, [str(tmp_path)])
    assert files.fingerprint(spark, [str(tmp_path)]) == original_fingerprint
    (tmp_path / "a").write_text("other")
    assert files.fingerprint(spark, [str(tmp_path)]) != original_fingerprint


def test_extending_schema_preserves_order_of_retyped_columns():
    assert schemas.VALIDATED_COMPLAINTS.names == schemas.COMPLAINTS.names


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert workspace.new_scratch_path(session, "job").startswith(
        "hdfs://shared/work/job-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs://shared/work/"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(make_fake_cluster_session({}))
