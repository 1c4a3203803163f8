"""Tests for range sharding: shard balance, sort order and file round trips."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from redress.llm.queries import shard_documents
from redress.llm.sharding import assign_shards, record_bytes, write_shards
from tests.helpers import make_df, read_records
from tests.llm.corpus import DOCUMENT_DDL, make_documents_df, with_conflicting_columns


def collect_shards(rows) -> list[list]:
    """Return the ordered rows of each non-empty shard, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return list(shards.values())


def test_shard_documents_balances_shards_and_colocates_duplicate_texts(
    spark, large_dir
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(large_dir, "documents")
    }
    rows = shard_documents(spark, large_dir).collect()
    metadata = sorted((row.doc_id, row.size, row.text_crc32) for row in rows)
    assert metadata == sorted(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in texts.items()
    )
    sizes = [sum(row.size for row in shard) for shard in collect_shards(rows)]
    assert len(sizes) == 24 and max(sizes) < 1.12 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_assign_shards_splits_skewed_key_and_preserves_order(spark, many_partitions):
    records = [
        (n, 7 if n % 3 == 0 else n * n % 9_973, n % 50 + 1) for n in range(30_000)
    ]
    df = make_df(spark, "n long, k long, weight long", records)
    rows, repartitioned_rows = (
        assign_shards(input_df, 10, F.col("k"), F.col("weight"), F.col("n")).collect()
        for input_df in (df, df.repartition(3))
    )
    shards = collect_shards(rows)
    sizes = [sum(row.weight for row in shard) for shard in shards]
    assert len(sizes) == 10 and max(sizes) < 1.15 * min(sizes)
    assert [(r.k, r.n) for shard in shards for r in shard] == sorted(
        (k, n) for n, k, _ in records
    )
    assert sorted(rows) == sorted(repartitioned_rows)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, "x" * 3_000_000),
        (5, "end"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_DDL, rows)).withColumn(
        "slot", F.lit("old")
    )
    sharded_df = assign_shards(
        docs_df, 24, F.col("doc_id"), record_bytes("text"), F.lit(None)
    )
    assert sharded_df.columns == [*docs_df.columns, "shard"]

    write_shards(sharded_df, f"{tmp_path}/shards")
    files = [
        file
        for n in range(24)
        for file in sorted(tmp_path.glob(f"shards/shard={n}/part-*"))
    ]
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["doc_id"], row["text"]) for row in written_rows] == rows
    assert {row["size"] for row in written_rows} == {"theirs"}


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(
    spark, tmp_path, many_partitions
):
    sharded_df = spark.range(1_000).selectExpr("0 AS shard", "id * 7 % 1000 AS slot")
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=0/part-*"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 8 and slots == list(range(1_000))


def test_assign_shards_handles_empty_input(spark):
    doc_id = F.col("doc_id")
    assert (
        assign_shards(make_documents_df(spark, []), 4, doc_id, doc_id, doc_id).collect()
        == []
    )
