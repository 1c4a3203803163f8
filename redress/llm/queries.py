"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.llm import (
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    nearest,
    packing,
    sharding,
)
from redress.llm.tables import read_corpus_table, store, text_or_empty

N_SHARDS = 24
QUERY_EVERY = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for source weights 1, 2, 3, 1, 2, 3, ..."""
    return mixing.plan_mix(_read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        F.col("source_sizes")[0].alias("source_size"),
        F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return line_dedup.dedupe_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every 20th embedding as a query."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of roughly equal byte size, ordered by text hash."""
    text = text_or_empty("text")
    records_df = _read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_bytes(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        store(records_df, "records"),
        N_SHARDS,
        F.col("text_hash"),
        F.col("size"),
        F.col("doc_id"),
    )
    return sharded_df.select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join.link_similar(_read_documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's placement in 1,024-token sequences."""
    return packing_manifest(_read_documents(spark, data_dir))


def packing_manifest(docs_df: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs_df``, with a checksum in place of their token ids."""
    chunks_df = packing.tokenize_and_split(docs_df, packing.tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using its host's template."""
    articles_df = html_extraction.extract_articles(
        read_corpus_table(spark, data_dir, "pages")
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from profile training."""
    docs_df = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions_df = language_id.predict_language(
        docs_df, language_id.learn_profiles(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
