"""Backfill missing Hindi narratives, reusing existing translations wherever possible."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.text import sha256_digest, is_missing, truncate_words
from redress.operators.partitioning import fits_broadcast, skew_aware_join
from redress.sources.csv import read_csv, write_csv
from redress.sources.parquet import write_parquet
from redress.sources.schemas import STRING, build_schema
from redress.sources.stored import AppendOnlyTable
from redress.sources.workspace import checkpoint, new_scratch_path

# Called once per task to load a function that translates a batch of English texts to Hindi.
TranslatorLoader = Callable[[], Callable[[list[str]], list[str]]]

TRANSLATOR_WORD_LIMIT = 512
TEXTS_PER_COMMIT = 1_000_000

TRANSLATION_CACHE_SCHEMA = build_schema(source=STRING, translation=STRING)


def backfill(
    complaints: DataFrame,
    output_dir: str,
    load_translator: TranslatorLoader,
    texts_per_commit: int = TEXTS_PER_COMMIT,
) -> DataFrame:
    """Backfill blank Hindi narratives, write the result to ``filled`` as CSV and read it back.

    ``origin`` records the provenance of the Hindi text: ``given`` (already present), ``no_source``
    (nothing to translate), ``reused`` (from a row with the same narrative) or ``translated``.
    Translations are cached in ``translations`` in commits of about ``texts_per_commit`` texts, so
    restarts and later runs do not recompute them.
    """
    spark = complaints.sparkSession
    cache = AppendOnlyTable(
        spark, f"{output_dir}/translations", TRANSLATION_CACHE_SCHEMA
    )
    has_hindi = ~is_missing(F.col("complaint_hindi"))
    has_source = ~is_missing(F.col("complaint"))
    keyed = complaints.withColumn("text_digest", sha256_digest(F.col("complaint")))
    untranslated = keyed.filter(has_source & ~has_hindi)

    texts_to_fill = checkpoint(
        _with_known_translations(untranslated, keyed.filter(has_source & has_hindi))
    )
    source_texts = (
        texts_to_fill.filter(F.col("reused").isNull()).select("source").distinct()
    )
    _translate_and_cache(
        cache.missing(source_texts, ["source"]),
        cache,
        load_translator,
        texts_per_commit,
    )
    translation_lookup = texts_to_fill.join(cache.read(), "source", "left").select(
        "text_digest",
        "n_rows",
        F.coalesce("reused", "translation").alias("complaint_hindi"),
        F.when(F.col("reused").isNull(), "translated")
        .otherwise("reused")
        .alias("origin"),
    )

    unchanged = complaints.filter(has_hindi | ~has_source).withColumn(
        "origin", F.when(has_hindi, "given").otherwise("no_source")
    )
    backfilled = skew_aware_join(
        untranslated.drop("complaint_hindi"),
        checkpoint(translation_lookup),
        ["text_digest"],
        "n_rows",
    )
    output_df = unchanged.union(backfilled.select(unchanged.columns))
    write_csv(output_df, f"{output_dir}/filled")
    return read_csv(spark, f"{output_dir}/filled", output_df.schema)


def _with_known_translations(
    untranslated: DataFrame, translated: DataFrame
) -> DataFrame:
    """Return one row per untranslated narrative, with its translator input and any reusable Hindi.

    If a narrative has several existing translations, the lexicographically smallest is used.
    """
    texts = checkpoint(
        untranslated.groupBy("text_digest", "complaint").agg(
            F.count("*").alias("n_rows")
        )
    )
    join_keys = texts.select("text_digest")
    if fits_broadcast(join_keys):
        translated = translated.join(F.broadcast(join_keys), "text_digest", "left_semi")
    known_translations = translated.groupBy("text_digest").agg(
        F.min("complaint_hindi").alias("reused")
    )
    source = truncate_words(F.col("complaint"), TRANSLATOR_WORD_LIMIT).alias("source")
    return texts.select("text_digest", "n_rows", source).join(
        known_translations, "text_digest", "left"
    )


def _translate_and_cache(
    source_texts: DataFrame,
    cache: AppendOnlyTable,
    load_translator: TranslatorLoader,
    texts_per_commit: int,
) -> None:
    @F.arrow_udf("string")
    def translate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        translator = load_translator()
        for batch in batches:
            yield pa.array(translator(batch.to_pylist()), pa.string())

    pending = checkpoint(source_texts)
    n_commits = math.ceil(pending.count() / texts_per_commit)
    n_partitions = source_texts.sparkSession.sparkContext.defaultParallelism
    if n_commits > 1:
        bucketed = pending.withColumn(
            "portion", F.pmod(F.xxhash64("source"), F.lit(n_commits))
        )
        staging_dir = new_scratch_path(
            source_texts.sparkSession, "pending-translations"
        )
        pending = write_parquet(
            bucketed.repartition("portion"), staging_dir, ["portion"]
        )
    for bucket_id in range(n_commits):
        texts = (
            pending.filter(F.col("portion") == bucket_id) if n_commits > 1 else pending
        )
        cache.append(
            texts.repartition(n_partitions).select(
                "source", translate("source").alias("translation")
            )
        )
