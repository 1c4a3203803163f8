"""Curation queries that transform the raw export into the feature table."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.operators import duplicates, filtering, labels, slicing, validation
from redress.operators.language import is_supported
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import repartition_if_small
from redress.plans import curation, language_screening, translation
from redress.plans.stages import publish_report
from redress.session import run_concurrently
from redress.sources import schemas
from redress.sources.csv import read_csv, write_csv
from redress.sources.features import feature_table
from redress.sources.parquet import read_table, stream_table, table_path
from redress.sources.workspace import new_scratch_path
from redress.streaming.ingest import ComplaintIngest

# Validate receipt dates against a fixed date so that query results are reproducible.
RUN_DATE = date(2025, 1, 1)


def curate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job: validate, filter, deduplicate, clean, mask and relabel the raw export."""
    export_path = table_path(data_dir, "complaints")
    folder = new_scratch_path(spark, "curation")
    return curation.curate(spark, export_path, folder, RUN_DATE, data_dir)


def curate_complaints_masking_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, masking both narratives before stripping punctuation to reduce leaks."""
    export_path = table_path(data_dir, "complaints")
    folder = new_scratch_path(spark, "curation")
    settings = curation.CurationSettings(mask_first=True)
    return curation.curate(spark, export_path, folder, RUN_DATE, data_dir, settings)


def validate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complaint with a valid id and dates, repairing other invalid values."""
    return _validate(spark, data_dir, new_scratch_path(spark, "validation"))


def profile_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile validated data for class imbalance, large yearly changes and duplicate narratives."""
    folder = new_scratch_path(spark, "profile")
    validated = validation.validate(read_table(spark, data_dir, "complaints"), RUN_DATE)
    report = curation.write_conformed(validated, f"{folder}/conformed")
    publish_report(spark, folder, "conformed", report)
    return curation.write_profile(
        spark.read.parquet(f"{folder}/conformed"), f"{folder}/profile"
    )


def filter_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter validated complaints by minimum length, recency and language (English or Hindi)."""
    folder = new_scratch_path(spark, "filtering")
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    validated = _validate(spark, data_dir, folder)
    report = curation.write_filtered(validated, f"{folder}/filtered", lexicon)
    publish_report(spark, folder, "filtered", report)
    return spark.read.parquet(f"{folder}/filtered")


def join_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eligibility and language filters separately and join the results, adding ``lang``."""
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    validated = validate_complaints(spark, data_dir)
    eligible = filtering.conform(validated.filter(filtering.Eligibility().is_met()))
    narratives = validated.select("complaint_id", "complaint")
    tagged = filtering.with_complaint_language(narratives, lexicon)
    return filtering.kept_by_both(eligible, tagged.filter(is_supported(F.col("lang"))))


def screen_with_learned_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen complaints and requests with a trained detector and compare to the stop-word rule."""
    folder = new_scratch_path(spark, "language-screening")
    table_names = ("documents", "labeled_complaints", "intake_requests", "lexicon")
    documents, labeled, requests, lexicon = (
        read_table(spark, data_dir, name) for name in table_names
    )
    _, validated = run_concurrently(
        spark,
        lambda: language_screening.train_detector(
            documents, labeled, f"{folder}/detector"
        ),
        lambda: _validate(spark, data_dir, folder),
    )
    return language_screening.screen_by_language(
        validated, requests, Lexicon(lexicon), f"{folder}/detector", folder
    )


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows retained and dropped at each step of the daily job."""
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    return curation.compute_stage_counts(
        read_table(spark, data_dir, "complaints"), lexicon, RUN_DATE
    )


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated complaints twice into a copy of the feature table and return its rows."""
    folder = new_scratch_path(spark, "features")
    existing = read_table(spark, data_dir, "labeled_complaints")
    target_table = feature_table(spark, f"{folder}/features")
    target_table.seed(existing)
    # Read each commit separately to distinguish new rows from existing ones without shuffling text.
    changes = [target_table.read().withColumn("is_new", F.col("entity_id").isNull())]
    incoming = curation.to_feature_rows(curate_complaints(spark, data_dir))
    for load_name in ("first_load", "second_load"):
        publish_report(
            spark, folder, load_name, curation.load_features(incoming, target_table)
        )
        changes.append(
            target_table.read_last().select(
                *existing.columns, F.lit(True).alias("is_new")
            )
        )
    return reduce(DataFrame.unionByName, changes)


def stream_complaint_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validated table by incrementally merging export files as they arrive."""
    ingest = ComplaintIngest(spark, new_scratch_path(spark, "ingest"), RUN_DATE)
    return ingest.catch_up(stream_table(spark, data_dir, "complaints"))


def dedupe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by product and case-insensitive narrative, then drop incomplete complaints."""
    columns = ["product", "complaint", "complaint_id", "department", "complaint_hindi"]
    complaints = read_table(spark, data_dir, "complaints").select(columns)
    return duplicates.drop_incomplete(duplicates.deduplicate_by_text(complaints))


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product and department labels, excluding the catch-all product."""
    complaints = read_table(spark, data_dir, "complaints").select(
        "complaint_id", F.col("product").alias("raw_product"), *labels.TARGETS
    )
    return labels.standardize(complaints, read_table(spark, data_dir, "label_catalog"))


def backfill_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Hindi narratives. No model is bundled, so a stub prefixes the input text."""
    backfilled = translation.backfill(
        read_table(spark, data_dir, "complaints"),
        new_scratch_path(spark, "translation"),
        load_translator=lambda: lambda texts: [f"[hi] {text}" for text in texts],
    )
    return backfilled.select("complaint_id", "complaint", "complaint_hindi", "origin")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw export as CSV and read it back losslessly."""
    folder = new_scratch_path(spark, "export")
    write_csv(repartition_if_small(read_table(spark, data_dir, "complaints")), folder)
    return read_csv(spark, folder, schemas.COMPLAINTS)


def positional_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row a position and slice so that expensive jobs can process any row range."""
    keys = read_table(spark, data_dir, "complaints").select(
        "complaint_id", "date_received"
    )
    return slicing.with_slices(keys)


def _validate(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    raw = read_table(spark, data_dir, "complaints")
    report = curation.write_validated(raw, f"{folder}/validated", RUN_DATE)
    publish_report(spark, folder, "validated", report)
    return spark.read.parquet(f"{folder}/validated")
