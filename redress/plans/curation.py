"""The daily pipeline that curates the raw export and loads it into the feature table."""

from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.functions.core import explode_records, is_true
from redress.functions.text import sha256_digest
from redress.models.language_id import LanguageDetector
from redress.operators import (
    abuse,
    anonymizing,
    duplicates,
    filtering,
    labels,
    pii,
    profiling,
    quality,
    validation,
)
from redress.operators.filtering import Eligibility
from redress.operators.language import LanguageIdentifier, is_supported
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import (
    broadcast_if_small,
    keep_first,
    keep_first_of_stored,
    repartition_if_small,
)
from redress.plans.stages import StagedRun
from redress.session import run_concurrently
from redress.sources import schemas
from redress.sources.counters import ObservedCounters
from redress.sources.parquet import read_parquet, read_table, table_path, write_parquet
from redress.sources.stored import AppendOnlyTable
from redress.sources.workspace import checkpoint

RULE_TABLES = ("lexicon", "pii_rules", "label_catalog")


@dataclass(frozen=True)
class CurationSettings:
    """With ``mask_first``, PII is masked in both languages, before and after cleaning.

    ``detector`` is the directory of a saved language detector that replaces the stop-word rule.
    """

    eligibility: Eligibility = field(default_factory=Eligibility)
    mask_first: bool = False
    detector: str | None = None


def curate(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    run_date: date,
    rules_dir: str,
    settings: CurationSettings = CurationSettings(),
) -> DataFrame:
    """Run all stages on the raw export and return the stored curated table.

    ``rules_dir`` contains the ``RULE_TABLES``. The ``validated``, ``filtered`` and ``curated``
    tables and the ``quality`` and ``profile`` reports each get a subdirectory of ``output_dir``.
    A failed stage stops the run, and the next call resumes from that stage. ``curated`` is
    published as a new version, so the last successful version stays readable through
    ``read_parquet`` even if a rerun fails.
    """
    raw = read_parquet(spark, input_path, schemas.COMPLAINTS)
    lexicon_df, pii_rules_df, catalog = (
        read_table(spark, rules_dir, t) for t in RULE_TABLES
    )
    lexicon = Lexicon(lexicon_df)
    rules = pii.batch_rules(pii_rules_df)
    input_paths = [input_path, *(table_path(rules_dir, name) for name in RULE_TABLES)]
    input_paths += filter(None, [settings.detector])

    with StagedRun(spark, output_dir, input_paths, (run_date, settings)) as run:
        validation_stats = run.stage(
            "validated", lambda path: write_validated(raw, path, run_date)
        )

        def count_violations(path: str) -> dict:
            counts_df = quality.count_rule_violations(
                raw, run_date, validation_stats["dropped"]["repeated_id"]
            )
            return dict(write_parquet(counts_df, path).collect())

        def profile_rows(path: str) -> dict:
            report_df = write_profile(filtering.conform(run.read("validated")), path)
            return {"warnings": report_df.filter("warning").count()}

        def filter_rows(path: str) -> dict:
            language_identifier = (
                LanguageDetector.load(spark, settings.detector)
                if settings.detector
                else lexicon
            )
            validated_df = run.read("validated")
            return write_filtered(
                validated_df,
                path,
                language_identifier,
                settings.eligibility,
                validation_stats["rows_out"],
            )

        def clean_rows(path: str) -> dict:
            filtered_df = run.read("filtered")
            return write_curated(
                filtered_df, path, lexicon, rules, catalog, settings.mask_first
            )

        run_concurrently(
            spark,
            lambda: run.stage("quality", count_violations),
            lambda: run.stage("profile", profile_rows),
            lambda: run.stage("filtered", filter_rows),
        )
        run.stage("curated", clean_rows)
    return run.read("curated")


def write_validated(raw: DataFrame, path: str, run_date: date) -> dict:
    """Overwrite the validated table; return dropped, changed and warning counts per rule."""
    rules = quality.build_row_rules(run_date)
    is_future_dated = is_true(rules["future_receipt"])
    repair_rules = (
        "negative_days",
        "bad_sent_date",
        "long_text",
        "bad_timely",
        "bad_disputed",
    )
    enforced_rules = (
        "bad_id",
        "future_receipt",
        "resolved_before_received",
        *repair_rules,
    )

    input_counters = ObservedCounters()
    drop_counters = ObservedCounters()
    output_counters = ObservedCounters()
    dedup_fn = partial(
        keep_first_of_stored, repeated_keys=_find_duplicate_ids(raw, input_counters)
    )
    deduplicated_df = drop_counters.watch(
        validation.deduplicate_by_id(raw, dedup_fn),
        n_ids=F.count("*"),
        future_receipt=F.count_if(is_future_dated),
        resolved_before_received=F.count_if(
            ~is_future_dated & rules["resolved_before_received"]
        ),
    )
    valid_df = output_counters.watch(
        deduplicated_df.select(raw.columns).filter(
            validation.has_valid_dates(run_date)
        ),
        rows_out=F.count("*"),
        **{name: F.count_if(condition) for name, condition in rules.items()},
    )
    write_parquet(validation.repair_values(valid_df), path)

    input_counts = input_counters.values()
    drop_counts = drop_counters.values()
    output_counts = output_counters.values()
    rows_in = input_counts["rows_in"]
    n_versions = input_counts["n_versions"]
    n_untagged = input_counts["n_untagged"]
    n_duplicates = n_versions - drop_counts.pop("n_ids")
    return {
        "rows_in": rows_in,
        "rows_out": output_counts["rows_out"],
        "dropped": {
            "bad_id": rows_in - n_versions,
            "repeated_id": n_duplicates,
            **drop_counts,
        },
        "changed": {
            "missing_tags": n_untagged,
            **{name: output_counts[name] for name in repair_rules},
        },
        "warnings": {
            name: output_counts[name] for name in rules if name not in enforced_rules
        },
    }


def _find_duplicate_ids(raw: DataFrame, counters: ObservedCounters) -> DataFrame:
    """Return valid ids that occur more than once, recording input row counts in the same pass."""
    is_valid_id = validation.has_valid_id()
    n_rows = F.col("n_rows")
    id_counts_df = raw.groupBy("complaint_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("tags").isNull()).alias("n_untagged"),
    )
    observed_df = counters.watch(
        id_counts_df,
        rows_in=F.zeroifnull(F.sum(n_rows)),
        n_versions=F.zeroifnull(F.sum(F.when(is_valid_id, n_rows))),
        n_untagged=F.zeroifnull(F.sum(F.when(is_valid_id, F.col("n_untagged")))),
    )
    return observed_df.filter(is_valid_id & (n_rows > 1))


def write_conformed(validated_df: DataFrame, path: str) -> dict:
    """Write conformed complaints without length outliers; report outliers and invalid dates."""
    counters = ObservedCounters()
    n_outliers = F.count_if(profiling.is_outlier())
    observed_df = counters.watch(
        filtering.conform(validated_df),
        rows_in=F.count("*"),
        rows_out=F.count_if(~profiling.is_outlier()),
        n_outliers=n_outliers,
        outlier_percent=F.try_divide(n_outliers * 100, F.count("*")),
        resolved_before_received=F.count_if(quality.resolved_before_received()),
    )
    write_parquet(observed_df.filter(~profiling.is_outlier()), path)
    return counters.values()


def write_profile(conformed_df: DataFrame, path: str) -> DataFrame:
    """Write a profile of the complaints, excluding length outliers; return the stored profile."""
    return write_parquet(
        profiling.profile(conformed_df.filter(~profiling.is_outlier())), path
    )


def write_filtered(
    validated_df: DataFrame,
    path: str,
    language_identifier: LanguageIdentifier,
    eligibility: Eligibility = Eligibility(),
    rows_in: int | None = None,
) -> dict:
    """Overwrite the filtered table; return row counts before and after each of the two filters.

    Counting ``validated_df`` costs an extra scan unless ``rows_in`` is provided.
    """
    counters = ObservedCounters()
    eligible_df = counters.count(
        repartition_if_small(validated_df.filter(eligibility.is_met())), "rows_eligible"
    )
    supported_df = filtering.keep_supported_languages(eligible_df, language_identifier)
    write_parquet(counters.count(filtering.conform(supported_df), "rows_out"), path)
    return {
        "rows_in": validated_df.count() if rows_in is None else rows_in,
        **counters.values(),
    }


def write_curated(
    filtered_df: DataFrame,
    path: str,
    lexicon: Lexicon,
    rules: list[pii.MaskingRule],
    catalog: DataFrame,
    mask_first: bool = False,
) -> dict:
    """Deduplicate, relabel, clean and mask the filtered complaints into the curated table."""
    # Drop rows before text processing, which is by far the most expensive step.
    deduplicated_df = duplicates.drop_incomplete(
        duplicates.deduplicate_by_text(filtered_df, keep_first_of_stored)
    )
    relabeled_df = labels.standardize(repartition_if_small(deduplicated_df), catalog)
    anonymize = (
        anonymizing.mask_clean_and_mask if mask_first else anonymizing.clean_then_mask
    )
    curated = abuse.mask_narratives(anonymize(relabeled_df, rules), lexicon)
    table = AppendOnlyTable(curated.sparkSession, path, curated.schema)
    return {"rows_out": table.replace(curated)}


def compute_stage_counts(
    raw: DataFrame,
    lexicon: Lexicon,
    run_date: date,
    eligibility: Eligibility = Eligibility(),
) -> DataFrame:
    """Count the rows remaining and removed at each step of ``curate``, without writing output."""
    row_checks = {
        "valid_dates": validation.has_valid_dates(run_date),
        "has_text": F.col("complaint").isNotNull(),
        "words_and_dates": is_true(eligibility.is_met()),
        "language": is_supported(F.col("lang")),
    }
    failures = (
        F.when(~check, n_passed) for n_passed, check in enumerate(row_checks.values())
    )
    repaired_df = validation.repair_values(validation.deduplicate_by_id(raw))
    checked_df = filtering.with_complaint_language(
        repartition_if_small(repaired_df), lexicon
    ).select(
        F.coalesce(*failures, F.lit(len(row_checks))).alias("n_passed"),
        "product",
        sha256_digest(F.lower("complaint")).alias("text"),
        "complaint_id",
        "department",
    )
    deduplicated_df = keep_first(
        checked_df, ["n_passed", "product", "text"], n_rows=F.count("*")
    )

    passes_checks = F.col("n_passed") == len(row_checks)
    is_labeled = (
        passes_checks & F.col("product").isNotNull() & F.col("department").isNotNull()
    )
    stage_counts = {
        "raw": F.lit(raw.count()).cast("long"),
        **{
            stage: F.expr(
                f"zeroifnull(sum(n_rows) FILTER (WHERE n_passed >= {n_checks}))"
            )
            for n_checks, stage in enumerate(["valid_ids", *row_checks])
        },
        "deduplicated": F.count_if(passes_checks),
        "labeled": F.count_if(is_labeled),
        "curated": F.count_if(is_labeled & labels.is_routable(F.col("product"))),
    }
    stage_records = explode_records(
        {
            "stage_no": F.lit(stage_no),
            "stage": F.lit(stage),
            "n_rows": F.col(stage),
            "n_removed": F.col(prev_stage) - F.col(stage),
        }
        for stage_no, (prev_stage, stage) in enumerate(
            zip(["raw", *stage_counts], stage_counts), start=1
        )
    )
    return deduplicated_df.agg(
        *(total.alias(stage) for stage, total in stage_counts.items())
    ).select(stage_records)


def to_feature_rows(curated: DataFrame) -> DataFrame:
    """Map curated complaints to the feature table schema."""
    return curated.select(
        F.col("complaint_id").alias("entity_id"),
        F.col("date_received").alias("feature_timestamp"),
        F.col("abuse_free_complaint").alias("complaint_english"),
        F.col("abuse_free_complaint_hindi").alias("complaint_hindi"),
        *labels.TARGETS,
    )


def load_features(offered: DataFrame, target: AppendOnlyTable) -> dict:
    """Atomically append the incoming rows whose unique ``entity_id`` is not yet in the target.

    The schema is validated first. Existing rows are never updated, and the load is idempotent.
    """
    schemas.require_schema(offered.schema, target.schema, "the offered features")
    # Scan the incoming ids once, collecting their count and range in the same pass.
    counters = ObservedCounters()
    id_stats = {
        "n_ids": F.count("*"),
        "low": F.min("entity_id"),
        "high": F.max("entity_id"),
    }
    ids = checkpoint(counters.watch(offered.select("entity_id"), **id_stats))
    n_incoming, min_id, max_id = (counters.values()[name] for name in id_stats)
    missing_ids_df = target.missing(ids, ["entity_id"], (min_id, max_id))
    n_added = target.append(_filter_new_rows(offered, ids, n_incoming, missing_ids_df))
    return {"offered": n_incoming, "added": n_added, "skipped": n_incoming - n_added}


def _filter_new_rows(
    offered: DataFrame, ids: DataFrame, n_incoming: int, missing_ids_df: DataFrame
) -> DataFrame:
    """Return the incoming rows whose id is in ``missing_ids_df``.

    Semi-joins on the new ids or anti-joins on the existing ids, whichever set is smaller. The join
    is skipped if either set is empty.
    """
    counters = ObservedCounters()
    new_ids_df = checkpoint(counters.count(missing_ids_df.toDF("other_id"), "n_new"))
    n_new = counters.values()["n_new"]
    if n_new == 0:
        return offered.limit(0)
    if n_new == n_incoming:
        return offered
    join_condition = F.col("entity_id").eqNullSafe(F.col("other_id"))
    if 2 * n_new <= n_incoming:
        return offered.join(broadcast_if_small(new_ids_df), join_condition, "left_semi")
    existing_ids_df = checkpoint(ids.join(new_ids_df, join_condition, "left_anti"))
    return offered.join(broadcast_if_small(existing_ids_df), "entity_id", "left_anti")
