"""Train a language detector that supports Hindi and apply it to complaints and requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redress.functions.core import is_true
from redress.models.language_id import LanguageDetector, fit_language_detectors
from redress.operators import filtering, intake
from redress.operators.language import is_supported
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import repartition_if_small
from redress.operators.sampling import one_row_per_language
from redress.plans.curation import write_filtered
from redress.plans.stages import publish_report
from redress.session import run_concurrently
from redress.sources.parquet import write_parquet


def train_detector(documents: DataFrame, labeled: DataFrame, path: str) -> None:
    """Train a detector on labeled documents and both feature table narratives, then save it."""
    narratives = one_row_per_language(repartition_if_small(labeled)).selectExpr(
        "narrative AS text", "lang"
    )
    texts = repartition_if_small(documents.select("text", "lang")).unionByName(
        narratives
    )
    detector, _ = fit_language_detectors(texts, "text", "lang", folds=1)
    detector.save(documents.sparkSession, path)


def screen_by_language(
    validated: DataFrame,
    requests: DataFrame,
    lexicon: Lexicon,
    detector_path: str,
    output_dir: str,
) -> DataFrame:
    """Write ``filtered`` complaints and request ``admissions`` using the saved detector.

    Returns one row per complaint and distinct request, showing whether it passes the non-language
    rules, its language according to the stop-word rule and the detector, and whether it is kept.
    """
    spark = validated.sparkSession
    detector = LanguageDetector.load(spark, detector_path)

    def write_admissions() -> DataFrame:
        rule_tagged = intake.admit(
            intake.parse(repartition_if_small(requests)), lexicon
        )
        detector_tagged = intake.admit(
            rule_tagged.withColumnRenamed("lang", "rule_lang"), detector
        )
        results = detector_tagged.select(
            "request_id", "n_words", "rule_lang", "lang", "error_code"
        )
        return write_parquet(
            intake.without_redeliveries(results), f"{output_dir}/admissions"
        )

    admissions, report = run_concurrently(
        spark,
        write_admissions,
        lambda: write_filtered(validated, f"{output_dir}/filtered", detector),
    )
    publish_report(spark, output_dir, "filtered", report)

    rule_tagged = filtering.with_complaint_language(
        repartition_if_small(validated), lexicon
    )
    detector_tagged = filtering.with_complaint_language(
        rule_tagged.withColumnRenamed("lang", "rule_lang"), detector
    )
    sources = [
        ("complaint", detector_tagged, filtering.Eligibility().is_met()),
        ("request", admissions, intake.has_acceptable_length()),
    ]
    return DataFrame.union(
        *(
            df.select(
                F.lit(source).alias("source"),
                F.col(f"{source}_id").alias("record_id"),
                is_true(passes_other_rules).alias("passes_other_rules"),
                "rule_lang",
                "lang",
                (is_true(passes_other_rules) & is_supported(F.col("lang"))).alias(
                    "kept"
                ),
            )
            for source, df, passes_other_rules in sources
        )
    )
