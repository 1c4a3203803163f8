"""Text cleaning, PII masking and masking audits for complaint narratives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redress.functions.text import normalize_digits, clean_redactions, split_on_space
from redress.operators import pii
from redress.operators.abuse import ABUSE_TAG
from redress.operators.language import ENGLISH
from redress.operators.lexicon import Lexicon

NARRATIVES = ("complaint", "complaint_hindi")


def clean_narratives(complaints: DataFrame) -> DataFrame:
    """Strip redaction marks, most punctuation and extra whitespace from both narratives."""
    return complaints.withColumns(
        {name: clean_redactions(F.col(name)) for name in NARRATIVES}
    )


def clean_then_mask(
    complaints: DataFrame, rules: Sequence[pii.MaskingRule]
) -> DataFrame:
    """Clean both narratives, then mask PII in the English one.

    Rules that rely on punctuation, such as the email address rule, no longer match after
    cleaning. ``mask_then_clean`` does not have this limitation.
    """
    return clean_narratives(complaints).withColumn(
        "complaint", pii.mask(F.col("complaint"), rules)
    )


def mask_then_clean(
    complaints: DataFrame, rules: Sequence[pii.MaskingRule]
) -> DataFrame:
    """Mask PII in both narratives, then clean them while preserving the placeholders."""

    def anonymize(text: Column) -> Column:
        return clean_redactions(pii.mask(text, rules), keep_tags=pii.tags_of(rules))

    return complaints.withColumns({name: anonymize(F.col(name)) for name in NARRATIVES})


def mask_clean_and_mask(
    complaints: DataFrame, rules: Sequence[pii.MaskingRule]
) -> DataFrame:
    """Normalize digits across both scripts, apply ``mask_then_clean``, then mask again.

    Cleaning joins digits separated by slashes or newlines, which can expose new numbers to mask.
    """
    normalized_df = complaints.withColumns(
        {name: normalize_digits(F.col(name)) for name in NARRATIVES}
    )
    remasked_cols = {name: pii.mask_again(F.col(name), rules) for name in NARRATIVES}
    return mask_then_clean(normalized_df, rules).withColumns(remasked_cols)


def build_masking_audit(
    complaints: DataFrame,
    rules: Sequence[pii.MaskingRule],
    lexicon: Lexicon,
    group_col: str = "company",
) -> DataFrame:
    """Return replacement counts and the count and share of affected complaints by group and tag."""
    abusive_words = lexicon.abusive_words(ENGLISH)
    matches_df = abusive_words.with_hits(
        complaints, split_on_space(F.col("complaint")), "_abuse"
    )
    # Also count each complaint once under a null tag to get the group size in the same pass.
    tags = F.lit([*pii.tags_of(rules), ABUSE_TAG, None])
    pii_counts = pii.mask_and_count(F.col("complaint"), rules)["per_tag"]
    counts = F.concat(pii_counts, F.array(F.size("_abuse"), F.lit(1)))
    totals_df = (
        matches_df.select(group_col, F.posexplode(counts).alias("tag_no", "n_masked"))
        .filter(F.col("n_masked") > 0)
        .withColumn("tag", tags[F.col("tag_no")])
        .groupBy(group_col, "tag")
        .agg(F.sum("n_masked").alias("n_masked"), F.count("*").alias("n_complaints"))
    )
    group_size = F.max("n_complaints").over(Window.partitionBy(group_col))
    return totals_df.withColumn("share", F.col("n_complaints") / group_size).dropna(
        subset=["tag"]
    )
