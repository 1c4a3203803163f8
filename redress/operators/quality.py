"""Data-quality rules for the raw export, and reports on the rows that violate them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import explode_records, is_true
from redress.functions.parsing import iso_date
from redress.functions.text import is_blank, is_missing

MIN_TEXT_LENGTH = 10
MAX_TEXT_LENGTH = 5_000

# The values allowed in each categorical column.
ALLOWED_VALUES = {
    "timely_response": ("Yes", "No"),
    "consumer_disputed": ("Yes", "No", "N/A"),
}

# Issues that cannot be handled without a sub-issue.
ISSUES_NEEDING_DETAIL = ("Fraud or scam", "Closing an account")

# Rules whose violations can be corrected at the source, mapped to the offending column.
CORRECTABLE_RULE_COLUMNS = {
    "resolved_before_received": "date_resolved",
    "sent_before_received": "date_sent_to_company",
    "disputed_in_progress": "company_response_consumer",
    "bad_zipcode": "zipcode",
    "bad_timely": "timely_response",
    "bad_disputed": "consumer_disputed",
    "missing_sub_issue": "sub_issue",
}


def received_after(cutoff_date: date) -> Column:
    """Whether a complaint was received after the given date."""
    return F.col("date_received") > F.lit(cutoff_date)


def resolved_before_received() -> Column:
    """Whether a complaint's resolved date is earlier than its received date."""
    return F.col("date_resolved") < F.col("date_received")


def is_allowed(column: str) -> Column:
    """Whether a categorical column contains one of its allowed values."""
    return F.col(column).isin(*ALLOWED_VALUES[column])


def build_row_rules(run_date: date) -> dict[str, Column]:
    """Map each row-level rule to its violation condition; a null result is not a violation."""
    text = F.col("complaint")
    received_date = F.col("date_received")
    raw_sent_date = F.col("date_sent_to_company")
    in_progress = F.col("company_response_consumer") == "In progress"
    needs_sub_issue = F.col("issue").isin(*ISSUES_NEEDING_DETAIL)
    return {
        "bad_id": ~is_true(F.col("complaint_id") > 0),
        "negative_days": F.col("time_resolved_in_days") < 0,
        "future_receipt": received_after(run_date),
        "resolved_before_received": resolved_before_received(),
        "bad_sent_date": raw_sent_date.isNotNull() & iso_date(raw_sent_date).isNull(),
        "sent_before_received": iso_date(raw_sent_date) < received_date,
        "blank_text": is_blank(text),
        "short_text": F.length(text) < MIN_TEXT_LENGTH,
        "long_text": F.length(text) > MAX_TEXT_LENGTH,
        "non_ascii_text": F.octet_length(text) > F.length(text),
        "disputed_in_progress": (F.col("consumer_disputed") == "Yes") & in_progress,
        "bad_zipcode": ~F.col("zipcode").rlike(r"\A[0-9]{5}(-[0-9]{4})?\z"),
        "bad_timely": ~is_allowed("timely_response"),
        "bad_disputed": ~is_allowed("consumer_disputed"),
        "missing_sub_issue": needs_sub_issue & is_missing(F.col("sub_issue")),
    }


def count_rule_violations(
    raw_df: DataFrame, run_date: date, n_duplicates: int | None = None
) -> DataFrame:
    """Return ``rule_name`` and ``n_violations`` for every row-level rule and ``repeated_id``.

    Counting duplicate ids costs an extra scan and shuffle unless ``n_duplicates`` is provided.
    """
    rules = build_row_rules(run_date)
    counts_df = raw_df.agg(
        *(F.count_if(condition).alias(name) for name, condition in rules.items())
    )
    if n_duplicates is not None:
        counts_df = counts_df.withColumn(
            "repeated_id", F.lit(n_duplicates).cast("long")
        )
        return counts_df.unpivot([], counts_df.columns, "rule_name", "n_violations")
    duplicate_count = F.count("*") - F.count_distinct("complaint_id")
    duplicate_count_df = raw_df.filter(F.col("complaint_id") > 0).agg(
        F.lit("repeated_id"), duplicate_count
    )
    return counts_df.unpivot([], list(rules), "rule_name", "n_violations").union(
        duplicate_count_df
    )


def find_correctable_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row per violation of a correctable rule, with the offending value."""
    rules = build_row_rules(run_date=date.max)
    checks = explode_records(
        {
            "rule_name": F.lit(name),
            "offending_value": F.col(column).cast("string"),
            "broken": rules[name],
        }
        for name, column in CORRECTABLE_RULE_COLUMNS.items()
    )
    return raw_df.select("complaint_id", checks).filter("broken").drop("broken")
