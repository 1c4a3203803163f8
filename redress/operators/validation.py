"""Enforcing the id, date, length and allowed-value rules on the raw export."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.core import is_true
from redress.functions.parsing import iso_date
from redress.operators import quality
from redress.operators.partitioning import keep_first


def deduplicate_by_id(
    raw_df: DataFrame, dedup_fn: Callable[..., DataFrame] = keep_first
) -> DataFrame:
    """Return one row per positive ``complaint_id``, filling null tags with ``"None"``.

    Among duplicates, the first row when sorted by all columns is kept, so the result does not
    depend on input order. For a stored table, ``dedup_fn`` may be ``keep_first_of_stored``.
    """
    return dedup_fn(
        raw_df.filter(has_valid_id()).fillna({"tags": "None"}), ["complaint_id"]
    )


def has_valid_id() -> Column:
    """Whether ``complaint_id`` is positive."""
    return F.col("complaint_id") > 0


def has_valid_dates(run_date: date) -> Column:
    """Whether the received date is on or before the run and resolved dates; null dates pass."""
    return ~is_true(
        quality.received_after(run_date) | quality.resolved_before_received()
    )


def repair_values(complaints_df: DataFrame) -> DataFrame:
    """Clamp negative durations, parse the sent date, truncate text and null disallowed values."""
    days = F.col("time_resolved_in_days")
    categorical_columns = [
        name for name in quality.ALLOWED_VALUES if name in complaints_df.columns
    ]
    return complaints_df.withColumns(
        {
            "time_resolved_in_days": F.when(days < 0, 0).otherwise(days),
            "date_sent_to_company": iso_date(F.col("date_sent_to_company")),
            "complaint": F.substring("complaint", 1, quality.MAX_TEXT_LENGTH),
            **{
                name: F.when(quality.is_allowed(name), F.col(name))
                for name in categorical_columns
            },
        }
    )


def enforce_row_rules(complaints_df: DataFrame, run_date: date) -> DataFrame:
    """Drop rows with invalid dates and repair the values of the rest."""
    return repair_values(complaints_df.filter(has_valid_dates(run_date)))


def validate(raw_df: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate by id, then enforce row rules. A dropped row is not replaced by a duplicate."""
    return enforce_row_rules(deduplicate_by_id(raw_df), run_date)
