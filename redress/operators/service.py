"""Intake service events, and the counts and success rates aggregated from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.operators.intake import DRIFTED, MALFORMED, NOT_ADMITTED
from redress.operators.language import is_supported
from redress.operators.partitioning import deduplicate_by_key

# The event type counted by each daily metric.
COUNT_METRIC_EVENTS = {
    "n_requests": "REQUEST-RECEIVED",
    "n_invalid": "VALIDATION-ERROR",
    "n_drifted": "DRIFT-DETECTED",
    "n_drift_failures": "DRIFT-DETECTION-FAILED",
}

# The (success, failure) event types for each rate metric.
RATE_METRIC_EVENTS = {
    "product_success_rate": ("PRODUCT-PREDICTION-SUCCESS", "PRODUCT-PREDICTION-ERROR"),
    "department_success_rate": (
        "DEPARTMENT-PREDICTION-SUCCESS",
        "DEPARTMENT-PREDICTION-ERROR",
    ),
}


def triage_events(outcomes_df: DataFrame) -> DataFrame:
    """Return each well-formed request's events, sequenced by ``event_no``, without its text."""
    error_code = F.col("error_code")
    similarity = F.col("max_cosine_similarity")
    is_rejected = error_code.eqNullSafe(NOT_ADMITTED)
    is_accepted = error_code.isNull()
    rules = [
        ("REQUEST-RECEIVED", "INFO", F.lit(True)),
        ("Language-UNRECOGNISED", "WARNING", ~is_supported(F.col("lang"))),
        ("VALIDATION-ERROR", "WARNING", is_rejected),
        ("DRIFT-DETECTED", "WARNING", error_code == DRIFTED),
        ("DRIFT-DETECTION-FAILED", "ERROR", ~is_rejected & similarity.isNull()),
        *((success, "INFO", is_accepted) for success, _ in RATE_METRIC_EVENTS.values()),
    ]
    event_types, severities, conditions = map(list, zip(*rules))
    event_no = F.col("event_no")
    return (
        outcomes_df.filter(~error_code.eqNullSafe(MALFORMED))
        .select("*", F.posexplode(F.array(*conditions)).alias("event_no", "applies"))
        .filter("applies")
        .select(
            *(
                "request_id",
                "received_at",
                event_no,
                F.lit(1).cast("long").alias("event_count"),
            ),
            F.lit(event_types)[event_no].alias("event_type"),
            F.lit(severities)[event_no].alias("severity"),
            F.when(event_no == 1, F.col("lang")).alias("lang"),
            F.when(event_no == 0, similarity).alias("max_cosine_similarity"),
            F.when(event_no == 0, F.col("most_similar_ref_id")).alias(
                "most_similar_ref_id"
            ),
        )
    )


def build_daily_dashboard(logs_df: DataFrame) -> DataFrame:
    """Aggregate metrics for each day with log entries; a rate is null if there were no calls."""

    def sum_events(outcome: str) -> Column:
        return F.sum(
            F.when(F.col("outcome") == outcome, F.col("n_events")).otherwise(0)
        )

    return (
        _deduplicate_log_entries(logs_df)
        .groupBy(F.col("ts").cast("date").alias("log_day"))
        .agg(
            *(
                sum_events(outcome).alias(name)
                for name, outcome in COUNT_METRIC_EVENTS.items()
            ),
            *(
                F.try_divide(
                    sum_events(success), sum_events(success) + sum_events(failure)
                ).alias(name)
                for name, (success, failure) in RATE_METRIC_EVENTS.items()
            ),
        )
    )


def count_hourly_outcomes(
    logs_df: DataFrame, dedup_retention: str | None = None
) -> DataFrame:
    """Sum ``n_events`` per hourly window and outcome, for batch or streaming input.

    Windows are never finalized, because entries can arrive days late and must still be counted.
    """
    return (
        _deduplicate_log_entries(
            logs_df.filter(F.col("event_type").isNotNull()), dedup_retention
        )
        .groupBy(F.window("ts", "1 hour"), "outcome")
        .agg(F.sum("n_events").alias("n_events"))
        .select(F.col("window.start").alias("window_start"), "outcome", "n_events")
    )


def _deduplicate_log_entries(
    logs_df: DataFrame, dedup_retention: str | None = None
) -> DataFrame:
    # Error event types include the exception text after a newline, so keep only the first line.
    outcome = F.substring_index("event_type", "\n", 1).alias("outcome")
    entries_df = logs_df.select(
        "log_id", "ts", outcome, F.zeroifnull("event_count").alias("n_events")
    )
    return deduplicate_by_key(entries_df, "log_id", dedup_retention)
