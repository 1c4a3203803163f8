"""Live intake queries, from JSON request parsing to logging, agent assignment and service metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redress.models.router import Router
from redress.operators import intake, pii, routing, service
from redress.operators.labels import TARGETS
from redress.operators.lexicon import Lexicon
from redress.operators.partitioning import repartition_if_small
from redress.plans import request_logs, triage
from redress.plans.request_logs import TEXT_COLUMNS
from redress.plans.triage import Screening
from redress.queries.modeling import fit_and_reload_router
from redress.session import run_concurrently
from redress.sources import schemas
from redress.sources.parquet import read_table, stream_table
from redress.sources.workspace import checkpoint, new_scratch_path
from redress.streaming.monitors import OutcomeCounter
from redress.streaming.triage import StreamingTriage


def admit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, setting an error code unless the text is English or Hindi of valid length."""
    parsed = intake.parse(repartition_if_small(_read_requests(spark, data_dir)))
    validated = intake.admit(parsed, Lexicon(read_table(spark, data_dir, "lexicon")))
    return intake.without_redeliveries(
        validated.select("request_id", "n_words", "lang", "error_code")
    )


def mask_pii_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask PII, standalone numbers and gendered pronouns in request text."""
    rules = pii.intake_rules(read_table(spark, data_dir, "pii_rules"))
    masked_text = pii.mask(F.col("text"), rules).alias("masked_text")
    return _load_request_texts(spark, data_dir).select("request_id", masked_text)


def normalize_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and mask request text for classification and logging."""
    return _normalize_requests(spark, data_dir, mask_first=False)


def normalize_intake_masking_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize request text, masking PII in both languages before removing punctuation."""
    return _normalize_requests(spark, data_dir, mask_first=True)


def triage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch intake pipeline, assigning each request an error code or both labels."""
    output_dir = new_scratch_path(spark, "triage")
    logs = request_logs.both_logs(spark, output_dir)
    request_logs.seed_logs(spark, data_dir, logs)
    screening, router = _build_screening_and_router(spark, data_dir)
    outcomes = triage.triage(
        _read_requests(spark, data_dir), screening, router, logs, output_dir
    )
    return outcomes.drop("received_at", "most_similar_ref_id")


def triage_service_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage a batch, write the dashboard and return the events added to a copy of the service log."""
    output_dir = new_scratch_path(spark, "triage")
    logs = request_logs.all_logs(spark, output_dir)
    request_logs.seed_logs(spark, data_dir, logs)
    triage.triage(
        _read_requests(spark, data_dir),
        *_build_screening_and_router(spark, data_dir),
        logs,
        output_dir,
    )
    triage.write_dashboard(logs["service_logs"], output_dir)
    new_events = logs["service_logs"].read().dropna(subset=["request_id"])
    return new_events.select(
        *(
            "request_id",
            "event_type",
            "log_id",
            "ts",
            "severity",
            "lang",
            "event_count",
        ),
        *("max_cosine_similarity", "most_similar_ref_id"),
    )


def stream_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage a file stream and return each request's outcome with its single log entry, if any."""
    output_dir = new_scratch_path(spark, "live-triage")
    job = StreamingTriage(
        spark,
        output_dir,
        *_build_screening_and_router(spark, data_dir, exact_scores=False),
    )
    request_logs.seed_logs(spark, data_dir, job.logs)
    return job.catch_up(stream_table(spark, data_dir, "intake_requests")).select(
        "request_id",
        "lang",
        "error_code",
        "processed_text",
        "logged_in",
        "entity_id",
        *TARGETS,
    )


def append_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted requests twice to a copy of the prediction log and return the full log."""
    requests = intake.without_redeliveries(_read_requests(spark, data_dir))
    outcomes = triage.decide(
        requests, *_build_screening_and_router(spark, data_dir, exact_scores=False)
    )
    log_records = _append_twice(spark, data_dir, "prediction_log", outcomes)
    return log_records.select(
        "entity_id", "request_id", *TEXT_COLUMNS.values(), *TARGETS
    )


def append_drift_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append drifted requests twice to a copy of the drift log and return the new rows."""
    requests = intake.without_redeliveries(_read_requests(spark, data_dir))
    outcomes = Screening.load(spark, data_dir, exact_scores=False).apply(requests)
    log_records = _append_twice(spark, data_dir, "drift_log", outcomes)
    return log_records.dropna(subset=["request_id"]).select(
        "request_id", *schemas.DRIFT_LOG.names
    )


def assign_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log with duplicate entity IDs from concurrent writes reassigned."""
    return routing.reassign_duplicate_ids(read_table(spark, data_dir, "prediction_log"))


def assign_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each routed complaint to an available agent matching its language and department."""
    log, agents = (
        read_table(spark, data_dir, name) for name in ("prediction_log", "agents")
    )
    return routing.assign_agents(log, agents)


def service_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily request, rejection and drift counts, and prediction success rates per target."""
    return service.build_daily_dashboard(read_table(spark, data_dir, "service_logs"))


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the service log stream into hourly counts per outcome."""
    counter = OutcomeCounter(spark, new_scratch_path(spark, "outcome-counts"))
    return counter.catch_up(stream_table(spark, data_dir, "service_logs"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_requests")


def _load_request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = intake.parse(_read_requests(spark, data_dir)).select("request_id", "text")
    return repartition_if_small(
        intake.without_redeliveries(parsed).filter(F.col("text").isNotNull())
    )


def _normalize_requests(
    spark: SparkSession, data_dir: str, mask_first: bool
) -> DataFrame:
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    rules = pii.intake_rules(read_table(spark, data_dir, "pii_rules"))
    texts_with_lang = intake.admit(
        _load_request_texts(spark, data_dir), lexicon
    ).select("request_id", "lang", "text")
    return intake.normalize(texts_with_lang, lexicon, rules, mask_first)


def _build_screening_and_router(
    spark: SparkSession, data_dir: str, exact_scores: bool = True
) -> tuple[Screening, Router]:
    screening, router = run_concurrently(
        spark,
        lambda: Screening.load(spark, data_dir, exact_scores=exact_scores),
        lambda: fit_and_reload_router(spark, data_dir),
    )
    return screening, router


def _append_twice(
    spark: SparkSession, data_dir: str, name: str, outcomes: DataFrame
) -> DataFrame:
    log = request_logs.both_logs(spark, new_scratch_path(spark, "logs"))[name]
    log.seed(read_table(spark, data_dir, name))
    outcomes = checkpoint(outcomes)
    log.append(outcomes)
    log.append(outcomes)
    return log.read()
