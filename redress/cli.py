"""Command-line interface for running jobs from a scheduler: ``python -m redress <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from redress.models.language_id import LanguageDetector
from redress.models.router import Router
from redress.operators.drift import RETRAIN_AFTER
from redress.plans import request_logs, schema_checks, training
from redress.plans.curation import (
    CurationSettings,
    to_feature_rows,
    curate,
    load_features,
)
from redress.plans.drift_baseline import (
    SCREENING_DIMENSIONS,
    build_baseline,
    load_baseline,
)
from redress.plans.language_screening import train_detector
from redress.plans.registry import Registry
from redress.plans.routing import route_export
from redress.plans.stages import publish_report
from redress.plans.triage import Screening, triage, write_dashboard
from redress.queries import (
    curation,
    datasets,
    drift,
    evaluation,
    intake,
    masking,
    modeling,
    profiling,
)
from redress.session import build_session
from redress.sources import schemas
from redress.sources.features import feature_table
from redress.sources.parquet import read_parquet, read_table, stream_parquet
from redress.streaming.ingest import ComplaintIngest
from redress.streaming.job import StreamingJob
from redress.streaming.monitors import (
    UnseenCategoryMonitor,
    DriftMonitor,
    OutcomeCounter,
)
from redress.streaming.triage import StreamingTriage

Options = argparse.Namespace

_OPTIONS = {
    "input": {"required": True, "help": "Parquet file or folder to read"},
    "output": {
        "required": True,
        "help": "folder that the job writes to and resumes from",
    },
    "data": {
        "required": True,
        "help": "folder that holds each table as <name>.parquet",
    },
    "registry": {"required": True, "help": "folder of the model registry"},
    "catalog": {"required": True, "help": "Parquet table of the configured labels"},
    "drift-log": {"required": True, "help": "Parquet table of drift records"},
    "schema": {"required": True, "help": "folder of the frozen schema"},
    "run-date": {
        "type": date.fromisoformat,
        "help": "latest possible receipt; default today",
    },
    "mask-first": {
        "action": "store_true",
        "help": "mask both languages before cleaning them",
    },
    "feature-table": {"help": "feature table to append the new complaints to"},
    "carry-on": {
        "action": "store_true",
        "help": "start new tables as copies of those in --data",
    },
    "baseline": {
        "help": "folder from build-baseline, to embed and screen requests with"
    },
    "drift-thresholds": {
        "type": json.loads,
        "help": "JSON, by language; default the baseline's",
    },
    "detector": {"help": "folder from learn-languages, to replace the stop-word rule"},
    "config": {
        "type": Path,
        "help": "JSON list with one training configuration per target",
    },
    "threshold": {
        "type": int,
        "default": RETRAIN_AFTER,
        "help": "drift records that count as due",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "count only drift from this UTC time on",
    },
    "remember-for": {
        "help": "forget ids after a time such as '30 days'; default never"
    },
    "every": {"help": "keep looking for files at an interval such as '1 minute'"},
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public DataFrame-returning functions of the ``queries`` package, keyed by name."""
    modules = (
        curation,
        datasets,
        drift,
        evaluation,
        intake,
        masking,
        modeling,
        profiling,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def _curate(spark: SparkSession, options: Options) -> None:
    """Curate a raw export, and optionally load it into the feature table."""
    settings = CurationSettings(
        mask_first=options.mask_first, detector=options.detector
    )
    run_date = options.run_date or date.today()
    curated_df = curate(
        spark, options.input, options.output, run_date, options.data, settings
    )
    if options.feature_table:
        target_table = feature_table(spark, options.feature_table)
        if options.carry_on:
            target_table.seed(read_table(spark, options.data, "labeled_complaints"))
        publish_report(
            spark,
            options.output,
            "load",
            load_features(to_feature_rows(curated_df), target_table),
        )


def _freeze_schema(spark: SparkSession, options: Options) -> None:
    """Save the schema and value domains of a trusted export."""
    schema_checks.freeze(spark.read.parquet(options.input), options.output)


def _check_schema(spark: SparkSession, options: Options) -> None:
    """Validate an incoming batch against the frozen schema."""
    batch_df = spark.read.parquet(options.input)
    schema_checks.validate_incoming_batch(
        batch_df, options.schema, options.output
    ).show()


def _train(spark: SparkSession, options: Options) -> None:
    """Train, audit and promote the routing models from a feature table."""
    training.train_routing(
        spark,
        _get_training_paths(options),
        options.output,
        _load_training_configs(options),
    ).show()


def _train_baselines(spark: SparkSession, options: Options) -> None:
    """Compare the English product baseline models on a feature table and register the best one."""
    training.train_baselines(
        spark, options.input, options.output, options.registry
    ).show()


def _retrain(spark: SparkSession, options: Options) -> None:
    """Retrain the routing models if the drift log has enough records."""
    drift_log_df = read_parquet(spark, options.drift_log, schemas.DRIFT_LOG)
    training.retrain_if_drifted(
        drift_log_df,
        _get_training_paths(options),
        options.output,
        options.threshold,
        options.since,
        _load_training_configs(options),
    ).show()


def _build_baseline(spark: SparkSession, options: Options) -> None:
    """Embed a feature table as a drift baseline and calibrate its thresholds."""
    labeled_df = read_parquet(spark, options.input, schemas.LABELED_COMPLAINTS)
    build_baseline(labeled_df, options.output, dimensions=SCREENING_DIMENSIONS)


def _learn_languages(spark: SparkSession, options: Options) -> None:
    """Train a language detector on the documents and feature table in a data folder."""
    tables = (
        read_table(spark, options.data, name)
        for name in ("documents", "labeled_complaints")
    )
    train_detector(*tables, options.output)


def _route(spark: SparkSession, options: Options) -> None:
    """Label a raw export with the registered models."""
    route_export(spark, options.registry, options.input, options.output)


def _triage(spark: SparkSession, options: Options) -> None:
    """Triage a batch of requests with the registered models."""
    requests_df = read_parquet(spark, options.input, schemas.INTAKE_REQUESTS)
    logs = request_logs.all_logs(spark, options.output)
    if options.carry_on:
        request_logs.seed_logs(spark, options.data, logs)
    triage(
        requests_df, *_load_screening_and_router(spark, options), logs, options.output
    )
    write_dashboard(logs["service_logs"], options.output)


def _stream_triage(spark: SparkSession, options: Options) -> None:
    """Triage requests as their files arrive."""
    screening, router = _load_screening_and_router(spark, options)
    fast_screening = replace(screening, exact_scores=False)
    job = StreamingTriage(
        spark,
        options.output,
        fast_screening,
        router,
        options.remember_for,
        with_events=True,
    )
    if options.carry_on:
        request_logs.seed_logs(spark, options.data, job.logs)
    _run_streaming_job(job, "intake_requests", options)


def _stream_ingest(spark: SparkSession, options: Options) -> None:
    """Merge incoming export files into the validated table."""
    _run_streaming_job(
        ComplaintIngest(spark, options.output, options.run_date), "complaints", options
    )


def _stream_drift(spark: SparkSession, options: Options) -> None:
    """Count incoming drift records and flag when retraining is due."""
    _run_streaming_job(
        DriftMonitor(spark, options.output, options.threshold), "drift_log", options
    )


def _stream_outcomes(spark: SparkSession, options: Options) -> None:
    """Aggregate the service log into hourly outcome counts."""
    _run_streaming_job(
        OutcomeCounter(spark, options.output, options.remember_for),
        "service_logs",
        options,
    )


def _stream_categories(spark: SparkSession, options: Options) -> None:
    """Alert on category values that are not in the frozen schema."""
    columns = schema_checks.CATEGORY_COLUMNS
    expectations = schema_checks.load_expectations(spark, options.schema, columns)
    _run_streaming_job(
        UnseenCategoryMonitor(spark, options.output, expectations),
        "complaints",
        options,
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data folder, and show or save its result."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show()


def _get_training_paths(options: Options) -> training.TrainingPaths:
    return training.TrainingPaths(options.input, options.catalog, options.registry)


def _load_training_configs(options: Options) -> Sequence[training.TrainingConfig]:
    if options.config is None:
        return training.DEFAULT_CONFIGS
    return [
        training.TrainingConfig.from_dict(c)
        for c in json.loads(options.config.read_text())
    ]


def _load_screening_and_router(
    spark: SparkSession, options: Options
) -> tuple[Screening, Router]:
    router = Router.load(spark, Registry(spark, options.registry).model_paths())
    overrides = {"mask_first": options.mask_first}
    if options.baseline:
        overrides |= load_baseline(spark, options.baseline)._asdict()
    if options.drift_thresholds:
        overrides["thresholds"] = options.drift_thresholds
    if options.detector:
        overrides["detector"] = LanguageDetector.load(spark, options.detector)
    return Screening.load(spark, options.data, **overrides), router


def _run_streaming_job(job: StreamingJob, table_name: str, options: Options) -> None:
    stream_df = stream_parquet(job.spark, options.input, schemas.TABLES[table_name])
    job.start(stream_df, options.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="redress", description="Complaint analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "curate",
        _curate,
        "input output data run-date mask-first detector feature-table carry-on",
    )
    add_command("learn-languages", _learn_languages, "data output")
    add_command("freeze-schema", _freeze_schema, "input output")
    add_command("check-schema", _check_schema, "input output schema")
    add_command("train", _train, "input output catalog registry config")
    add_command("train-baselines", _train_baselines, "input output registry")
    add_command(
        "retrain",
        _retrain,
        "input output catalog registry config drift-log threshold since",
    )
    add_command("build-baseline", _build_baseline, "input output")
    add_command("route", _route, "input output registry")
    screening_options = "mask-first detector baseline drift-thresholds"
    triage_options = f"input output data registry carry-on {screening_options}"
    add_command("triage", _triage, triage_options)
    add_command("stream-triage", _stream_triage, f"{triage_options} every remember-for")
    add_command("stream-ingest", _stream_ingest, "input output run-date every")
    add_command("stream-drift", _stream_drift, "input output threshold every")
    add_command("stream-outcomes", _stream_outcomes, "input output every remember-for")
    add_command("stream-categories", _stream_categories, "input output schema every")
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("--save-to", help="new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("redress").setLevel(logging.INFO)
    options.run(build_session(), options)
