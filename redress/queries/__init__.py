"""Entry points for all jobs and reports, each taking a Spark session and a data directory.

The data directory is a read-only input that holds each table in ``sources.schemas.TABLES`` as
``<name>.parquet``. Queries write to a new directory under ``spark.checkpoint.dir``. To choose the
output directory, call the underlying function in ``plans`` or ``streaming`` directly.

Each ``*_sql`` module defines DuckDB reference queries used to test the corresponding Spark module.
"""
