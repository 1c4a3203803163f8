"""Curate, route and monitor English and Hindi banking complaints on Apache Spark."""

__version__ = "0.1.0"
