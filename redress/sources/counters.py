"""Metrics collected during a table write, without an extra pass over the data."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ObservedCounters:
    """Named aggregate metrics observed on a single query plan.

    Attach observations after the plan's last shuffle: Spark counts each final-stage task once,
    but double-counts earlier stages when it recomputes them.
    """

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame, **totals: Column) -> DataFrame:
        """Return ``df`` with the aggregate expressions in ``totals`` observed as named metrics."""
        observation = Observation()
        self._observations.append(observation)
        return df.observe(
            observation, *(expr.alias(name) for name, expr in totals.items())
        )

    def count(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``df`` with its row count observed as ``name``."""
        return self.watch(df, **{name: F.count("*")})

    def values(self) -> dict:
        """Return all observed metrics. Call this only after the plan has executed."""
        return {
            name: value for obs in self._observations for name, value in obs.get.items()
        }
