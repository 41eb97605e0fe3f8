"""Positional selection along the time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_steps(obs: DataFrame, n: int = 365, time: str = "time", steps: DataFrame | None = None) -> DataFrame:
    """Rows whose time is among the first ``n`` distinct times.

    Positions count distinct times present, so an absent day is skipped. The
    distinct times are aggregated (partial map-side), the first ``n`` taken as
    a top-k, and the at most ``n`` kept times broadcast into a semi join.
    ``steps`` may give rows that are cheaper to read and have the same times.
    """
    times = (obs if steps is None else steps).select(time).distinct().orderBy(time).limit(n)
    return obs.join(F.broadcast(times), time, "left_semi")
