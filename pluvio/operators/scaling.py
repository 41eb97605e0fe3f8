"""Speedup and efficiency of logged analysis runs across core counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scaling_metrics(runs: DataFrame, by: tuple[str, ...] = ("workload", "backend")) -> DataFrame:
    """Per series and core count: mean seconds, speedup, efficiency, ideal and fastest.

    Only finished runs count (status 'ok' with a time); repeated runs at one
    core count are averaged. The baseline is the series' smallest core count.
    """
    secs = F.nanvl(F.col("seconds").cast("double"), F.lit(None).cast("double"))
    ok = runs.where((F.col("status") == "ok") & secs.isNotNull())
    per = ok.groupBy(*by, F.col("cores").cast("int").alias("cores")).agg(F.avg(secs).alias("seconds"))
    series = Window.partitionBy(*by)
    ordered = series.orderBy("cores").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    baseline = F.first("seconds").over(ordered)
    speedup = F.try_divide(baseline, F.col("seconds"))
    return per.select(
        *by, "cores", "seconds",
        speedup.alias("speedup"),
        (speedup / F.col("cores")).alias("efficiency"),
        F.col("cores").cast("double").alias("ideal"),
        (F.col("seconds") == F.min("seconds").over(series)).alias("fastest"),
    )
