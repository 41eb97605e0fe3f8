"""Whole analysis jobs: one load, several stored result tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import extremes as ex
from pluvio.operators import quantile as qt
from pluvio.operators import spatial as sp
from pluvio.operators import temporal as tm
from pluvio.operators.histogram import histogram
from pluvio.operators.slicing import first_steps
from pluvio.session import BROADCAST_MAX_ROWS, output_dir
from pluvio.sources.decode import drop_missing, observations
from pluvio.sources.sinks import write_results, write_table, write_tables

Q = 0.95


def climate_report(valid: DataFrame, out: str, q: float = Q, bins: int = 60) -> DataFrame:
    """Spatial, trend and extreme analyses of valid observations under one global percentile.

    The observations are read once and cached (memory and disk; lost blocks
    are rebuilt from lineage) for every output. Stored under ``out``:
    ``spatial_stats``, ``yearly_stats``, ``linear_trend``, ``extreme_summary``,
    ``histogram`` and the yearly ``report``, which is returned: per year the
    mean and maximum, both trend lines at that year, the threshold and the
    year's event count.
    """
    cached = drop_missing(valid).select("lat", "lon", "pr", "year").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, lo, hi, threshold = qt.quantile_summary(cached, "pr", q, persist=False)
        yearly_events = ex.with_global_threshold(cached, threshold).groupBy("year").agg(
            F.avg("pr").alias("avg_precipitation"), F.max("pr").alias("max_precipitation"),
            F.count_if(F.coalesce(F.col("pr") > F.col("threshold"), F.lit(False))).alias("extreme_event_count"))
        yearly_events = write_table(yearly_events, f"{out}/yearly_events")
        yearly = yearly_events.select("year", "avg_precipitation", "max_precipitation")
        fitted = tm.trend_fitted(yearly)
        trend_cols = fitted.groupBy("year").agg(
            F.max(F.when(F.col("series") == "avg_precipitation", F.col("fitted"))).alias("trend_avg"),
            F.max(F.when(F.col("series") == "max_precipitation", F.col("fitted"))).alias("trend_max"))
        report = yearly_events.join(trend_cols, "year", "left").select(
            "year", "avg_precipitation", "max_precipitation", "trend_avg", "trend_max",
            F.lit(threshold).cast("double").alias("threshold"), "extreme_event_count")
        write_tables({
            "spatial_stats": sp.spatial_stats(cached),
            "yearly_stats": yearly,
            "linear_trend": tm.linear_trend(yearly).select("series", *tm.FIT_COLUMNS),
            "extreme_summary": ex.extreme_summary(cached, threshold),
            "histogram": histogram(cached, "pr", bins, threshold, value_range_=(lo, hi)),
            "report": report,
        }, out)
        return valid.sparkSession.read.parquet(f"{out}/report")
    finally:
        cached.unpersist()


def dense_report(obs: DataFrame, out: str, q: float = Q, bins: int = 60, first_n: int = 365) -> DataFrame:
    """Array-style analysis under each cell's own percentile, empty groups kept.

    One aggregation per cell gives the dense statistics and the threshold
    field; the threshold is joined back on the cell (broadcast at runtime when
    small) and one aggregation per year gives the dense yearly statistics and
    event counts. Stored under ``out``: ``spatial_stats_dense``,
    ``cell_quantile``, ``histogram_first_steps``, ``extreme_total_cell`` and the
    yearly ``report``, which is returned.
    """
    cached = obs.select("time", "lat", "lon", "pr", "year").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        field = cached.groupBy("lat", "lon").agg(
            F.avg("pr").alias("avg_precipitation"), F.max("pr").alias("max_precipitation"),
            F.count("pr").alias("n"), F.percentile("pr", F.lit(q)).alias("threshold"))
        cells = write_table(field, f"{out}/cell_fields")
        mean_threshold, n_cells = cells.agg(F.avg("threshold"), F.count(F.lit(1))).first()
        yearly = ex.with_cell_threshold(cached, cells, broadcast=n_cells <= BROADCAST_MAX_ROWS).groupBy("year").agg(
            F.avg("pr").alias("avg_precipitation"), F.max("pr").alias("max_precipitation"),
            F.count_if(ex.is_event()).alias("extreme_event_count"))
        report = write_table(yearly.withColumn("mean_threshold", F.lit(mean_threshold).cast("double")),
                             f"{out}/report")
        sliced = drop_missing(first_steps(cached, first_n)).select("pr")
        write_tables({
            "spatial_stats_dense": cells.select("lat", "lon", "avg_precipitation", "max_precipitation"),
            "cell_quantile": cells.select("lat", "lon", "n", "threshold"),
            "histogram_first_steps": histogram(sliced, "pr", bins, mean_threshold),
            "extreme_total_cell": report.agg(F.sum("extreme_event_count").cast("long").alias("event_count")),
        }, out)
        return report
    finally:
        cached.unpersist()


def climate_report_job(spark: SparkSession, root: str, q: float = Q, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "climate_report", root)
    return climate_report(observations(spark, root), out, q)


def dense_report_job(spark: SparkSession, root: str, q: float = Q, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "dense_report", root)
    return dense_report(observations(spark, root, by_cell=True), out, q)


def write_result_tables(spark: SparkSession, root: str, q: float = Q, bins: int = 60,
                        out: str | None = None) -> DataFrame:
    """Write the six main result tables under one folder and report their row counts.

    The valid observations are decoded and de-duplicated once and cached for
    all six tables; the global percentile (and the histogram range from its
    first pass) is computed once, and the tables are written by concurrent
    jobs.
    """
    out = out or output_dir(spark, "write_results", root)
    valid = drop_missing(observations(spark, root)).select("lat", "lon", "pr", "year").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        _, lo, hi, threshold = qt.quantile_summary(valid, "pr", q, persist=False)
        yearly = tm.yearly_stats(valid)
        return write_results({
            "spatial_stats": sp.spatial_stats(valid),
            "yearly_stats": yearly,
            "linear_trend": tm.linear_trend(yearly).select("series", *tm.FIT_COLUMNS),
            "extreme_summary": ex.extreme_summary(valid, threshold),
            "extremes_by_year": ex.event_counts(ex.with_global_threshold(valid, threshold), ["year"], keep_empty=False),
            "histogram": histogram(valid, "pr", bins, threshold, value_range_=(lo, hi)),
        }, out)
    finally:
        valid.unpersist()
