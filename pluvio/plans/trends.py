"""Yearly statistics and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.numeric import fixed_decimals, grouped_integer
from pluvio.operators import climatology as cl
from pluvio.operators import temporal as tm
from pluvio.operators.extremes import with_global_threshold
from pluvio.operators.quantile import exact_quantile
from pluvio.operators.robust import robust_trends, with_significance
from pluvio.operators.spatial import cell_yearly_stats
from pluvio.session import cached, gathered
from pluvio.sources.decode import drop_missing, observations


def _yearly(spark: SparkSession, root: str) -> DataFrame:
    return tm.yearly_stats(drop_missing(observations(spark, root)))


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    return _yearly(spark, root)


def area_weighted_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean weighted by cos(latitude) cell area, next to the unweighted mean and maximum."""
    return cl.area_weighted_yearly_stats(drop_missing(observations(spark, root)))


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return tm.linear_trend(_yearly(spark, root)).select("series", *tm.FIT_COLUMNS)


def trend_fitted(spark: SparkSession, root: str) -> DataFrame:
    return tm.trend_fitted(_yearly(spark, root))


def trend_residuals(spark: SparkSession, root: str) -> DataFrame:
    return tm.trend_residuals(tm.trend_fitted(_yearly(spark, root)))


def cell_trend_map(spark: SparkSession, root: str) -> DataFrame:
    return tm.cell_trend_map(drop_missing(observations(spark, root)))


def format_labels(spark: SparkSession, root: str, q: float = 0.95) -> DataFrame:
    """Printable labels of the yearly rows: maximum with one decimal, grouped event counts, mean count.

    The mean label averages the yearly event counts over the years that had
    events. Yearly statistics and event counts come from one aggregation.
    """
    with cached(drop_missing(observations(spark, root)).select("year", "pr")) as valid:
        _, threshold = exact_quantile(valid, "pr", q, persist=False)
        per_year = gathered(with_global_threshold(valid, threshold).groupBy("year").agg(
            F.max("pr").alias("max_precipitation"),
            F.count_if(F.coalesce(F.col("pr") > F.col("threshold"), F.lit(False))).alias("extreme_event_count")))
    mean = per_year.where(F.col("extreme_event_count") > 0).agg(
        F.avg("extreme_event_count").alias("mean_count"))
    return per_year.select(
        "year",
        fixed_decimals(F.col("max_precipitation"), 1).alias("max_label"),
        grouped_integer(F.col("extreme_event_count")).alias("count_label"),
        F.concat(F.lit("Mean: "), grouped_integer(mean.scalar())).alias("mean_label"),
    )


def robust_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose yearly mean or maximum really rises or falls, by rank statistics and a bound on false finds."""
    return with_significance(robust_trends(cell_yearly_stats(observations(spark, root))))
