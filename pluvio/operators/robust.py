"""Trends that outliers cannot sway: Sen's slope and the Mann-Kendall test, corrected for testing many cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.stats import normal_tail
from pluvio.operators.temporal import SERIES
from pluvio.session import settled

CELL = ("lat", "lon")
#: Share of false finds allowed among the cells called significant.
FALSE_DISCOVERY = 0.05


def _pairs(points: Column) -> Column:
    """Slope between every earlier and later one of the ``points`` ``(year, x)``."""
    later = lambda a: F.filter(points, lambda b: b["year"] > a["year"])
    return F.flatten(F.transform(points, lambda a: F.transform(later(a), lambda b: (b["x"] - a["x"]) / (b["year"] - a["year"]))))


def _middle(sorted_: Column) -> Column:
    """Median of a sorted array that is not empty."""
    n = F.size(sorted_)
    return (F.get(sorted_, F.floor((n - 1) / 2).cast("int")) + F.get(sorted_, F.floor(n / 2).cast("int"))) / 2


def robust_trends(yearly: DataFrame, series: tuple[str, ...] = SERIES, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, series, n, slope, s, p_value`` of the ``series`` columns of ``yearly``, one row per cell and year.

    ``slope`` is the median slope between two years. ``s`` counts the pairs that rise minus those that
    fall, and ``p_value`` is the two-sided probability of so large an ``s`` without a trend, allowing for equal
    values. Both are NULL for a single year; years without a value are skipped. A cell's years are gathered in one row: pairs never meet in a join.
    """
    years = F.array_sort(F.collect_list(F.struct("year", *[F.col(name).cast("double").alias(name) for name in series])))

    def points(name: str) -> Column:
        return F.filter(F.transform("_years", lambda y: F.struct(y["year"].alias("year"), y[name].alias("x"))), lambda p: p["x"].isNotNull())

    each = F.array(*[F.struct(F.lit(name).alias("series"), points(name).alias("points")) for name in series])
    rows = yearly.groupBy(*cell).agg(years.alias("_years")).select(*cell, F.inline(each)).where(F.size("points") > 0)
    rows = rows.withColumns({"n": F.size("points").cast("long"), "_slopes": F.array_sort(_pairs(F.col("points")))})
    signs = F.aggregate("_slopes", F.lit(0).cast("long"), lambda total, v: total + F.signum(v).cast("long"))

    def equal(x: Column) -> Column:
        """(t - 1)(2t + 5) for a value that occurs t times; summed over all values, the usual correction."""
        t = F.size(F.filter("points", lambda other: other["x"] == x))
        return ((t - 1) * (t * 2 + 5)).cast("long")

    n = F.col("n")
    ties = F.aggregate("points", F.lit(0).cast("long"), lambda total, p: total + equal(p["x"]))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.abs("s") - 1) / F.sqrt((n * (n - 1) * (n * 2 + 5) - F.col("_ties")) / 18))
    return (rows.withColumns({"s": signs, "_ties": ties}).withColumn("_z", F.when(n > 1, z))
            .select(*cell, "series", "n", F.when(n > 1, _middle(F.col("_slopes"))).alias("slope"), "s", (normal_tail(F.col("_z")) * 2).alias("p_value")))


def with_significance(trends: DataFrame, rate: float = FALSE_DISCOVERY) -> DataFrame:
    """``trends`` with ``significant``, by Benjamini and Hochberg's rule within each ``series``.

    Of m probabilities, the largest one P with P <= rate * (number not above P) / m is the limit. Probabilities
    are counted by value first. As ranks of few years take few values, ordering them is little work.
    """
    trends = settled(trends)
    counts = trends.where(F.col("p_value").isNotNull()).groupBy("series", "p_value").agg(F.count(F.lit(1)).alias("k"))
    upwards, whole = Window.partitionBy("series").orderBy("p_value"), Window.partitionBy("series")
    ranked = counts.select("series", "p_value", F.sum("k").over(upwards).alias("k"), F.sum("k").over(whole).alias("m"))
    limits = ranked.where(F.col("p_value") <= F.lit(rate) * F.col("k") / F.col("m")).groupBy("series").agg(F.max("p_value").alias("_limit"))
    return trends.join(F.broadcast(limits), "series", "left").select(
        *trends.columns, F.coalesce(F.col("p_value") <= F.col("_limit"), F.lit(False)).alias("significant"))
