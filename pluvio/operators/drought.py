"""Standardized precipitation index: how unusual a cell's rain of the last months is for the time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.stats import gamma_probability, normal_quantile

CELL = ("lat", "lon")
#: The index is limited to this range, as a fit to a few decades says nothing about rarer rain.
LIMIT = 3.0


def monthly_rain(days: DataFrame, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, month, rain`` of every month with a valid day: the mean valid value times the month's days."""
    month = F.trunc("date", "month")
    return (days.where(F.col("pr").isNotNull()).groupBy(*cell, month.alias("month")).agg(F.avg("pr").alias("_mean"))
            .select(*cell, "month", (F.col("_mean") * F.dayofmonth(F.last_day("month"))).alias("rain")))


def standardized_index(monthly: DataFrame, months: int = 3, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, month, rain, spi`` of every month whose last ``months`` months all have rain values; ``rain`` is their sum.

    The sums of one calendar month in all years are described by the share of dry ones and a gamma
    distribution of the others, fitted by Thom's estimate of maximum likelihood. ``spi`` is the
    standard normal value with the same cumulative probability. It is NULL where fewer than two
    different sums are above zero. More rain never gives a lower index.

    All windows are within a cell, so the months are shuffled once for all of them.
    """
    number = F.year("month") * 12 + F.month("month")
    last = Window.partitionBy(*cell).orderBy(number).rangeBetween(1 - months, 0)
    sums = (monthly.withColumns({"_n": F.count("rain").over(last), "_sum": F.sum("rain").over(last)})
            .where(F.col("_n") == months).select(*cell, "month", F.col("_sum").alias("rain")))

    same_month = Window.partitionBy(*cell, F.month("month"))
    wet = F.when(F.col("rain") > 0, F.col("rain"))
    fit = sums.withColumns({
        "_dry": F.avg(F.when(F.col("rain") > 0, 0.0).otherwise(1.0)).over(same_month), "_mean": F.avg(wet).over(same_month),
        "_log": F.avg(F.ln(wet)).over(same_month), "_differ": F.min(wet).over(same_month) < F.max(wet).over(same_month)})
    spread = F.greatest(F.ln("_mean") - F.col("_log"), F.lit(1e-16))
    shape = (F.sqrt(spread * 4 / 3 + 1) + 1) / (spread * 4)
    below = F.col("_dry") + (F.lit(1.0) - F.col("_dry")) * gamma_probability(F.col("_shape"), F.col("rain") * F.col("_shape") / F.col("_mean"))
    index = F.when(F.col("_differ"), normal_quantile(below, LIMIT))
    # rounding must not turn the order of two nearly equal sums around
    upwards = Window.partitionBy(*cell, F.month("month")).orderBy("rain")
    return (fit.withColumn("_shape", F.when(F.col("_differ"), shape)).withColumn("_index", index)
            .select(*cell, "month", "rain", F.max("_index").over(upwards).alias("spi")))
