"""Rainfall climatology: annual totals, seasonal statistics, area-weighted yearly means and
yearly precipitation indices per cell.

The totals and statistics are aggregations over observation rows: partial
aggregates are built map-side and only they are shuffled, so a large group
(a wet year, a cell with a long series) never reaches one task as raw rows.
Multi-day totals use windows over bounded blocks of dates, never over a
cell's whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ("lat", "lon")

# Meteorological seasons by calendar month, named by the initials of their months.
SEASONS = (("DJF", (12, 1, 2)), ("MAM", (3, 4, 5)), ("JJA", (6, 7, 8)), ("SON", (9, 10, 11)))


def _value(col: str) -> Column:
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def annual_totals(obs: DataFrame, col: str = "pr", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Per (cell, year): the rainfall total over the valid days, with valid and missing day counts.

    ``*cell, year, total_precipitation, valid_days, missing_days``. A cell-year
    whose every row is missing keeps its row with a NULL total, so gaps stay
    visible instead of reading as a dry year.
    """
    x = _value(col)
    return obs.groupBy(*cell, "year").agg(
        F.sum(x).alias("total_precipitation"),
        F.count(x).alias("valid_days"),
        F.count_if(x.isNull()).alias("missing_days"),
    )


def season_of(month: Column) -> Column:
    """Meteorological season name of a calendar month (1-12)."""
    out = None
    for name, months in SEASONS:
        cond = month.isin(list(months))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def seasonal_stats(obs: DataFrame, col: str = "pr", time: str = "time", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Per cell and meteorological season, over all years: mean, maximum, valid days, total and share.

    ``*cell, season, avg_precipitation, max_precipitation, valid_days,
    total_precipitation, share_of_total``, where the share is the season's
    total over the cell's total across all seasons (NULL when that is zero).

    One aggregation per cell computes every season with conditional
    aggregates, then the four seasons are unnested; the cell total needs no
    join or window. Cells with rows but no valid value keep four rows of NULL
    statistics.
    """
    x = _value(col)
    month = F.month(F.col(time))
    aggs = []
    for name, months in SEASONS:
        in_season = month.isin(list(months))
        v = F.when(in_season, x)
        aggs += [F.sum(v).alias(f"{name}_sum"), F.count(v).alias(f"{name}_n"), F.max(v).alias(f"{name}_max")]
    per_cell = obs.groupBy(*cell).agg(*aggs, F.sum(x).alias("_total"))
    total = F.col("_total")
    seasons = F.array(*[
        F.struct(
            F.lit(name).alias("season"),
            F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n")).alias("avg_precipitation"),
            F.col(f"{name}_max").alias("max_precipitation"),
            F.col(f"{name}_n").alias("valid_days"),
            F.col(f"{name}_sum").alias("total_precipitation"),
            F.when(total != 0, F.col(f"{name}_sum") / total).alias("share_of_total"),
        )
        for name, _ in SEASONS
    ])
    return per_cell.select(*cell, F.inline(seasons))


def area_weighted_yearly_stats(valid: DataFrame, col: str = "pr", lat: str = "lat") -> DataFrame:
    """Per year: mean of valid cell-days weighted by cos(latitude), next to the unweighted mean.

    ``year, weighted_avg_precipitation, avg_precipitation, max_precipitation,
    valid_count``. On a regular latitude/longitude grid a cell's area is
    proportional to the cosine of its centre latitude, so the weighted mean is
    the area mean the unweighted one approximates. NULL when the weights sum
    to zero (only polar cells).
    """
    x = _value(col)
    w = F.cos(F.radians(F.col(lat).cast("double")))
    rows = valid.where(x.isNotNull())
    return rows.groupBy("year").agg(
        F.try_divide(F.sum(x * w), F.sum(w)).alias("weighted_avg_precipitation"),
        F.avg(x).alias("avg_precipitation"),
        F.max(x).alias("max_precipitation"),
        F.count(x).alias("valid_count"),
    )


# A wet day has at least this much rain (mm); heavy and very heavy days reach the two fixed marks.
WET_DAY_MM = 1.0
HEAVY_DAY_MM = (10.0, 20.0)
BLOCK_DAYS = 512


def rolling_day_totals(valid: DataFrame, days: int = 5, col: str = "pr", time: str = "time",
                       cell: tuple[str, ...] = CELL, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Per valid value: the total of the valid values of its cell over the ``days`` dates ending on its date.

    ``*cell, day, year, window_total``. The window runs over calendar dates, so
    an absent date adds nothing; values sharing a date (sub-daily steps) are
    all in the date's window and repeat its total, which a maximum needs no
    de-duplication for. A window per (cell, block of ``block_days``
    dates) computes the sums; each block also receives the ``days - 1`` dates
    before it as context rows, so a window group holds at most
    ``block_days + days - 1`` dates and no task holds a cell's whole series.
    """
    if block_days < days - 1:
        raise ValueError("block_days must be at least days - 1")
    x = _value(col)
    d = F.unix_date(F.to_date(F.col(time)))
    rows = valid.where(x.isNotNull()).select(*cell, d.alias("d"), x.alias("v"))
    blk = F.floor(F.col("d") / F.lit(block_days))
    # a date near the end of its block is also context for the next block
    into = F.when(F.col("d") - blk * F.lit(block_days) >= F.lit(block_days - days + 1),
                  F.array(blk, blk + F.lit(1))).otherwise(F.array(blk))
    spread = rows.select("*", blk.alias("own"), F.explode(into).alias("blk"))
    w = Window.partitionBy(*cell, "blk").orderBy("d").rangeBetween(-(days - 1), 0)
    summed = spread.withColumn("window_total", F.sum("v").over(w)).where(F.col("own") == F.col("blk"))
    day = F.date_from_unix_date(F.col("d").cast("int"))
    return summed.select(*cell, day.alias("day"), F.year(day).alias("year"), "window_total")


def climate_indices(obs: DataFrame, col: str = "pr", threshold: str = "threshold", time: str = "time",
                    cell: tuple[str, ...] = CELL, wet_mm: float = WET_DAY_MM) -> DataFrame:
    """Yearly precipitation indices per cell, from rows that carry the cell's percentile ``threshold``.

    ``*cell, year, valid_days, wet_days, prcptot, sdii, rx1day, rx5day, r10mm,
    r20mm, r95p, r95ptot``: wet days (at least ``wet_mm``) and their total,
    the mean rain of a wet day, the largest 1-day and 5-day totals (a 5-day
    window belongs to the year of its last day), days with at least 10 and
    20 mm, the wet-day total on days strictly above the threshold and its
    share of the wet-day total. Totals are 0 for a cell-year with valid days
    but no wet day, and NULL for one without valid days; ratios are NULL
    when their denominator is 0.
    """
    x = _value(col)
    wet = x >= F.lit(wet_mm)
    has_days = F.count(x) > 0

    def total(cond: Column) -> Column:
        return F.when(has_days, F.coalesce(F.sum(F.when(cond, x)), F.lit(0.0)))

    per_year = obs.groupBy(*cell, "year").agg(
        F.count(x).alias("valid_days"),
        F.count_if(wet).alias("wet_days"),
        total(wet).alias("prcptot"),
        F.max(x).alias("rx1day"),
        F.count_if(x >= F.lit(HEAVY_DAY_MM[0])).alias("r10mm"),
        F.count_if(x >= F.lit(HEAVY_DAY_MM[1])).alias("r20mm"),
        total(wet & (x > F.col(threshold))).alias("r95p"),
    )
    rx5 = rolling_day_totals(obs, 5, col, time, cell).groupBy(*cell, "year").agg(
        F.max("window_total").alias("rx5day"))
    return per_year.join(rx5, [*cell, "year"], "left").select(
        *cell, "year", "valid_days", "wet_days", "prcptot",
        F.try_divide(F.col("prcptot"), F.col("wet_days")).alias("sdii"),
        "rx1day", "rx5day", "r10mm", "r20mm", "r95p",
        F.when(F.col("prcptot") > 0, F.col("r95p") / F.col("prcptot")).alias("r95ptot"),
    )
