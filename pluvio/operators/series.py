"""Daily series per cell and year, and how rare high rainfall is."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import broadcast_if_small

CELL = ("lat", "lon")
RETURN_YEARS = (2, 5, 10, 25, 50, 100)
EULER_GAMMA = 0.5772156649015329


def daily_values(obs: DataFrame, grid_files: DataFrame, cell: tuple[str, ...] = CELL) -> DataFrame:
    """One row per cell and date: ``*cell, year, date, pr``, NULL where there is no valid value.

    Where several files have one, the latest delivery counts, then the larger
    ``file_id``, then the later time; a missing value never replaces a valid one.
    Repeated rows make no difference, so ``obs`` need not be de-duplicated.
    """
    delivered = broadcast_if_small(grid_files.select(F.col("file_id").cast("long").alias("file_id"), "delivered_at"))
    newest = F.struct("delivered_at", "file_id", "time", "pr")
    return obs.join(delivered, "file_id").groupBy(*cell, "year", F.to_date("time").alias("date")).agg(
        F.max(F.when(F.col("pr").isNotNull(), newest))["pr"].alias("pr"))


def cell_series(days: DataFrame, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``daily_values`` as one row per cell and year: ``*cell, year, valid_days, daily``.

    ``daily`` has an element for every day of the year in order, NULL without a valid value.
    """
    years = days.groupBy(*cell, "year").agg(
        F.count("pr").alias("valid_days"), F.array_sort(F.collect_list(F.struct(F.dayofyear("date").alias("day"), "pr"))).alias("_days"))
    length = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    found = F.map_from_entries("_days")
    complete = F.transform("_days", lambda d: d["pr"])
    gaps = F.transform(F.sequence(F.lit(1), length), lambda d: F.try_element_at(found, d))
    return years.select(*cell, "year", "valid_days", F.when(F.size("_days") == length, complete).otherwise(gaps).alias("daily"))


def rainy_seasons(days: DataFrame, first_year: int, last_year: int, cell: tuple[str, ...] = CELL) -> DataFrame:
    """Rainy season of every cell and 12 months from its driest month on.

    ``*cell, season_year, onset, cessation, season_days, season_rain``. The driest
    month has the lowest mean value over all years. The rainy season is the run of days
    with the greatest sum of departures from the cell's mean value; it begins and ends
    on a day above that mean, and is NULL where there is none. Only the 12 months that
    lie within ``first_year`` to ``last_year`` count, and only with a valid value.

    A cell's days are gathered once; its seasons are then read off the one array.
    """
    valid = days.where(F.col("pr").isNotNull())
    month = lambda k: F.struct(F.avg(F.when(F.month("date") == k, F.col("pr"))).alias("mean"), F.lit(k).alias("month"))
    cells = valid.groupBy(*cell).agg(
        F.avg("pr").alias("_mean"), F.array(*[month(k) for k in range(1, 13)]).alias("_months"),
        F.array_sort(F.collect_list(F.struct("date", "pr"))).alias("_days"))
    driest = F.array_min(F.filter("_months", lambda m: m["mean"].isNotNull()))["month"]
    season = lambda date: F.year(date) - F.when(F.month(date) < F.col("_driest"), 1).otherwise(0)
    cells = cells.withColumn("_driest", driest)
    seasons = cells.select("*", F.explode(F.array_distinct(F.transform("_days", lambda d: season(d["date"])))).alias("season_year")).where(
        (F.col("season_year") >= first_year) & (F.col("season_year") <= F.lit(last_year) - F.when(F.col("_driest") > 1, 1).otherwise(0)))

    none = F.struct(F.lit(None).cast("double").alias("sum"), F.lit(0.0).alias("rain"), F.lit(None).cast("date").alias("start"), F.lit(None).cast("date").alias("end"))

    def step(state, day):
        over, run = day["pr"] - F.col("_mean"), state["run"]
        going = run["sum"].isNotNull()  # a run whose sum falls below zero is given up
        longer = F.struct((run["sum"] + over).alias("sum"), (run["rain"] + day["pr"]).alias("rain"), run["start"].alias("start"), day["date"].alias("end"))
        fresh = F.struct(over.alias("sum"), day["pr"].alias("rain"), day["date"].alias("start"), day["date"].alias("end"))
        now = F.when(going & (run["sum"] + over >= 0), longer).when(over > 0, fresh).otherwise(none)
        better = (over > 0) & (state["best"]["sum"].isNull() | (now["sum"] > state["best"]["sum"]))
        return F.struct(now.alias("run"), F.when(better, now).otherwise(state["best"]).alias("best"))

    own = F.filter("_days", lambda d: season(d["date"]) == F.col("season_year"))
    best = F.aggregate(own, F.struct(none.alias("run"), none.alias("best")), step, lambda state: state["best"])
    return seasons.select(*cell, "season_year", best.alias("_best")).select(
        *cell, "season_year", F.col("_best.start").alias("onset"), F.col("_best.end").alias("cessation"),
        (F.datediff("_best.end", "_best.start") + 1).cast("long").alias("season_days"),
        F.when(F.col("_best.start").isNotNull(), F.col("_best.rain")).alias("season_rain"))


def return_levels(obs: DataFrame, return_years: tuple[int, ...] = RETURN_YEARS, col: str = "pr",
                  cell: tuple[str, ...] = CELL) -> DataFrame:
    """Rainfall that a yearly maximum exceeds once in so many years: ``*cell, return_years, n_years, return_level``.

    A Gumbel distribution is fitted to each cell's yearly maxima by their mean and
    standard deviation. The level is NULL for a cell with a single year. Maxima do not
    change with repeated rows, so ``obs`` need not be de-duplicated.
    """
    yearly = obs.where(F.col(col).isNotNull()).groupBy(*cell, "year").agg(F.max(col).alias("top"))
    fit = yearly.groupBy(*cell).agg(F.count("top").alias("n_years"), F.avg("top").alias("_mean"), F.stddev_samp("top").alias("_std"),
                                    F.min("top").alias("_low"), F.max("top").alias("_high"))
    # mean - scale * gamma - scale * ln(-ln(1 - 1 / years)), with scale = std * sqrt(6) / pi
    steps = F.array(*[F.struct(F.lit(y).alias("years"), F.lit(-(EULER_GAMMA + math.log(-math.log(1 - 1 / y))) * math.sqrt(6) / math.pi).alias("deviations"))
                      for y in return_years])
    level = F.when(F.col("n_years") < 2, None).when(F.col("_low") == F.col("_high"), F.col("_high")).otherwise(
        F.col("_mean") + F.col("_std") * F.col("_step.deviations"))
    return fit.withColumn("_step", F.explode(steps)).select(*cell, F.col("_step.years").alias("return_years"), "n_years", level.alias("return_level"))
