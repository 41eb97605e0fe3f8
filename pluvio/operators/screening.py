"""Quality control of daily rainfall: impossible, stuck and climatologically implausible values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ("lat", "lon")
#: The most rain ever measured in a day, in mm.
RECORD_MM = 1825.0
#: So many equal days in a row, above zero, are a stuck gauge.
STUCK_DAYS = 20
#: A value is an outlier from this many times the 95th percentile of wet days near its calendar day.
OUTLIER_FACTOR, NEAR_DAYS, LEAST_VALUES = 9.0, 14, 20


def _calendar_day(date: Column) -> Column:
    """Month and day as a number; 29 February counts as the 28th."""
    number = F.month(date) * 100 + F.dayofmonth(date)
    return F.when(number == 229, 228).otherwise(number)


def _with_limits(days: DataFrame, q: float, cell: tuple[str, ...]) -> DataFrame:
    """The rows of ``days`` with ``suspect_from``, NULL where too few wet days lie near the row's calendar day, in any year.

    A cell's values of one calendar day are near the same calendar days in every year, but for those whose
    surroundings hold a 29 February. So they are gathered first, and what is copied to each near day are few arrays.
    The rows themselves go along to their own calendar day only, so they need not be joined to its limit.
    """
    leap_day = F.date_sub(F.make_date(F.year("date"), F.lit(3), F.lit(1)), 1)
    across = (F.dayofmonth(leap_day) == 29) & (F.abs(F.datediff("date", leap_day)) <= NEAR_DAYS)
    same_day = days.groupBy(*cell, F.month("date"), F.dayofmonth("date"), across).agg(
        F.min("date").alias("_date"), F.collect_list(F.when(F.col("pr") > 0, F.col("pr"))).alias("_values"),
        F.collect_list(F.struct(*[c for c in days.columns if c not in cell])).alias("_rows"))
    around = F.transform(F.sequence(F.lit(-NEAR_DAYS), F.lit(NEAR_DAYS)), lambda k: F.date_add("_date", k))
    around = F.transform(F.filter(around, lambda d: (F.month(d) != 2) | (F.dayofmonth(d) != 29)), _calendar_day)
    own = F.when(F.col("calendar_day") == _calendar_day(F.col("_date")), F.col("_rows"))
    near = same_day.select("*", F.explode(around).alias("calendar_day")).select(*cell, "calendar_day", "_values", own.alias("_rows")).groupBy(*cell, "calendar_day").agg(
        F.sort_array(F.flatten(F.collect_list("_values"))).alias("_sorted"), F.flatten(F.collect_list("_rows")).alias("_rows"))
    near = near.withColumn("_at", (F.size("_sorted") - 1) * F.lit(q))
    low, high = (F.get("_sorted", f("_at").cast("int")) for f in (F.floor, F.ceil))
    limit = F.when(F.size("_sorted") >= LEAST_VALUES, (low + (high - low) * (F.col("_at") - F.floor("_at"))) * OUTLIER_FACTOR)
    return near.select(*cell, limit.alias("suspect_from"), "_rows").select(*cell, "suspect_from", F.inline("_rows"))


def _stuck(days: DataFrame, cell: tuple[str, ...]) -> DataFrame:
    """``*cell, date, pr, _stuck``: whether the date belongs to ``STUCK_DAYS`` consecutive ones with the same value above 0.

    A cell's days are gathered in order once, and its few stuck dates are read off them.
    """
    cells = days.groupBy(*cell).agg(F.sort_array(F.collect_list(F.struct("date", "pr"))).alias("_days"))
    start = F.struct(F.lit(None).cast("date").alias("first"), F.lit(None).cast("date").alias("last"), F.lit(None).cast("double").alias("pr"),
                     F.array().cast("array<date>").alias("stuck"))

    def step(run, day):
        goes_on = (day["pr"] == run["pr"]) & (F.date_diff(day["date"], run["last"]) == 1)
        first = F.when(goes_on, run["first"]).otherwise(day["date"])
        length = F.when(day["pr"] > 0, F.date_diff(day["date"], first) + 1)
        stuck = (F.when(length == STUCK_DAYS, F.concat(run["stuck"], F.sequence(first, day["date"])))
                 .when(length > STUCK_DAYS, F.concat(run["stuck"], F.array(day["date"]))).otherwise(run["stuck"]))
        return F.struct(first.alias("first"), day["date"].alias("last"), day["pr"].alias("pr"), stuck.alias("stuck"))

    found = F.aggregate("_days", start, step, lambda run: run["stuck"])
    return cells.withColumn("_found", found).select(*cell, "_found", F.inline("_days")).select(*cell, "date", "pr", F.array_contains("_found", F.col("date")).alias("_stuck"))


def screened(days: DataFrame, q: float = 0.95, cell: tuple[str, ...] = CELL) -> DataFrame:
    """``*cell, day, precipitation, suspect_from, reason`` of every valid daily value; ``days`` has one row per cell and date.

    ``reason`` is the first that applies of impossible, stuck and outlier, and NULL for a good value.
    All steps group a cell's own days, so they are shuffled once at most.
    """
    valid = days.where(F.col("pr").isNotNull()).select(*cell, "date", "pr")
    reason = (F.when((F.col("pr") < 0) | (F.col("pr") > RECORD_MM), "impossible").when(F.col("_stuck"), "stuck")
              .when(F.col("pr") >= F.col("suspect_from"), "outlier"))
    return _with_limits(_stuck(valid, cell), q, cell).select(*cell, F.col("date").alias("day"), F.col("pr").alias("precipitation"), "suspect_from", reason.alias("reason"))
