"""Rain events: extreme cell-days that touch in space or follow each other in time, joined into one event each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.components import components
from pluvio.session import settled

GRID_STEP = 0.25
Q = 0.95


def extreme_days(days: DataFrame, q: float = Q) -> DataFrame:
    """``lat, lon, date, pr`` of the days above the cell's own exact q-th percentile.

    ``days`` has one row per cell and date; a cell's series is gathered once.
    """
    cells = days.where(F.col("pr").isNotNull()).groupBy("lat", "lon").agg(
        F.percentile("pr", F.lit(q)).alias("_limit"), F.collect_list(F.struct("date", "pr")).alias("_days"))
    return cells.select("lat", "lon", F.inline(F.filter("_days", lambda d: d["pr"] > F.col("_limit"))))


def rain_events(members: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Events of the cell-days ``lat, lon, date, pr``, of which no cell has two on one date.

    ``start_date, lat, lon, end_date, cell_days, cells, max_cells, peak, total_rain``. Two cell-days
    are linked if they are consecutive dates of one cell, or the same date in cells one ``step``
    apart in lat or in lon; lon goes on across 180 degrees. ``lat`` and ``lon`` name the southernmost, then
    westernmost cell on the first date.

    A run of consecutive days in a cell is one node, named by its first day and its cell, so that
    the smallest node of an event is its key. Links then join neighbouring runs that share a
    date, found by an equality join on cell and date.
    """
    by_day = Window.partitionBy("lat", "lon").orderBy("date")
    first = F.coalesce(F.date_diff("date", F.lag("date").over(by_day)) > 1, F.lit(True))
    start = F.max(F.when(F.col("_first"), F.col("date"))).over(by_day)
    runs = members.withColumn("_first", first).withColumn("_start", start)
    runs = settled(runs.select("lat", "lon", "date", "pr", F.struct(F.col("_start").alias("date"), "lat", "lon").alias("run")))

    around = lambda lon: F.pmod(lon + 180, F.lit(360.0))
    beside = F.array(F.struct((F.col("lat") + step).alias("lat"), around(F.col("lon")).alias("east")),
                     F.struct(F.col("lat"), around(F.col("lon") + step).alias("east")))
    sought = runs.select(F.col("run").alias("a"), "date", F.inline(beside))
    links = sought.join(runs.select("lat", around(F.col("lon")).alias("east"), "date", F.col("run").alias("b")), ["lat", "east", "date"]).select("a", "b")
    joined = runs.join(components(links), F.col("run") == F.col("node"), "left").select(
        "lat", "lon", "date", "pr", F.coalesce("component", "run").alias("event"))

    joined = settled(joined)
    whole = joined.groupBy("event").agg(
        F.max("date").alias("end_date"), F.count(F.lit(1)).alias("cell_days"), F.count_distinct("lat", "lon").alias("cells"),
        F.max("pr").alias("peak"), F.sum("pr").alias("total_rain"))
    widest = joined.groupBy("event", "date").count().groupBy("event").agg(F.max("count").alias("max_cells"))
    return whole.join(widest, "event").select(
        F.col("event.date").alias("start_date"), "event.lat", "event.lon", "end_date", "cell_days", "cells", "max_cells", "peak", "total_rain")
