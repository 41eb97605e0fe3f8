"""Extreme events: cell-days strictly above a percentile threshold.

An event is one cell on one day, not a multi-day spell. The threshold is
either one global percentile of all valid values (a literal after exact
selection) or each cell's own percentile (a per-cell field joined back on
the cell; adaptive execution broadcasts it when small, else sort-merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.quantile import CELL, cell_quantile
from pluvio.session import BROADCAST_MAX_ROWS

def _value(col: str) -> Column:
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def is_event(col: str = "pr", threshold: str = "threshold") -> Column:
    """True when the value is strictly above the threshold; never NULL."""
    return F.coalesce(_value(col) > F.col(threshold), F.lit(False))


def with_global_threshold(obs: DataFrame, threshold: float | None) -> DataFrame:
    """Adds the one global ``threshold`` to every row."""
    return obs.withColumn("threshold", F.lit(threshold).cast("double"))


def with_cell_threshold(obs: DataFrame, thresholds: DataFrame, cell: tuple[str, ...] = CELL,
                        broadcast: bool = False) -> DataFrame:
    """Adds each row's own cell threshold (NULL for a cell without valid values).

    With ``broadcast`` the threshold field is sent to every task, so the
    observations are joined where they are, without a shuffle by cell.
    """
    field = thresholds.select(*cell, "threshold")
    return obs.join(F.broadcast(field) if broadcast else field, list(cell), "left")


def cell_thresholded(obs: DataFrame, q: float = 0.95, col: str = "pr", cell: tuple[str, ...] = CELL,
                     max_broadcast_cells: int = BROADCAST_MAX_ROWS, sizing: DataFrame | None = None) -> DataFrame:
    """``obs`` with the exact per-cell q-th percentile of the full period.

    The field has one row per cell. Up to ``max_broadcast_cells`` cells it is
    broadcast, beyond that the join is a sort-merge join on the cell. The
    threshold field and the rows it is joined to read the same observations
    (one exchange, reused). ``sizing`` may give rows that are cheaper to read
    and have the same cells, to count those.
    """
    cells = (obs if sizing is None else sizing).select(*cell).distinct().count()
    return with_cell_threshold(obs, cell_quantile(obs, q, col, cell), cell, broadcast=cells <= max_broadcast_cells)


def base_period_exceedances(obs: DataFrame, first: int, last: int, q: float = 0.95, col: str = "pr",
                            cell: tuple[str, ...] = CELL) -> DataFrame:
    """Extreme days of every cell in each year after a base period, judged by that period alone.

    The threshold is the cell's exact q-th percentile over the years ``first`` to
    ``last``, so later values never change it. One row per cell and later year
    with any observation: ``*cell, year, base_days, threshold, valid_days,
    extreme_event_count, event_percent``. A cell without a value in the base
    period has no threshold, no events and no share.

    Threshold and counts come from one pass over each cell's daily series.
    """
    x = _value(col)
    base = F.when(F.col("year").between(first, last), x)
    cells = obs.groupBy(*cell).agg(
        F.count(base).alias("base_days"), F.percentile(base, F.lit(q)).alias("threshold"),
        F.collect_list(F.when(F.col("year") > last, F.struct("year", x.alias("value")))).alias("_later"))
    years = cells.select("*", F.explode(F.array_distinct("_later.year")).alias("year"))
    count = lambda test: F.size(F.filter("_later", lambda d: (d["year"] == F.col("year")) & F.coalesce(test(d["value"]), F.lit(False)))).cast("long")
    counted = years.select(
        *cell, "year", "base_days", "threshold", count(lambda v: v.isNotNull()).alias("valid_days"),
        count(lambda v: v > F.col("threshold")).alias("extreme_event_count"))
    return counted.withColumn("event_percent", F.when(
        F.col("threshold").isNotNull(), F.try_divide(F.col("extreme_event_count") * F.lit(100.0), F.col("valid_days"))))


def flag_exceedances(obs: DataFrame, col: str = "pr", threshold: str = "threshold") -> DataFrame:
    """Adds ``extreme``: strictly above threshold; a missing value or threshold gives false."""
    return obs.withColumn("extreme", is_event(col, threshold))


def exceedances(obs: DataFrame, col: str = "pr", threshold: str = "threshold") -> DataFrame:
    """Rows strictly above their threshold; ties and missing values are not events."""
    return obs.where(_value(col) > F.col(threshold))


def event_counts(obs: DataFrame, by: list[str] | tuple[str, ...], *, keep_empty: bool = True,
                 col: str = "pr", threshold: str = "threshold", name: str = "extreme_event_count") -> DataFrame:
    """Events per ``by`` group.

    ``keep_empty`` keeps every group present in the input with 0 events
    (array-style); otherwise only groups with an event appear (the events are
    filtered before grouping).
    """
    if keep_empty:
        return obs.groupBy(*by).agg(F.count_if(is_event(col, threshold)).alias(name))
    return exceedances(obs, col, threshold).groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def extreme_summary(obs: DataFrame, threshold: float | None, col: str = "pr") -> DataFrame:
    """One row ``threshold, valid_count, event_count, event_percent`` under a global threshold."""
    x = _value(col)
    return obs.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count(x).alias("valid_count"),
        F.count_if(F.coalesce(x > F.lit(threshold).cast("double"), F.lit(False))).alias("event_count"),
    ).withColumn("event_percent", F.try_divide(F.col("event_count") * F.lit(100.0), F.col("valid_count")))


def extremes_by_cell(obs: DataFrame, global_threshold: float | None, q: float = 0.95, col: str = "pr",
                     cell: tuple[str, ...] = CELL) -> DataFrame:
    """Per cell: valid days, both thresholds, events under each and their shares.

    A cell's values are gathered once and judged where they are, without a join.
    """
    x, g = _value(col), F.lit(global_threshold).cast("double")
    cells = obs.groupBy(*cell).agg(F.percentile(x, F.lit(q)).alias("cell_threshold"), F.collect_list(x).alias("_values"),
                                   F.count_if(F.coalesce(x > g, F.lit(False))).alias("global_events"))
    above = F.when(F.col("cell_threshold").isNull(), 0).otherwise(F.size(F.filter("_values", lambda v: v > F.col("cell_threshold"))))
    counted = cells.select(*cell, F.size("_values").cast("long").alias("valid_days"), "cell_threshold", g.alias("global_threshold"),
                           above.cast("long").alias("cell_events"), "global_events")
    share = lambda events: F.try_divide(F.col(events).cast("double"), F.col("valid_days"))
    return counted.withColumns({"cell_share": share("cell_events"), "global_share": share("global_events")})


def mean_count(yearly: DataFrame, col: str = "extreme_event_count") -> DataFrame:
    """One row ``years, mean_count`` over the rows present (absent years do not count)."""
    return yearly.agg(F.count(col).alias("years"), F.avg(col).alias("mean_count"))
