"""Spells: runs of consecutive calendar days on which a cell meets a condition.

An exceedance spell is a maximal run of consecutive dates with a value
strictly above the threshold; a day without such a value (dry, missing or
absent from the collection) ends it. Dry and wet spells are runs of dry or wet days.

Runs are found without holding a cell's whole series in one task. The
time axis is cut into blocks of ``block_days`` days and runs are found
inside each (cell, block) with a window over at most ``block_days`` dates.
Only the pieces that touch a block edge can continue into the next block;
a second window stitches those per cell. A cell has at most two edge
pieces per block, so that group is bounded by the time span divided by
``block_days / 2``, not by the number of rows of the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ("lat", "lon")
BLOCK_DAYS = 512
SPELL_COLUMNS = ("start_date", "end_date", "length_days", "peak_precipitation", "total_precipitation")


def _value(col: str) -> Column:
    return F.nanvl(F.col(col), F.lit(None).cast("double"))


def _spell_aggregates() -> list[Column]:
    return [F.min("start").alias("start"), F.max("end").alias("end"),
            F.max("peak").alias("peak"), F.sum("total").alias("total")]


def exceedance_spells(obs: DataFrame, col: str = "pr", threshold: str = "threshold", time: str = "time",
                      cell: tuple[str, ...] = CELL, block_days: int = BLOCK_DAYS) -> DataFrame:
    """One row per spell above the threshold, with the columns of ``runs``.

    ``obs`` carries each row's ``threshold`` (global or the cell's own). The
    peak is the largest value in the spell and the total sums its values
    above the threshold.
    """
    return runs(obs, _value(col) > F.col(threshold), col, time, cell, block_days)


def dry_spells(obs: DataFrame, dry_below_mm: float = 1.0, col: str = "pr", time: str = "time",
               cell: tuple[str, ...] = CELL, block_days: int = BLOCK_DAYS) -> DataFrame:
    """One row per run of consecutive dry days (a valid value below ``dry_below_mm``); same columns.

    A missing or absent day ends a dry spell as a wet day does, so a spell
    never bridges a gap in the record.
    """
    return runs(obs, _value(col) < F.lit(dry_below_mm), col, time, cell, block_days)


def wet_spells(obs: DataFrame, wet_from_mm: float = 1.0, col: str = "pr", time: str = "time",
               cell: tuple[str, ...] = CELL, block_days: int = BLOCK_DAYS) -> DataFrame:
    """One row per run of consecutive wet days (a valid value of at least ``wet_from_mm``); same columns."""
    return runs(obs, _value(col) >= F.lit(wet_from_mm), col, time, cell, block_days)


def runs(obs: DataFrame, condition: Column, col: str = "pr", time: str = "time",
         cell: tuple[str, ...] = CELL, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Maximal runs of consecutive dates on which a row meets ``condition``, one row per run.

    ``*cell, start_date, end_date, length_days, peak_precipitation,
    total_precipitation``: the largest and the summed ``col`` values of the
    rows in the run. Several rows on one date (sub-daily steps) count as one
    day, which is in a run when any of them meets the condition.
    """
    x = _value(col)
    day = F.unix_date(F.to_date(F.col(time)))
    events = obs.where(condition).select(
        *cell, day.alias("d"), x.alias("v"), F.floor(day / F.lit(block_days)).alias("blk"))
    # gaps and islands inside each block: equal (d - dense rank) means consecutive dates
    in_block = Window.partitionBy(*cell, "blk").orderBy("d")
    pieces = (events.withColumn("run", F.col("d") - F.dense_rank().over(in_block))
              .groupBy(*cell, "blk", "run")
              .agg(F.min("d").alias("start"), F.max("d").alias("end"),
                   F.max("v").alias("peak"), F.sum("v").alias("total")))
    first_day = F.col("blk") * F.lit(block_days)
    at_edge = (F.col("start") == first_day) | (F.col("end") == first_day + F.lit(block_days - 1))
    # stitch edge pieces: one group per cell holds all of them (the NULL key); every inner
    # piece is a spell on its own and gets a group of its own (its start day as key)
    stitch = Window.partitionBy(*cell, "stitch").orderBy("start")
    prev_end = F.col("prev_end")
    new_spell = F.when(prev_end.isNull() | (prev_end + F.lit(1) < F.col("start")), 1).otherwise(0)
    spells = (pieces.withColumn("stitch", F.when(~at_edge, F.col("start")))
              .withColumn("prev_end", F.lag("end").over(stitch))
              .withColumn("spell", F.sum(new_spell).over(stitch.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*cell, "stitch", "spell").agg(*_spell_aggregates()))
    return spells.select(
        *cell,
        F.date_from_unix_date(F.col("start").cast("int")).alias("start_date"),
        F.date_from_unix_date(F.col("end").cast("int")).alias("end_date"),
        (F.col("end") - F.col("start") + F.lit(1)).cast("int").alias("length_days"),
        F.col("peak").alias("peak_precipitation"),
        F.col("total").alias("total_precipitation"),
    )


def longest_per_year(spells: DataFrame, cell: tuple[str, ...] = CELL) -> DataFrame:
    """Longest spell per cell and year: ``*cell, year, spells, longest_days``.

    A spell belongs to the year of its last day, so one crossing New Year
    is counted once, whole, in the year it ends. Cell-years in which no
    spell ends are absent.
    """
    return spells.groupBy(*cell, F.year("end_date").alias("year")).agg(
        F.count(F.lit(1)).alias("spells"), F.max("length_days").alias("longest_days"))
