"""Checks of the stored collection before analysis; they report and never drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.time import decode_time
from pluvio.sources.decode import decode_observations, decoded_value, file_catalog
from pluvio.session import broadcast_if_small


def validation_report(grid_values: DataFrame, grid_files: DataFrame) -> DataFrame:
    """Per file id found in either table: stored rows, repeats and suspicious values.

    Repeats are counted by one aggregation on (file_id, t, lat, lon, raw) that
    also keeps the number of copies, so stored and distinct counts come from
    the same shuffle. Value checks run over distinct rows; for ids missing from
    the catalogue only stored rows, repeats and NaN values can be counted.
    """
    distinct = grid_values.groupBy("file_id", "t", "lat", "lon", "raw").agg(F.count(F.lit(1)).alias("copies"))
    catalog = broadcast_if_small(file_catalog(grid_files).withColumn("_known", F.lit(True)))
    rows = distinct.join(catalog, "file_id", "left")
    known = F.col("_known").isNotNull()
    pr = decoded_value(F.col("raw"), F.col("fill_value"), F.col("scale_factor"), F.col("add_offset"))
    time = decode_time(F.col("t"), F.col("step_micros"), F.col("reference"))
    raw_d = F.col("raw").cast("double")
    fill = F.col("fill_value").isNotNull() & ~F.isnan(raw_d) & (raw_d == F.col("fill_value"))
    bad = ~F.col("lat").between(-90.0, 90.0) | ~F.col("lon").between(-180.0, 180.0)
    per_file = rows.groupBy("file_id").agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.isnan(raw_d)).alias("nan_values"),
        F.count_if(known & fill).alias("fill_values"),
        F.count_if(known & (pr < 0)).alias("negative_values"),
        F.count_if(known & F.coalesce(bad, F.lit(True))).alias("bad_coords"),
        F.count_if(known & (F.year(time) != F.col("file_year"))).alias("out_of_year"),
    )
    ids = grid_files.select(F.col("file_id").cast("long").alias("file_id"), F.lit(True).alias("known"))
    out = ids.join(per_file, "file_id", "full")
    is_known = F.coalesce(F.col("known"), F.lit(False))

    def known_only(c: str):
        return F.when(is_known, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)

    return out.select(
        "file_id", is_known.alias("known"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce(F.col("stored_rows") - F.col("_distinct"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("nan_values"), F.lit(0)).cast("long").alias("nan_values"),
        known_only("fill_values"), known_only("negative_values"), known_only("bad_coords"), known_only("out_of_year"),
    )


def file_time_axis(grid_values: DataFrame, grid_files: DataFrame) -> DataFrame:
    """Per file with rows: number of distinct steps, first and last time, least and greatest gap in hours.

    Distinct (file, time) pairs are aggregated map-side first, so the window
    that orders each file's steps sees one row per step, not per cell.
    """
    steps = decode_observations(grid_values, grid_files, distinct=False).select("file_id", "time").distinct()
    w = Window.partitionBy("file_id").orderBy("time")
    gaps = steps.withColumn(
        "gap", F.timestamp_diff("MICROSECOND", F.lag("time").over(w), F.col("time")) / F.lit(3_600_000_000.0))
    return gaps.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("steps"), F.min("time").alias("first"), F.max("time").alias("last"),
        F.min("gap").alias("min_gap_hours"), F.max("gap").alias("max_gap_hours"))


def time_coverage_gaps(grid_values: DataFrame, grid_files: DataFrame) -> DataFrame:
    """Calendar days of each file's year on which the file holds no time step."""
    days = (decode_observations(grid_values, grid_files, distinct=False)
            .select("file_id", F.to_date("time").alias("day")).distinct())
    calendar = grid_files.select(
        F.col("file_id").cast("long").alias("file_id"), F.col("year").cast("int").alias("year"),
        F.explode(F.sequence(F.make_date(F.col("year"), F.lit(1), F.lit(1)),
                             F.make_date(F.col("year"), F.lit(12), F.lit(31)))).alias("day"))
    return calendar.join(days, ["file_id", "day"], "left_anti").select("file_id", "year", "day")
