"""Per-cell percentiles that follow a growing collection without reading its old files again.

Every file leaves one small KLL sketch per cell and year. Sketches merge, so the percentile of
all values up to a year comes from stored sketches alone, whatever order the files came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.session import path_exists
from pluvio.sources.decode import decode_observations

#: Size of a sketch. Its rank error is about 0.2 %, and none up to so many values.
SKETCH_SIZE = 2000


def add_files(grid_values: DataFrame, grid_files: DataFrame, store: str) -> list[int]:
    """Add the files that ``store`` lacks, and return their ids. Only their rows of ``grid_values`` are read.

    A file counts as known by its id and delivery time, noted after its sketches are written. So a file that
    is added twice, or again after a stop part way, counts once, and a new delivery replaces the old one.
    """
    spark = grid_files.sparkSession
    files = grid_files.withColumn("delivery", F.unix_micros(F.col("delivered_at").cast("timestamp")))
    if path_exists(spark, f"{store}/files"):
        files = files.join(spark.read.parquet(f"{store}/files"), ["file_id", "delivery"], "left_anti")
    new = [r["file_id"] for r in files.select("file_id").collect()]
    if not new:
        return new
    wanted = F.col("file_id").isin(new)
    obs = decode_observations(grid_values.where(wanted), grid_files.where(wanted), by_cell=True)
    sketches = obs.where(F.col("pr").isNotNull()).groupBy("file_id", "lat", "lon", "year").agg(
        F.count("pr").alias("n"), F.kll_sketch_agg_double("pr", SKETCH_SIZE).alias("sketch"))
    keys = files.select("file_id", "delivery")
    replacing = lambda df: df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id", "delivery")
    replacing(sketches.join(F.broadcast(keys), "file_id").hint("rebalance", "file_id")).parquet(f"{store}/sketches")
    replacing(keys.withColumn("known", F.lit(True))).parquet(f"{store}/files")
    return new


def running_thresholds(spark: SparkSession, store: str, q: float = 0.95) -> DataFrame:
    """``lat, lon, year, n, threshold``: each cell's q-th percentile of all values up to the end of every year.

    A row for every year in which the cell has a value; ``n`` counts the values exactly.
    """
    latest = spark.read.parquet(f"{store}/files").groupBy("file_id").agg(F.max("delivery").alias("delivery"))
    sketches = spark.read.parquet(f"{store}/sketches").join(F.broadcast(latest), ["file_id", "delivery"])
    years = sketches.groupBy("lat", "lon", "year").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    so_far = Window.partitionBy("lat", "lon").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = years.select("lat", "lon", "year", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("sketch").over(so_far).alias("_all"))
    return running.select("lat", "lon", "year", "n", F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias("threshold"))
