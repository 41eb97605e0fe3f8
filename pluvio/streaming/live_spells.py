"""Spells of heavy rain kept up to date while observation rows stream in.

For every cell and date the stream remembers the value that counts so far, by the rule
of ``daily_values``, and whether any value of the date was ever heavy. Repeated rows change
neither, and rows may come in any order. Each micro-batch stores the dates that
changed and were ever heavy; a date's latest entry counts. The spells are then
read off those few dates, so a late row can start, lengthen, join, split or remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import decode_time
from pluvio.operators.spells import runs
from pluvio.session import broadcast_if_small, path_exists, short_reads, together
from pluvio.sources.decode import decoded_value, file_catalog
from pluvio.streaming.state import earlier, remembered
from pluvio.streaming.yearly import VALUE_SCHEMA

HEAVY_MM = 20.0
DAY = ("lat", "lon", "date")


def newest_values(values: DataFrame, grid_files: DataFrame, threshold: float) -> DataFrame:
    """``lat, lon, date, newest, ever_heavy``: the value that counts for every cell and date of ``values``, with what makes it count."""
    delivered = grid_files.select(F.col("file_id").cast("long").alias("file_id"), "delivered_at")
    catalog = broadcast_if_small(file_catalog(grid_files).join(delivered, "file_id"))
    decoded = together(values, "lat", "lon").join(catalog, "file_id").select(
        "lat", "lon", "file_id", "delivered_at", decode_time(F.col("t"), F.col("step_micros"), F.col("reference")).alias("time"),
        decoded_value(F.col("raw"), F.col("fill_value"), F.col("scale_factor"), F.col("add_offset")).alias("pr")).where(F.col("pr").isNotNull())
    return decoded.groupBy("lat", "lon", F.to_date("time").alias("date")).agg(
        F.max(F.struct("delivered_at", "file_id", "time", "pr")).alias("newest"), F.max(F.col("pr") > threshold).alias("ever_heavy"))


def changed_days(days: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``newest_values`` of a micro-batch, with what earlier ones stored under ``folder`` for the same cells and dates."""
    if batch_id == 0:
        return days
    return days.unionByName(earlier(days, folder, batch_id, *DAY)).groupBy(*DAY).agg(
        F.max("newest").alias("newest"), F.max("ever_heavy").alias("ever_heavy"))


def current_spells(spark: SparkSession, store: str, threshold: float) -> DataFrame:
    """Spells of the dates stored under ``store``: ``lat, lon, start_date, end_date, days, peak, total_rain``."""
    days = spark.read.schema("lat double, lon double, date date, pr double, batch long").parquet(store)
    latest = days.groupBy("lat", "lon", "date").agg(F.max_by("pr", "batch").alias("pr"))
    return runs(latest, F.col("pr") > threshold, time="date").select(
        "lat", "lon", "start_date", "end_date", F.col("length_days").cast("long").alias("days"),
        F.col("peak_precipitation").alias("peak"), F.col("total_precipitation").alias("total_rain"))


def run_live_spells(spark: SparkSession, values_dir: str, grid_files: DataFrame, out: str, threshold: float = HEAVY_MM,
                    *, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every Parquet file of ``values_dir`` not yet seen and return the table of current spells.

    Under ``out`` lie the stream's progress, its values and the heavy dates by micro-batch, and ``spells``. A micro-batch
    that is repeated after a stop writes the same rows again, so none is lost or counted twice.
    """
    reader = spark.readStream.schema(VALUE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = remembered(spark, newest_values(batch, grid_files, threshold), f"{out}/values", batch_id)
        heavy = changed_days(days, f"{out}/values", batch_id).where("ever_heavy").select(*DAY, "newest.pr")
        heavy.write.mode("overwrite").parquet(f"{out}/heavy/batch={batch_id}")
        current_spells(spark, f"{out}/heavy", threshold).write.mode("overwrite").parquet(f"{out}/spells")

    with short_reads(spark):  # a stream takes the setting over when it starts
        query = (reader.parquet(values_dir).writeStream.option("checkpointLocation", f"{out}/progress")
                 .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{out}/spells"):  # no file has arrived yet
        return spark.createDataFrame([], "lat double, lon double, start_date date, end_date date, days bigint, peak double, total_rain double")
    return spark.read.parquet(f"{out}/spells")
