"""Yearly statistics kept up to date while observation rows stream in.

Rows are read with Structured Streaming's file source. Each micro-batch drops
repeated rows by (file_id, t, lat, lon), decodes the others with the static file
catalogue (broadcast after a row-count check) and remembers them. Those that no earlier
micro-batch held are counted per year. No year is ever closed, so late rows of any
year still count; the checkpoint makes a restart neither lose nor double-count
rows. Each micro-batch replaces the yearly table with the current totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import decode_time
from pluvio.session import broadcast_if_small, short_reads, together
from pluvio.sources.decode import VALUE_KEY, decoded_value, file_catalog
from pluvio.streaming.state import earlier, remembered

VALUE_SCHEMA = "file_id bigint, t double, lat double, lon double, raw float"


def distinct_values(values: DataFrame, grid_files: DataFrame) -> DataFrame:
    """Valid values without repeated rows: ``file_id, t, lat, lon, year, pr``."""
    catalog = broadcast_if_small(file_catalog(grid_files))
    distinct = together(values, "lat", "lon").dropDuplicates(list(VALUE_KEY))
    return distinct.join(catalog, "file_id").select(
        *VALUE_KEY, F.year(decode_time(F.col("t"), F.col("step_micros"), F.col("reference"))).cast("int").alias("year"),
        decoded_value(F.col("raw"), F.col("fill_value"), F.col("scale_factor"), F.col("add_offset")).alias("pr"),
    ).where(F.col("pr").isNotNull())


def new_totals(values: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``year, n, total, top`` of the ``distinct_values`` of a micro-batch that no earlier one stored under ``folder``."""
    if batch_id:
        known = earlier(values, folder, batch_id, *VALUE_KEY).select(*[F.col(k).alias(f"_{k}") for k in VALUE_KEY])
        values = values.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in VALUE_KEY], "left_anti")
    return values.groupBy("year").agg(F.count("pr").alias("n"), F.sum("pr").alias("total"), F.max("pr").alias("top"))


def run_yearly_stream(spark: SparkSession, values_dir: str, grid_files: DataFrame, table: str, checkpoint: str,
                      *, file_glob: str = "*.parquet", available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the Parquet files of ``values_dir`` and return the yearly table.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller stops it. Under ``checkpoint`` lie the stream's
    progress and, by micro-batch, its values and their totals.
    """
    reader = spark.readStream.schema(VALUE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        values = remembered(spark, distinct_values(batch, grid_files), f"{checkpoint}/values", batch_id)
        new_totals(values, f"{checkpoint}/values", batch_id).write.mode("overwrite").parquet(f"{checkpoint}/totals/batch={batch_id}")
        spark.read.parquet(f"{checkpoint}/totals").groupBy("year").agg(
            F.sum("n").alias("valid_count"), (F.sum("total") / F.sum("n")).alias("avg_precipitation"),
            F.max("top").alias("max_precipitation")).write.mode("overwrite").parquet(table)

    writer = reader.parquet(values_dir).writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with short_reads(spark):  # a stream takes the setting over when it starts
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(table)
