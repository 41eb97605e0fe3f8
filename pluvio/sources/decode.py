"""Decoding of the stored cube values into rainfall observations.

The collection is delivered as two tables:

* ``grid_files``: one row per yearly file with its coordinate and variable
  names, packing (``fill_value``, ``scale_factor``, ``add_offset``), time
  units and calendar;
* ``grid_values``: the stored values flattened to one row per
  (file, time step, cell), with the step ``t`` in the file's own units.

``decode_observations`` turns them into the canonical observation table
``file_id, time timestamp_ntz, lat, lon, pr, year`` that every analysis reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.time import decode_time, is_gregorian, reference_time, unit_micros
from pluvio.session import broadcast_if_small, together

OBSERVATION_COLUMNS = ("file_id", "time", "lat", "lon", "pr", "year")
VALUE_KEY = ("file_id", "t", "lat", "lon")


def read_collection(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(grid_values, grid_files)`` stored as Parquet under ``root``."""
    root = root.rstrip("/")
    return spark.read.parquet(f"{root}/grid_values.parquet"), spark.read.parquet(f"{root}/grid_files.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def file_catalog(grid_files: DataFrame) -> DataFrame:
    """Per-file decoding parameters.

    Columns: ``file_id, file_year, path, fill_value, scale_factor, add_offset,
    step_micros, reference``. A file whose calendar is not Gregorian, or whose
    time units cannot be read, raises an error when the catalogue is used;
    the check sits on ``file_id`` so that column pruning cannot drop it.
    """
    micros = unit_micros(F.col("time_units"))
    reference = reference_time(F.col("time_units"))
    checked_id = (
        F.when(~is_gregorian(F.col("calendar")),
               F.raise_error(F.concat(F.lit("unsupported calendar '"), F.col("calendar"),
                                      F.lit("' in file "), F.col("path"))))
        .when(micros.isNull() | reference.isNull(),
              F.raise_error(F.concat(F.lit("unreadable time units '"), F.col("time_units"),
                                     F.lit("' in file "), F.col("path"))))
        .otherwise(F.col("file_id"))
    )
    return grid_files.select(
        checked_id.cast("long").alias("file_id"),
        F.col("year").cast("int").alias("file_year"),
        "path",
        F.col("fill_value").cast("double").alias("fill_value"),
        F.col("scale_factor").cast("double").alias("scale_factor"),
        F.col("add_offset").cast("double").alias("add_offset"),
        micros.alias("step_micros"),
        reference.alias("reference"),
    )


def decoded_value(raw: Column, fill_value: Column, scale: Column, offset: Column) -> Column:
    """Unpacked value in mm; NULL when ``raw`` is NaN or the file's fill value."""
    raw_d = raw.cast("double")
    missing = F.isnan(raw_d) | (fill_value.isNotNull() & (raw_d == fill_value))
    return F.when(missing, F.lit(None).cast("double")).otherwise(raw_d * scale + offset)


def decode_observations(grid_values: DataFrame, grid_files: DataFrame, *, distinct: bool = True,
                        by_cell: bool = False) -> DataFrame:
    """Observation table ``file_id, time, lat, lon, pr, year``.

    Values are joined to their file (values of unknown files are left out),
    unpacked to mm (NaN and fill values become NULL, zero stays zero) and
    their steps turned into zone-less timestamps. With ``distinct`` exact
    repeated rows are kept once: the de-duplication is an aggregate on
    (file_id, t, lat, lon), so copies collapse map-side before the shuffle
    even when one group of copies is very large. Missing values are kept as
    NULL rows, so dense (array-style) analyses see every stored cell.

    ``by_cell`` brings each cell's values together before repeated rows are
    dropped. A per-cell percentile then needs no second shuffle; the price is
    that copies no longer collapse before the first one.
    """
    # A row without coordinates belongs to no cell. Filtering it here keeps
    # every use of the observations the same plan, so self-joins (a row
    # against its cell's threshold) reuse one scan and one de-duplication.
    values = grid_values.select("file_id", "t", "lat", "lon", "raw").where(
        F.col("file_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if by_cell:
        values = together(values, "lat", "lon")
    if distinct:
        values = values.dropDuplicates(list(VALUE_KEY))
    catalog = broadcast_if_small(file_catalog(grid_files))
    joined = values.join(catalog, "file_id", "inner")
    time = decode_time(F.col("t"), F.col("step_micros"), F.col("reference"))
    return joined.select(
        F.col("file_id").cast("long").alias("file_id"),
        time.alias("time"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        decoded_value(F.col("raw"), F.col("fill_value"), F.col("scale_factor"), F.col("add_offset")).alias("pr"),
    ).withColumn("year", F.year("time").cast("int"))


def drop_missing(obs: DataFrame, cols: tuple[str, ...] = ("pr",)) -> DataFrame:
    """Rows in which none of ``cols`` is missing; NaN counts as missing too."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return obs.where(cond)


def observations(spark: SparkSession, root: str, *, by_cell: bool = False) -> DataFrame:
    """Decoded, de-duplicated observations of the collection stored under ``root``."""
    values, files = read_collection(spark, root)
    return decode_observations(values, files, by_cell=by_cell)


def observation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded observations with repeated rows kept as stored (no de-duplication shuffle).

    They have the same cells and time steps, which is all that some steps need.
    """
    values, files = read_collection(spark, root)
    return decode_observations(values, files, distinct=False)


def stored_observations(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Observations stored by the ingest job (decoded, de-duplicated, partitioned by year and file).

    Analyses over this table need no decoding and no de-duplication shuffle;
    a ``years`` filter prunes whole partitions.
    """
    df = spark.read.parquet(path).where(F.col("lat").isNotNull())
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df.withColumn("file_id", F.col("file_id").cast("long")).select(*OBSERVATION_COLUMNS)


def valid_observations(spark: SparkSession, root: str) -> DataFrame:
    return drop_missing(observations(spark, root))
