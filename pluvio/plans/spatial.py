"""Per-cell analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import climatology as cl
from pluvio.operators import spatial as sp
from pluvio.operators.geocode import label_cells
from pluvio.operators.series import cell_series, daily_values, rainy_seasons, return_levels
from pluvio.operators.spells import dry_spells, longest_per_year, wet_spells
from pluvio.session import output_dir, settled, short_reads
from pluvio.sources.decode import decode_observations, drop_missing, observation_rows, observations, read_collection, read_table
from pluvio.sources.sinks import write_table

STAT_COLUMNS = ["lat", "lon", "avg_precipitation", "max_precipitation"]
MAX_KM = 20.0


def spatial_stats(spark: SparkSession, root: str) -> DataFrame:
    return sp.spatial_stats(observations(spark, root))


def spatial_stats_dense(spark: SparkSession, root: str) -> DataFrame:
    return sp.spatial_stats(observations(spark, root), keep_empty=True)


def describe_cells(spark: SparkSession, root: str) -> DataFrame:
    return sp.describe(sp.spatial_stats(observations(spark, root)), STAT_COLUMNS)


def describe_cells_dense(spark: SparkSession, root: str) -> DataFrame:
    return sp.describe(sp.spatial_stats(observations(spark, root), keep_empty=True), STAT_COLUMNS)


def head_cells(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return sp.head(sp.spatial_stats(observations(spark, root)), ["lat", "lon"], n)


def round_stats(spark: SparkSession, root: str) -> DataFrame:
    return sp.round_numeric(sp.spatial_stats(observations(spark, root)), 3, STAT_COLUMNS)


def align_fields(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and threshold of every cell on shared coordinates, from one pass over each cell's series."""
    return observations(spark, root, by_cell=True).groupBy("lat", "lon").agg(
        F.avg("pr").alias("avg_precipitation"), F.max("pr").alias("max_precipitation"),
        F.percentile("pr", F.lit(0.95)).alias("threshold"))


def annual_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rainfall total per cell and year, with valid and missing day counts."""
    return cl.annual_totals(observations(spark, root))


def seasonal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum, valid days, total and share of the cell total per cell and season."""
    return cl.seasonal_stats(observations(spark, root))


def cell_dry_spells(spark: SparkSession, root: str, dry_below_mm: float = 1.0) -> DataFrame:
    """Runs of consecutive dry days (valid rain below 1 mm) per cell, with start, end and length."""
    return dry_spells(observations(spark, root), dry_below_mm)


def cell_dry_spell_maxima(spark: SparkSession, root: str, dry_below_mm: float = 1.0) -> DataFrame:
    """Number of dry spells and the longest one per cell and year (consecutive dry days, by year of the last day)."""
    return longest_per_year(dry_spells(observations(spark, root), dry_below_mm))


def cell_wet_spell_maxima(spark: SparkSession, root: str, wet_from_mm: float = 1.0) -> DataFrame:
    """Number of wet spells and the longest one per cell and year (consecutive days of at least 1 mm)."""
    return longest_per_year(wet_spells(observations(spark, root), wet_from_mm))


def missing_cells(spark: SparkSession, root: str) -> DataFrame:
    return sp.missing_cells(observations(spark, root))


def cell_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    return sp.cell_yearly_stats(observations(spark, root))


def labelled_cells(spark: SparkSession, root: str, max_km: float = MAX_KM) -> DataFrame:
    """Cells with valid data, their mean and maximum, and the nearest place within ``max_km``."""
    stats = sp.spatial_stats(drop_missing(observations(spark, root)))
    return label_cells(stats, read_table(spark, root, "places"), max_km)


def geocode_cells_job(spark: SparkSession, root: str, max_km: float = MAX_KM, out: str | None = None) -> DataFrame:
    """Label every cell with valid data and store the labelled cell table."""
    out = out or output_dir(spark, "labelled_cells", root)
    return write_table(labelled_cells(spark, root, max_km), out)


def labelled_head_cells(spark: SparkSession, root: str, n: int = 10, max_km: float = MAX_KM) -> DataFrame:
    """First ``n`` cells in coordinate order with their labels; only those cells are labelled."""
    stats = sp.spatial_stats(drop_missing(observations(spark, root)))
    top = sp.head(stats, ["lat", "lon"], n)
    labelled = label_cells(top, read_table(spark, root, "places"), max_km)
    return labelled.select("rank", "lat", "lon", "avg_precipitation", "max_precipitation", "place_id", "location")


def daily_observations(spark: SparkSession, root: str) -> DataFrame:
    """One value per cell and date, overlapping deliveries resolved; each cell's rows lie together."""
    values, files = read_collection(spark, root)
    return daily_values(decode_observations(values, files, distinct=False, by_cell=True), files)


def cell_series_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the collection as one daily series per cell and year, partitioned by year, and return it.

    A rerun replaces the table, so each cell and year is stored once.
    """
    out = out or output_dir(spark, "cell_series", root)
    cell_series(daily_observations(spark, root)).write.mode("overwrite").partitionBy("year").parquet(out)
    return spark.read.parquet(out).select("lat", "lon", "year", "valid_days", "daily")


def return_level_map(spark: SparkSession, root: str) -> DataFrame:
    """Daily rainfall that each cell sees exceeded once in 2 to 100 years."""
    return return_levels(observation_rows(spark, root))


def rainy_season_job(spark: SparkSession, root: str) -> DataFrame:
    """Onset, end, length and rainfall of the rainy season of every cell and year."""
    first, last = observation_rows(spark, root).agg(F.min("year"), F.max("year")).first()
    with short_reads(spark):
        return settled(rainy_seasons(daily_observations(spark, root), first or 0, last or 0))
