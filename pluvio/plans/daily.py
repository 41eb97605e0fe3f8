"""Jobs on the daily series of every cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.drought import monthly_rain, standardized_index
from pluvio.operators.events import extreme_days, rain_events
from pluvio.operators.modes import MODES, rainfall_modes
from pluvio.operators.regions import REGIONS, rainfall_regions, yearly_profiles
from pluvio.operators.regrid import in_blocks, regridded
from pluvio.operators.screening import screened
from pluvio.operators.series import daily_values
from pluvio.plans.spatial import daily_observations
from pluvio.session import output_dir, short_reads, together
from pluvio.sources.decode import decode_observations, read_collection
from pluvio.sources.sinks import write_table, write_tables


def drought_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Three-month standardized precipitation index of every cell and month."""
    months = monthly_rain(daily_observations(spark, root)).withColumn("block", F.hash("lat", "lon"))
    # months compress well too, so the number of tasks follows that of the stored values
    dealt = together(months, "block", count=read_collection(spark, root)[0])
    index = standardized_index(dealt, 3, ("block", "lat", "lon")).drop("block")
    return index.withColumnRenamed("rain", "rain_3m")


def rain_event_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """Separate events of extreme rain: cell-days above the cell's 95th percentile that touch in space or time."""
    with short_reads(spark):
        return rain_events(extreme_days(daily_observations(spark, root)))


def rainfall_regions_job(spark: SparkSession, root: str, k: int = REGIONS) -> DataFrame:
    """Regions of cells with a similar course of rainfall over the year."""
    with short_reads(spark):
        return rainfall_regions(yearly_profiles(daily_observations(spark, root)), k)


def regrid_job(spark: SparkSession, root: str, resolution: float = 0.75) -> DataFrame:
    """Daily rainfall on a grid of another resolution, for comparison with a climate model."""
    values, files = read_collection(spark, root)
    observed = together(in_blocks(decode_observations(values, files, distinct=False), resolution), "block", count=values)
    return regridded(daily_values(observed, files, ("block", "lat", "lon")), resolution)


def observation_screening_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set suspect daily values aside, and return every value with what is wrong with it.

    Under ``out``, ``quarantine`` holds the suspects with their reason and ``clean`` the other values.
    ``screened`` holds both, so that they are worked out once.
    """
    out = (out or output_dir(spark, "observation_screening", root)).rstrip("/")
    days = write_table(screened(daily_observations(spark, root)), f"{out}/screened")
    write_tables({"quarantine": days.where("reason is not null"), "clean": days.where("reason is null").drop("reason")}, out)
    return days


def rainfall_modes_job(spark: SparkSession, root: str, modes: int = MODES, out: str | None = None) -> DataFrame:
    """Maps of the anomalies that explain most of the variation between months. Their strength in every month is stored as ``amplitudes`` under ``out``."""
    out = out or output_dir(spark, "rainfall_modes", root)
    with short_reads(spark):
        weights, amplitudes = rainfall_modes(daily_observations(spark, root), modes)
    write_tables({"amplitudes": amplitudes}, out)
    return weights
