"""Percentile thresholds and extreme-event analyses.

An analysis under a global threshold needs all values before it can judge the first. The
decoded values are kept between the two: in a cache where the result is small enough to
compute at once, else in the shared checkpoint folder, from which the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import extremes as ex
from pluvio.operators.climatology import climate_indices
from pluvio.operators import quantile as qt
from pluvio.operators import temporal as tm
from pluvio.operators.geocode import nearest_cells
from pluvio.operators.histogram import histogram as histogram_of
from pluvio.operators.hotspots import RADIUS_KM, extreme_shares, hotspots
from pluvio.operators.slicing import first_steps
from pluvio.operators.spells import exceedance_spells
from pluvio.session import cached, gathered, output_dir, settled
from pluvio.sources.decode import drop_missing, observation_rows, observations, read_table
from pluvio.sources.sinks import write_tables

Q = 0.95
EVENT_COLUMNS = ["file_id", "time", "lat", "lon", "pr", "year", "threshold"]


def _global_threshold(kept: DataFrame, q: float = Q) -> float | None:
    """Global percentile of values that are already kept for a later pass."""
    return qt.exact_quantile(kept, "pr", q, persist=False)[1]


def _valid(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return drop_missing(observations(spark, root)).select(*columns)


def global_quantile(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return qt.global_quantile(drop_missing(observations(spark, root)), q)


def _cell_field(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return qt.cell_quantile(observations(spark, root, by_cell=True), q)


def _thresholded(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return ex.cell_thresholded(observations(spark, root, by_cell=True), q, sizing=observation_rows(spark, root))


def cell_quantile(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return _cell_field(spark, root, q).select("lat", "lon", "n", "threshold")


def base_period_exceedances(spark: SparkSession, root: str, first: int = 2012, last: int = 2016, q: float = Q) -> DataFrame:
    """Extreme days per cell and later year under percentiles of the base period ``first`` to ``last``."""
    return ex.base_period_exceedances(observations(spark, root, by_cell=True), first, last, q)


def approx_global_quantile(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return qt.approx_global_quantile(drop_missing(observations(spark, root)), q, 0.001)


def approx_cell_quantile(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return qt.approx_cell_quantile(drop_missing(observations(spark, root)), q, 0.01)


def mean_cell_threshold(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return qt.mean_threshold(_cell_field(spark, root, q))


def attach_global_threshold(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    valid = settled(_valid(spark, root, "file_id", "time", "lat", "lon", "pr"))
    return ex.with_global_threshold(valid, _global_threshold(valid, q))


def attach_cell_threshold(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return _thresholded(spark, root, q).select(
        "file_id", "time", "lat", "lon", "pr", "threshold")


def extreme_events(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    with cached(drop_missing(observations(spark, root))) as valid:
        return settled(ex.exceedances(ex.with_global_threshold(valid, _global_threshold(valid, q))).select(*EVENT_COLUMNS))


def extreme_events_cell(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return ex.exceedances(_thresholded(spark, root, q)).select(*EVENT_COLUMNS)


def extreme_mask(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    obs = settled(observations(spark, root).select("file_id", "time", "lat", "lon", "pr"))
    return ex.flag_exceedances(ex.with_global_threshold(obs, _global_threshold(obs, q))).drop("threshold")


def extreme_summary(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    with cached(_valid(spark, root, "pr")) as valid:
        return gathered(ex.extreme_summary(valid, _global_threshold(valid, q)))


def extreme_total_cell(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    flagged = _thresholded(spark, root, q)
    return flagged.agg(F.count_if(ex.is_event()).alias("event_count"))


def extremes_by_year(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    with cached(_valid(spark, root, "year", "pr")) as valid:
        return gathered(ex.event_counts(ex.with_global_threshold(valid, _global_threshold(valid, q)), ["year"], keep_empty=False))


def extremes_by_year_dense(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    with cached(observations(spark, root).select("year", "pr")) as obs:
        return gathered(ex.event_counts(ex.with_global_threshold(obs, _global_threshold(obs, q)), ["year"]))


def extremes_by_year_cell(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return ex.event_counts(_thresholded(spark, root, q), ["year"])


def extremes_by_cell_year(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return ex.event_counts(_thresholded(spark, root, q), ["lat", "lon", "year"])


def extremes_by_cell(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    with cached(observations(spark, root, by_cell=True).select("lat", "lon", "pr")) as obs:
        return settled(ex.extremes_by_cell(obs, _global_threshold(obs, q), q))


def mean_extremes_per_year(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    return ex.mean_count(extremes_by_year(spark, root, q))


def histogram(spark: SparkSession, root: str, q: float = Q, bins: int = 60) -> DataFrame:
    """60-bin histogram of all valid values; the range comes from the percentile's first pass."""
    with cached(_valid(spark, root, "pr")) as valid:
        _, lo, hi, threshold = qt.quantile_summary(valid, "pr", q, persist=False)
        return gathered(histogram_of(valid, "pr", bins, threshold, value_range_=(lo, hi)))


def histogram_first_steps(spark: SparkSession, root: str, n: int = 365, q: float = Q, bins: int = 60) -> DataFrame:
    """Histogram of the first ``n`` time steps, marked with the full-period mean cell threshold."""
    with cached(observations(spark, root, by_cell=True).select("time", "lat", "lon", "pr")) as obs:
        marker = qt.mean_threshold(qt.cell_quantile(obs, q)).first()["mean_threshold"]
        return gathered(histogram_of(drop_missing(first_steps(obs, n)).select("pr"), "pr", bins, marker))


def threshold_scope_comparison(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    """Global percentile against the mean of per-cell percentiles, with the events each scope gives."""
    with cached(observations(spark, root, by_cell=True).select("lat", "lon", "pr")) as obs:
        cells = ex.extremes_by_cell(obs, _global_threshold(obs, q), q)
        totals = cells.agg(
            F.max("global_threshold").alias("global_threshold"), F.avg("cell_threshold").alias("mean_threshold"), F.sum("valid_days").alias("valid_count"),
            F.sum("global_events").alias("global_events"), F.sum("cell_events").alias("cell_events"))
        scope = lambda name, threshold: F.struct(
            F.lit(name).alias("scope"), F.col(threshold).alias("threshold"), F.coalesce(f"{name}_events", F.lit(0)).cast("long").alias("events"),
            F.coalesce("valid_count", F.lit(0)).cast("long").alias("valid_count"))
        rows = gathered(totals.select(F.inline(F.array(scope("global", "global_threshold"), scope("cell", "mean_threshold")))))
    return rows.withColumn("event_percent", F.try_divide(F.col("events") * F.lit(100.0), F.col("valid_count")))


def cell_exceedance_spells(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    """Runs of consecutive days above each cell's own full-period q-th percentile."""
    return exceedance_spells(_thresholded(spark, root, q))


def cell_climate_indices(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    """Yearly precipitation indices per cell: wet days, intensity, 1- and 5-day maxima, heavy days, extreme share."""
    return climate_indices(_thresholded(spark, root, q))


# Yearly indices whose per-cell trends are fitted: wet-day total, 1-day and 5-day maxima, rain above the 95th percentile.
TREND_INDICES = ("prcptot", "rx1day", "rx5day", "r95p")


def cell_index_trends(spark: SparkSession, root: str, q: float = Q) -> DataFrame:
    """Per-cell linear trend over the years of each yearly precipitation index, with r, p-value and standard error."""
    indices = climate_indices(_thresholded(spark, root, q))
    return tm.linear_trend(indices, "year", TREND_INDICES, by=("lat", "lon")).select(
        "lat", "lon", "series", *tm.FIT_COLUMNS)


def extreme_hotspots_job(spark: SparkSession, root: str, radius_km: float = RADIUS_KM, q: float = Q) -> DataFrame:
    """Where extreme rain clustered in each year: every cell's surroundings compared with all cells."""
    return hotspots(extreme_shares(observations(spark, root, by_cell=True), q), radius_km)


def place_rainfall_job(spark: SparkSession, root: str, max_km: float = 20.0, q: float = Q, out: str | None = None) -> DataFrame:
    """Rainfall of every named place and year from its nearest cell, and the people exposed to days above the global percentile.

    Under ``out``, ``without_cell`` holds the places that have no cell with data in range, and ``exposure`` the
    person-days of each year.
    """
    out = out or output_dir(spark, "place_rainfall", root)
    with cached(_valid(spark, root, "lat", "lon", "year", "pr")) as valid:
        years = settled(ex.with_global_threshold(valid, _global_threshold(valid, q)).groupBy(F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"), "year").agg(
            F.avg("pr").alias("avg_precipitation"), F.max("pr").alias("max_precipitation"), F.count_if(ex.is_event()).alias("extreme_days")))
    cells = years.select(F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon")).distinct()
    places = settled(nearest_cells(read_table(spark, root, "places"), cells, max_km))
    rainfall = settled(places.join(years, ["cell_lat", "cell_lon"]).select(
        "place_id", "year", "cell_lat", "cell_lon", "distance_km", "avg_precipitation", "max_precipitation", "extreme_days",
        (F.col("population") * F.col("extreme_days")).alias("person_days")))
    write_tables({"without_cell": places.where("cell_lat is null").drop("cell_lat", "cell_lon", "distance_km"),
                  "exposure": rainfall.groupBy("year").agg(F.sum("person_days").alias("person_days"))}, out)
    return rainfall
