"""Loading yearly files of the collection and the ingest job that stores them once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import in_ranges, path_exists
from pluvio.sources.decode import OBSERVATION_COLUMNS, decode_observations, stored_observations

DEFAULT_YEARS = tuple(range(2012, 2022))


class MissingYearError(FileNotFoundError):
    """A requested year has no file in the collection."""


def path_template(grid_files: DataFrame) -> str | None:
    """The collection's usual path pattern, with ``{year}`` in place of the year."""
    row = (grid_files.select(F.expr("replace(path, cast(year AS string), '{year}')").alias("template"))
           .groupBy("template").count().orderBy(F.desc("count"), "template").first())
    return None if row is None else row["template"]


def check_years(grid_files: DataFrame, years: Iterable[int]) -> None:
    """Raise ``MissingYearError`` naming the expected path of every requested year without a file."""
    wanted = sorted({int(y) for y in years})
    spark = grid_files.sparkSession
    requested = spark.createDataFrame([(y,) for y in wanted], "year int")
    missing = [r["year"] for r in requested.join(
        grid_files.select(F.col("year").cast("int").alias("year")), "year", "left_anti").collect()]
    if missing:
        template = path_template(grid_files) or "{year}"
        paths = ", ".join(template.replace("{year}", str(y)) for y in sorted(missing))
        raise MissingYearError(f"no file for year(s) {sorted(missing)}; expected {paths}")


def files_for_years(grid_files: DataFrame, years: Iterable[int]) -> DataFrame:
    """Catalogue rows of the requested years, once per time a year is listed."""
    spark = grid_files.sparkSession
    listed = spark.createDataFrame([(int(y),) for y in years], "_year int")
    return grid_files.join(F.broadcast(listed), F.col("year") == F.col("_year")).drop("_year")


def scan_year_range(grid_values: DataFrame, grid_files: DataFrame, years: Iterable[int] = DEFAULT_YEARS,
                    *, distinct: bool = True) -> DataFrame:
    """Decoded observations of the files of ``years``; a year without a file is an error.

    A year listed twice gives its rows twice: the catalogue rows are repeated
    before the join, so the values are still scanned once.
    """
    years = list(years)
    check_years(grid_files, years)
    return decode_observations(grid_values, files_for_years(grid_files, years), distinct=distinct)


def union_all(frames: list[DataFrame], preprocess: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Append inputs by column name, keeping duplicates; ``preprocess`` runs on each input first."""
    if preprocess is not None:
        frames = [f.transform(preprocess) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def yearly_inputs(grid_values: DataFrame, grid_files: DataFrame, years: Iterable[int], *,
                  distinct: bool = False) -> list[DataFrame]:
    """One decoded table per file of each listed year (filters on ``file_id`` reach the scan)."""
    years = list(years)
    check_years(grid_files, years)
    files = grid_files.select(F.col("year").cast("int").alias("year"), "file_id").orderBy("file_id").collect()
    frames = []
    for file_id in (r["file_id"] for y in years for r in files if r["year"] == y):
        this = F.col("file_id") == F.lit(file_id)
        frames.append(decode_observations(grid_values.where(this), grid_files.where(this), distinct=distinct))
    return frames


def union_years(grid_values: DataFrame, grid_files: DataFrame, years: Iterable[int]) -> DataFrame:
    """Decoded rows of each listed year's file appended by name, repeats kept as stored.

    Equivalent to a union of the per-year tables, but planned as one scan: the
    catalogue rows are repeated per listing instead of the values per input.
    """
    return scan_year_range(grid_values, grid_files, years, distinct=False).select(*OBSERVATION_COLUMNS)


def ingest(grid_values: DataFrame, grid_files: DataFrame, out: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Decode the files of the requested years once and store them as Parquet partitioned by ``year`` and ``file_id``.

    A missing year fails before anything is written. Exact repeated rows are
    stored once and missing values stay as NULL rows. The returned table holds
    all rows of the requested files, also those whose time falls in another year.

    The write uses dynamic partition overwrite: a rerun, also after a stop part
    way, replaces the partitions of its own files and no others, so the table stays
    the same. A file that was delivered again may no longer have rows in a year it
    had before. Such a partition is replaced by a single row without coordinates,
    which ``stored_observations`` leaves out.

    The values are shuffled once, into ranges of files and time steps. Repeated rows
    then lie together, and each write task has rows of few partitions. They no longer collapse
    before the shuffle, so all copies of one row go to the same task. Inside a task rows are sorted
    by cell and time so row-group statistics prune later cell and time filters.
    """
    years = sorted({int(y) for y in years})
    check_years(grid_files, years)
    files = files_for_years(grid_files, years)
    ids = [r["file_id"] for r in files.select("file_id").distinct().collect()]
    values = in_ranges(grid_values.where(F.col("file_id").isin(ids)), "file_id", "t", "lat", "lon")
    obs = decode_observations(values, files)
    rows = obs.unionByName(_lost_partitions(decode_observations(grid_values, files, distinct=False), out, ids), allowMissingColumns=True)
    (rows.sortWithinPartitions("year", "file_id", "lat", "lon", "time")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "file_id").parquet(out))
    return stored_observations(obs.sparkSession, out).where(F.col("file_id").isin(ids))


def _lost_partitions(rows: DataFrame, out: str, ids: list[int]) -> DataFrame:
    """``(year, file_id)`` of the partitions that ``out`` has for these files and ``rows`` no longer has: a few per file."""
    spark, found = rows.sparkSession, []
    if path_exists(spark, out):
        stored = spark.read.schema("lat double, year int, file_id long").parquet(out)
        earlier = stored.where(F.col("file_id").isin(ids)).select("year", "file_id").distinct()
        found = earlier.join(rows.select("year", "file_id").distinct(), ["year", "file_id"], "left_anti").collect()
    return spark.createDataFrame([tuple(r) for r in found], "year int, file_id long")
