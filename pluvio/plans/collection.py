"""Ingest, decoding, catalogue and checking analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.slicing import first_steps
from pluvio.operators.spatial import head, tail
from pluvio.session import output_dir
from pluvio.sources import catalog as cat
from pluvio.sources import collection as col
from pluvio.sources import validation as val
from pluvio.sources.decode import (OBSERVATION_COLUMNS, decode_observations, drop_missing as drop_missing_rows,
                                   observation_rows, observations, read_collection, read_table)


def decoded_observations(spark: SparkSession, root: str) -> DataFrame:
    """All decoded observations, one row per file, time step and cell, missing values as NULL."""
    return observations(spark, root)


def ingest_grid_collection(spark: SparkSession, root: str, years=col.DEFAULT_YEARS, out: str | None = None) -> DataFrame:
    """Store the decoded collection once, partitioned by year, and return the stored table."""
    values, files = read_collection(spark, root)
    out = out or output_dir(spark, "observations", root)
    return col.ingest(values, files, out, years)


def scan_year_range(spark: SparkSession, root: str, years=col.DEFAULT_YEARS) -> DataFrame:
    values, files = read_collection(spark, root)
    return col.scan_year_range(values, files, years).select(*OBSERVATION_COLUMNS)


def union_years(spark: SparkSession, root: str, years=col.DEFAULT_YEARS) -> DataFrame:
    values, files = read_collection(spark, root)
    return col.union_years(values, files, years)


def mark_valid(df: DataFrame) -> DataFrame:
    """Example per-input step: flag valid values and note the input's year range."""
    return df.withColumn("valid", F.col("pr").isNotNull())


def preprocess_hook(spark: SparkSession, root: str, years=col.DEFAULT_YEARS, preprocess=mark_valid) -> DataFrame:
    """Each yearly file decoded, passed through ``preprocess``, then appended by column name."""
    values, files = read_collection(spark, root)
    return col.union_all(col.yearly_inputs(values, files, years), preprocess)


def schema_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.schema_audit(read_table(spark, root, "grid_files"))


def normalize_coords(spark: SparkSession, root: str) -> DataFrame:
    return cat.normalize_coords(read_table(spark, root, "grid_files"))


def select_variable(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    return cat.select_variable(read_table(spark, root, "grid_files"), name)


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    return drop_missing_rows(observations(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Observation rows (repeats once) and valid rows, in one aggregation."""
    return observations(spark, root).agg(F.count(F.lit(1)).alias("rows"), F.count("pr").alias("valid_rows"))


def load_count_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations per year, for every year that has a file (0 when none)."""
    values, files = read_collection(spark, root)
    counts = drop_missing_rows(decode_observations(values, files)).groupBy("year").agg(
        F.count(F.lit(1)).alias("valid_count"))
    years = files.select(F.col("year").cast("int").alias("year")).distinct()
    return years.join(counts, "year", "left").select(
        "year", F.coalesce(F.col("valid_count"), F.lit(0)).cast("long").alias("valid_count"))


def time_slice(spark: SparkSession, root: str, n: int = 365) -> DataFrame:
    return first_steps(observations(spark, root), n, steps=observation_rows(spark, root)).select(*OBSERVATION_COLUMNS)


ROW_ORDER = ["time", "lat", "lon", "file_id"]


def head_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    valid = drop_missing_rows(observations(spark, root)).select("file_id", "time", "lat", "lon", "pr")
    return head(valid, ROW_ORDER, n)


def tail_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    valid = drop_missing_rows(observations(spark, root)).select("file_id", "time", "lat", "lon", "pr")
    return tail(valid, ROW_ORDER, n)


def ingest_validation_report(spark: SparkSession, root: str) -> DataFrame:
    values, files = read_collection(spark, root)
    return val.validation_report(values, files)


def file_time_axis(spark: SparkSession, root: str) -> DataFrame:
    values, files = read_collection(spark, root)
    return val.file_time_axis(values, files)


def time_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    values, files = read_collection(spark, root)
    return val.time_coverage_gaps(values, files)
