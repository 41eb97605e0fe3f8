"""Thresholds kept up to date while yearly files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators.running import add_files, running_thresholds
from pluvio.session import output_dir
from pluvio.sources.decode import read_collection


def threshold_update_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the files not yet seen to the stored sketches, and return each cell's 95th percentile as it stood after every year."""
    out = out or output_dir(spark, "running_thresholds", root)
    add_files(*read_collection(spark, root), out)
    return running_thresholds(spark, out)
