"""Scaling analysis of logged runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators.scaling import scaling_metrics
from pluvio.sources.decode import read_table


def scaling_report(spark: SparkSession, root: str) -> DataFrame:
    return scaling_metrics(read_table(spark, root, "run_log"))
