"""Streaming analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import is_folder, output_dir
from pluvio.sources.decode import read_table
from pluvio.streaming.live_spells import HEAVY_MM, run_live_spells
from pluvio.streaming.yearly import run_yearly_stream


def stream_yearly_stats(spark: SparkSession, root: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly statistics of ``grid_values`` read as a stream; progress is kept in a checkpoint under ``out``.

    The table may be a single file or a folder of files. ``max_files_per_trigger`` bounds
    what one micro-batch reads.
    """
    out = out or output_dir(spark, "stream_yearly_stats", root)
    folder, files = _stream_source(spark, root)
    return run_yearly_stream(spark, folder, read_table(spark, root, "grid_files"), f"{out}/table", f"{out}/checkpoint",
                             file_glob=files, max_files_per_trigger=max_files_per_trigger).select(
        "year", "valid_count", "avg_precipitation", "max_precipitation")


def live_rain_spells(spark: SparkSession, root: str, threshold: float = HEAVY_MM, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Every cell's spells of heavy rain from ``grid_values`` read as a stream, late and corrected values included."""
    out = out or output_dir(spark, "live_rain_spells", root, str(threshold))
    folder, files = _stream_source(spark, root)
    return run_live_spells(spark, folder, read_table(spark, root, "grid_files"), out, threshold,
                           file_glob=files, max_files_per_trigger=max_files_per_trigger)


def _stream_source(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of ``grid_values``, which may be a single file or a folder of files."""
    root = root.rstrip("/")
    values = f"{root}/grid_values.parquet"
    return (values, "*.parquet") if is_folder(spark, values) else (root, "grid_values.parquet")
