"""pluvio: gridded daily-rainfall analytics on Spark.

A collection of yearly gridded rainfall files arrives as two tables: a file
catalogue (one row per delivered file, with its coordinate names, packing and
time units) and the stored cube values flattened to one row per file, time
step and cell. pluvio decodes them into one observation table and computes
per-cell and yearly statistics, linear trends with significance tests, exact
and approximate percentile thresholds, extreme-event counts, histograms,
place labels and run-scaling metrics, all as DataFrame-to-DataFrame
operators that Spark plans and distributes.
"""

from pluvio.sources.decode import decode_observations, file_catalog, read_collection

__all__ = ["decode_observations", "file_catalog", "read_collection"]
