"""Equal-width histograms that bin exactly as ``numpy.histogram`` does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_range(values: DataFrame, col: str = "pr") -> tuple[float | None, float | None]:
    """Least and greatest valid value (one small aggregation)."""
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    row = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    return row["lo"], row["hi"]


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """Histogram range; constant data is widened by 0.5 on each side."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Zero-based bin of ``x``: lower <= x < upper, the last bin closed.

    The first guess ``floor((x - lo) * bins / (hi - lo))`` is corrected
    against the edges ``lo + i * ((hi - lo) / bins)``, so a value on an edge
    lands where NumPy puts it.
    """
    width = (hi - lo) / bins
    guess = F.least(F.floor((x - F.lit(lo)) * F.lit(bins / (hi - lo))), F.lit(bins - 1)).cast("int")

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    down = F.when(x < edge(guess), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (x >= edge(down + 1)), down + 1).otherwise(down)


def histogram(values: DataFrame, col: str = "pr", bins: int = 60, marker: float | None = None,
              value_range_: tuple[float | None, float | None] | None = None) -> DataFrame:
    """``bin, lower, upper, n, marker`` for all ``bins`` bins, empty ones with n = 0.

    The range comes from the data (one aggregation) unless given. Counting is
    one aggregation on the bin index with partial aggregation, so at most
    ``bins`` rows per task are shuffled. No valid values give no rows.
    """
    lo, hi = value_range_ if value_range_ is not None else value_range(values, col)
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, n bigint, marker double"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = bin_edges(float(lo), float(hi), bins)
    width = (hi - lo) / bins
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    counts = (values.where(x.isNotNull())
              .groupBy(bin_index(x, lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(counts, "bin", "left")
    lower = F.lit(lo) + F.col("bin").cast("double") * F.lit(width)
    upper = F.when(F.col("bin") == bins - 1, F.lit(hi)).otherwise(
        F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width))
    return out.select("bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.lit(marker).cast("double").alias("marker")).orderBy("bin")
