"""Exact and approximate percentiles.

Interpolation is linear at zero-based rank ``(n - 1) * q`` (NumPy's default,
Spark's ``percentile``). Spark's ``percentile`` aggregate merges every
distinct value of a group into one buffer, which is right for a cell's
series (a few thousand values) but not for one global percentile over the
whole collection. ``exact_quantile`` therefore selects the two ranks it
needs by distributed refinement: each pass is one aggregation whose result
has at most ``buckets`` rows, and no pass moves values to one task.
"""

from __future__ import annotations

import math
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import cached

CELL = ("lat", "lon")

# Buckets per refinement pass, and the largest bucket whose distinct values are
# fetched directly instead of refined further.
REFINE_BUCKETS = 1 << 16
FINISH_ROWS = 1 << 18


def _interpolate(pos: float, k0: int, k1: int, v0: float, v1: float) -> float:
    """Linear interpolation between the values at ranks ``k0 <= pos <= k1``."""
    if k0 == k1 or v0 == v1:
        return v0
    return (k1 - pos) * v0 + (pos - k0) * v1


class _Selector:
    """Finds the values at given zero-based ranks of a single-column DataFrame ``v``."""

    def __init__(self, v: DataFrame, buckets: int, finish_rows: int):
        self.v = v
        self.buckets = buckets
        self.finish_rows = finish_rows

    def _scale(self, lo: float, hi: float) -> float | None:
        """Buckets per unit of half-values in [lo, hi]; None when the width cannot be bucketed."""
        if hi <= lo:
            return None
        scale = self.buckets / (hi / 2 - lo / 2)
        return scale if math.isfinite(scale) and scale > 0 else None

    def _pass(self, lo: float, hi: float) -> list[tuple[int, int, float, float]]:
        """(bucket, count, min, max) over all values; -1 below ``lo``, ``buckets`` above ``hi``."""
        x = F.col("v")
        nb = self.buckets
        scale = self._scale(lo, hi)
        if scale is not None:
            # half-values keep hi - lo finite for any pair of doubles
            inside = F.least(F.floor((x / 2 - F.lit(lo / 2)) * F.lit(scale)), F.lit(nb - 1))
        else:
            inside = F.lit(0)
        bucket = F.when(x < F.lit(lo), F.lit(-1)).when(x > F.lit(hi), F.lit(nb)).otherwise(inside).cast("int")
        rows = (self.v.groupBy(bucket.alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"))
                .collect())
        return sorted((r["b"], r["n"], r["lo"], r["hi"]) for r in rows)

    def _finish(self, lo: float, hi: float, start: int, rank: int) -> float:
        """Value at ``rank`` among the distinct values in [lo, hi]; ``start`` values lie below ``lo``."""
        rows = (self.v.where((F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi)))
                .groupBy("v").count().collect())
        c = start
        for value, count in sorted((r["v"], r["count"]) for r in rows):
            if rank < c + count:
                return value
            c += count
        raise RuntimeError("rank outside the candidate values; the input changed between passes")

    def select(self, ranks: list[int], lo: float, hi: float, slack: int = 0) -> dict[int, float]:
        """Value at each rank of the values in [lo, hi]; up to ``slack`` ranks too low is close enough."""
        found: dict[int, float] = {}
        pending = {r: (lo, hi) for r in ranks}
        for _ in range(200):
            if not pending:
                return found
            # ranks that share an interval share a pass
            lo_i, hi_i = next(iter(pending.values()))
            group = [r for r, iv in pending.items() if iv == (lo_i, hi_i)]
            rows = self._pass(lo_i, hi_i)
            for r in group:
                del pending[r]
                c = 0
                for _b, n, bmin, bmax in rows:
                    if r < c + n:
                        if r == c or bmin == bmax or n <= slack:
                            found[r] = bmin
                        elif r == c + n - 1:
                            found[r] = bmax
                        elif n <= self.finish_rows or self._scale(bmin, bmax) is None:
                            # few values, or an interval too narrow to split: list its distinct values
                            found[r] = self._finish(bmin, bmax, c, r)
                        else:
                            pending[r] = (bmin, bmax)
                        break
                    c += n
                else:
                    raise RuntimeError("rank outside the data; the input changed between passes")
        raise RuntimeError("quantile refinement did not converge")


def exact_quantile(values: DataFrame, col: str, q: float, **kw) -> tuple[int, float | None]:
    """``(n, quantile)`` of the non-NULL, non-NaN values of ``col``; exact (see ``quantile_summary``)."""
    n, _lo, _hi, value = quantile_summary(values, col, q, **kw)
    return n, value


def quantile_summary(values: DataFrame, col: str, q: float, **kw) -> tuple[int, float | None, float | None, float | None]:
    """``(n, min, max, quantile)`` of the non-NULL, non-NaN values of ``col``; exact (see ``exact_quantiles``)."""
    n, lo, hi, (value,) = exact_quantiles(values, col, (q,), **kw)
    return n, lo, hi, value


def exact_quantiles(values: DataFrame, col: str, qs: tuple[float, ...], *, persist: bool = True, buckets: int = REFINE_BUCKETS,
                    finish_rows: int = FINISH_ROWS) -> tuple[int, float | None, float | None, list[float | None]]:
    """``(n, min, max, quantiles)`` of the non-NULL, non-NaN values of ``col``; exact.

    Pass 1 counts the values and finds their range. Later passes histogram the
    range into ``buckets`` value ranges, keep the bucket holding each target
    rank and stop when a rank is a bucket's first or last value, a bucket holds
    one distinct value, or a bucket is small enough to list its distinct values
    with their counts. Each pass only returns per-bucket counts, so memory per
    task and on the driver stays bounded whatever the input size. The values are
    cached for the few passes unless ``persist`` is false.
    """
    v = _present(values, col)
    with cached(v) if persist else nullcontext(v) as v:
        n, lo, hi = _count_and_range(v)
        if n == 0:
            return 0, None, None, [None] * len(qs)
        ranks = [((n - 1) * q, math.floor((n - 1) * q), min(math.ceil((n - 1) * q), n - 1)) for q in qs]
        found = _Selector(v, buckets, finish_rows).select(sorted({k for _, *both in ranks for k in both}), lo, hi)
        return n, lo, hi, [_interpolate(pos, k0, k1, found[k0], found[k1]) for pos, k0, k1 in ranks]


def _present(values: DataFrame, col: str) -> DataFrame:
    return values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _count_and_range(v: DataFrame) -> tuple[int, float | None, float | None]:
    row = v.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    return int(row[0]), row[1], row[2]


def global_quantile(valid: DataFrame, q: float = 0.95, col: str = "pr", **kw) -> DataFrame:
    """One row ``q, n, threshold``: the exact q-th percentile of all valid values."""
    n, value = exact_quantile(valid, col, q, **kw)
    spark = valid.sparkSession
    return spark.createDataFrame([(float(q), n, value)], "q double, n bigint, threshold double")


def cell_quantile(obs: DataFrame, q: float = 0.95, col: str = "pr", cell: tuple[str, ...] = CELL) -> DataFrame:
    """Exact q-th percentile over time per cell: ``*cell, n, threshold``.

    Every cell with an observation row appears; a cell without valid values
    has ``n = 0`` and a NULL threshold. A cell is one daily series, so its
    ``percentile`` buffer holds a few thousand values however large the grid is.
    """
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    return obs.groupBy(*cell).agg(F.count(x).alias("n"), F.percentile(x, F.lit(q)).alias("threshold"))


def mean_threshold(thresholds: DataFrame, col: str = "threshold") -> DataFrame:
    """One row ``cells, mean_threshold``: mean of the non-NULL cell thresholds."""
    return thresholds.agg(F.count(col).alias("cells"), F.avg(col).alias("mean_threshold"))


def approx_global_quantile(valid: DataFrame, q: float = 0.95, rank_error: float = 0.001, col: str = "pr",
                           buckets: int = REFINE_BUCKETS) -> DataFrame:
    """One row ``q, n, estimate`` whose rank lies within ``rank_error * n`` of ``q * n``.

    Counts values per bucket as the exact percentile does, and stops as soon as
    the target's bucket holds no more values than the allowed error.
    """
    estimate = None
    with cached(_present(valid, col)) as v:
        n, lo, hi = _count_and_range(v)
        if n:
            rank = min(int(n * q), n - 1)
            estimate = _Selector(v, buckets, FINISH_ROWS).select([rank], lo, hi, slack=int(n * rank_error))[rank]
    return valid.sparkSession.createDataFrame([(float(q), n, estimate)], "q double, n bigint, estimate double")


def approx_cell_quantile(valid: DataFrame, q: float = 0.95, rank_error: float = 0.01, col: str = "pr",
                         cell: tuple[str, ...] = CELL) -> DataFrame:
    """Per cell with a valid value: ``*cell, n, estimate`` within ``rank_error * n`` ranks."""
    accuracy = int(math.ceil(4.0 / rank_error))
    x = F.nanvl(F.col(col), F.lit(None).cast("double"))
    return (valid.where(x.isNotNull())
            .groupBy(*cell)
            .agg(F.count(x).alias("n"), F.percentile_approx(x, F.lit(q), accuracy).alias("estimate")))
