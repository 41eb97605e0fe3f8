"""Modes of variability: the few maps of anomalies that explain most of the variation from month to month."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.stats import bound
from pluvio.session import settled

CELL = ("lat", "lon")
MODES = 3
#: A mode with less than this share of the variation is rounding.
LEAST_SHARE = 1e-12


def monthly_anomalies(days: DataFrame) -> tuple[list, DataFrame]:
    """The months with any valid value, and ``lat, lon, anomalies``: an element for each of them.

    An anomaly is the month's mean valid value minus the average of that calendar month over all years, times
    sqrt(cos(lat)), so that squares weigh cells by area. Cells that lack a month are left out.
    """
    means = settled(days.where(F.col("pr").isNotNull()).groupBy("lat", "lon", F.trunc("date", "month").alias("month")).agg(F.avg("pr").alias("rain")))
    months = [r[0] for r in means.select("month").distinct().orderBy("month").collect()]
    cells = means.where(F.col("lat").between(-90, 90)).groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("month", "rain"))).alias("_months"))
    cells = cells.where(F.size("_months") == len(months))
    usual = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.filter("_months", lambda m: F.month(m["month"]) == k))
    usual = F.transform(usual, lambda own: F.aggregate(own, F.lit(0.0), lambda total, m: total + m["rain"]) / F.greatest(F.size(own), F.lit(1)))
    weight = F.sqrt(F.greatest(F.cos(F.radians("lat")), F.lit(0.0)))
    anomaly = bound(usual, lambda rain: F.transform("_months", lambda m: (m["rain"] - F.get(rain, F.month(m["month"]) - 1)) * weight))
    return months, cells.select("lat", "lon", anomaly.alias("anomalies"))


def _products(anomalies: DataFrame, months: int) -> np.ndarray:
    """Sums over all cells of the product of every two months' anomalies. Tasks send months x months numbers each, not cells."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((months, months))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, months)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"at": np.arange(months * months), "total": total.ravel()})

    sums = anomalies.select("anomalies").mapInArrow(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    return np.bincount(sums["at"], sums["total"], minlength=months * months).reshape(months, months)


def rainfall_modes(days: DataFrame, modes: int = MODES) -> tuple[DataFrame, DataFrame]:
    """``(lat, lon, mode, weight, explained)`` and ``(month, mode, amplitude)``.

    A mode's weights have squares that add up to 1 and modes are orthogonal. ``amplitude`` is the sum of weight times
    anomaly, and ``explained`` its share in the squares of all anomalies. A collection has few months and many
    cells, so the modes come from the products of months, and each cell then finds its own weights.
    """
    months, anomalies = monthly_anomalies(days)
    anomalies, spark = settled(anomalies), days.sparkSession
    products = _products(anomalies, len(months)) if months else np.zeros((0, 0))
    values, vectors = np.linalg.eigh(products)
    leading = [k for k in np.argsort(-values)[:modes] if values[k] > LEAST_SHARE * np.trace(products)]
    if not leading:
        return (spark.createDataFrame([], "lat double, lon double, mode int, weight double, explained double"),
                spark.createDataFrame([], "month date, mode int, amplitude double"))
    strengths = np.sqrt(values[leading])
    maps = F.array(*[F.struct(F.lit(n).alias("mode"), F.lit((vectors[:, k] / s).tolist()).alias("by_month"), F.lit(float(values[k] / np.trace(products))).alias("explained"))
                     for n, (k, s) in enumerate(zip(leading, strengths), 1)])
    weight = F.aggregate(F.zip_with("anomalies", "by_month", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    weights = anomalies.select("lat", "lon", "anomalies", F.inline(maps)).select("lat", "lon", "mode", weight.alias("weight"), "explained")
    amplitudes = [(month, n, float(vectors[t, k] * s)) for n, (k, s) in enumerate(zip(leading, strengths), 1) for t, month in enumerate(months)]
    return weights, spark.createDataFrame(amplitudes, "month date, mode int, amplitude double")
