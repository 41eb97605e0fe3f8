"""Gamma and normal distributions against Python's own functions and tabulated values."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from pluvio.functions.stats import gamma_probability, log_gamma, normal_probability, normal_quantile, normal_tail


def values(spark, rows, *columns):
    return [tuple(r) for r in spark.createDataFrame(rows, "a double, x double").select(*columns).collect()]


def test_log_gamma(spark):
    points = [(a, 0.0) for a in (1e-3, 0.5, 1.0, 2.5, 10.0, 171.5, 1e4)]
    for (a, _), (got,) in zip(points, values(spark, points, log_gamma(F.col("a")))):
        assert got == pytest.approx(math.lgamma(a), rel=1e-13, abs=1e-13)


def test_gamma_probability(spark):
    # whole shapes: one minus the Poisson sum; shape 1/2: the error function
    poisson = lambda a, x: 1 - math.fsum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(a))
    cases = [(a, a * f) for a in (1, 2, 5, 30, 400, 3000) for f in (0.3, 0.9, 1.0, 1.02, 1.5, 4)]
    want = [poisson(a, x) for a, x in cases] + [math.erf(math.sqrt(x)) for x in (1e-9, 0.1, 1, 9)] + [0.0, 0.0, 1.0]
    points = [(float(a), float(x)) for a, x in cases] + [(0.5, x) for x in (1e-9, 0.1, 1.0, 9.0)] + [(2.0, 0.0), (2.0, -1.0), (2.0, 1e9)]
    for point, (got,), p in zip(points, values(spark, points, gamma_probability(F.col("a"), F.col("x"))), want):
        assert got == pytest.approx(p, abs=1e-10), point


def test_gamma_probability_of_large_shapes(spark):
    from pluvio.functions import stats

    around = [(9999.0, 9999.0 + d) for d in (-200.0, -50.0, -0.01, 0.0, 0.01, 130.0)]
    exact = values(spark, around, gamma_probability(F.col("a"), F.col("x")))
    stats.GAMMA_SERIES_SHAPE = 9000.0
    try:
        near = values(spark, around, gamma_probability(F.col("a"), F.col("x")))
    finally:
        stats.GAMMA_SERIES_SHAPE = 1e4
    assert all(a[0] == pytest.approx(b[0], abs=1e-5) for a, b in zip(exact, near))
    assert values(spark, [(1e12, 1e12), (1e12, 1e12 - 5e6), (1e12, 2e12)], gamma_probability(F.col("a"), F.col("x")))[2] == (1.0,)


def test_normal(spark):
    normal = NormalDist()
    points = [(p, z) for p, z in zip((1e-9, 0.0013, 0.07, 0.075, 0.3, 0.5, 0.77, 0.93, 0.9999), (0.0, 0.5, 1.0, 1.959963984540054, 2.999, 3.0, 5.0, 10.0, 30.0))]
    got = values(spark, points, normal_quantile(F.col("a")), normal_tail(F.col("x")), normal_probability(-F.col("x")), normal_quantile(F.col("a"), 3.0))
    for (p, z), (quantile, tail, below, limited) in zip(points, got):
        assert quantile == pytest.approx(normal.inv_cdf(p), rel=1e-12, abs=1e-12)
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-10) and tail == below
        assert limited == min(3.0, max(-3.0, quantile))
    assert values(spark, [(0.0, 0.0), (1.0, 0.0)], normal_quantile(F.col("a"), 3.0)) == [(-3.0,), (3.0,)]
