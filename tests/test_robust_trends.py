"""Robust trends against all pairs of years compared."""

import math
import random
import statistics

import pytest

from pluvio.operators.robust import robust_trends, with_significance
from pluvio.plans.trends import robust_trend_job
from pluvio.sources.decode import observations
from tests.conftest import data_root


def expected(points):
    """``(n, slope, s, p)`` of ``{year: x}``."""
    years = sorted(points)
    n, pairs = len(years), [(i, j) for i in years for j in years if i < j]
    s = sum((points[j] > points[i]) - (points[j] < points[i]) for i, j in pairs)
    if n == 1:
        return n, None, s, None
    ties = [list(points.values()).count(x) for x in set(points.values())]
    v = (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18
    z = (abs(s) - 1) / math.sqrt(v) if s else 0
    return n, statistics.median((points[j] - points[i]) / (j - i) for i, j in pairs), s, math.erfc(z / math.sqrt(2))


def limit(ps, rate=0.05):
    return max((p for p in ps if p <= rate * sum(q <= p for q in ps) / len(ps)), default=-1)


def check(found, series):
    """``found`` rows against ``{(lat, lon, series): {year: x}}``."""
    want = {key: expected(points) for key, points in series.items()}
    assert {(r["lat"], r["lon"], r["series"]) for r in found} == want.keys() and len(found) == len(want)
    bound = {name: limit([w[3] for k, w in want.items() if k[2] == name and w[3] is not None]) for name in {k[2] for k in want}}
    for r in found:
        n, slope, s, p = want[r["lat"], r["lon"], r["series"]]
        assert (r["n"], r["s"]) == (n, s) and r["slope"] == (slope if slope is None else pytest.approx(slope, abs=1e-12))
        assert r["p_value"] == (p if p is None else pytest.approx(p, rel=1e-9))
        assert r["significant"] == (p is not None and p <= bound[r["series"]] * (1 + 1e-9))


def test_trends_match_all_pairs(spark):
    draw, series = random.Random(2), {}
    for cell in range(60):
        years = draw.sample(range(2000, 2016), draw.choice([1, 2, 5, 12, 16]))
        series[0.0, float(cell), "avg_precipitation"] = {y: (y * 2.0 if cell % 3 else 0) + draw.choice([0.0, 1.0, 5.0]) for y in years}
        series[0.0, float(cell), "max_precipitation"] = {y: draw.choice([0.0, 40.0, 900.0]) for y in years}
    rows = [(*k[:2], y, x, series[(*k[:2], "max_precipitation")][y]) for k, points in series.items() if k[2].startswith("avg") for y, x in points.items()]
    yearly = spark.createDataFrame(rows, "lat double, lon double, year int, avg_precipitation double, max_precipitation double")
    found = with_significance(robust_trends(yearly)).collect()
    check(found, series)
    assert {r["series"] for r in found if r["significant"]} == {"avg_precipitation"}


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_trends_of_a_collection(spark, collection):
    root, years = f"{data_root()}/{collection}", {}
    for r in observations(spark, root).where("pr is not null").collect():
        years.setdefault((r["lat"], r["lon"]), {}).setdefault(r["year"], []).append(r["pr"])
    series = {(*cell, name): {y: f(v) for y, v in points.items()} for cell, points in years.items()
              for name, f in (("avg_precipitation", lambda v: math.fsum(v) / len(v)), ("max_precipitation", max))}
    check(robust_trend_job(spark, root).collect(), series)
