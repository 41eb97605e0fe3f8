"""A 32-row cube whose answers are known: global vs per-cell thresholds, sparse vs dense groups."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pluvio.operators import extremes as ex
from pluvio.operators import histogram as hg
from pluvio.operators import quantile as qt
from pluvio.operators import spatial as sp
from pluvio.operators import temporal as tm
from pluvio.sources.decode import drop_missing

CELLS = {"a": (-0.125, 10.125), "b": (-0.125, 10.375), "c": (0.125, 10.125), "d": (0.125, 10.375)}
N = None
CUBE = [  # time, a, b, c, d
    ("2012-01-01", 0, 0, 0, N), ("2012-12-31", 10, 4, 0, N),
    ("2013-01-01", 0, 1, 3, N), ("2013-07-01", 20, N, 3, N),
    ("2014-01-01", 5, 0, 0, N), ("2014-07-01", 40, 2, 3, N),
    ("2015-01-01", 0, 0, 0, N), ("2015-07-01", 80, 0.5, 1, N),
]


@pytest.fixture(scope="module", params=["null", "nan"])
def cube(spark, request):
    missing = None if request.param == "null" else float("nan")
    rows = []
    for day, *values in CUBE:
        t = dt.datetime.fromisoformat(day)
        for (name, (lat, lon)), v in zip(CELLS.items(), values):
            rows.append((1, t, lat, lon, missing if v is None else float(v), t.year))
    return spark.createDataFrame(rows, "file_id bigint, time timestamp_ntz, lat double, lon double, pr double, year int")


def by_cell(df, col):
    return {(r["lat"], r["lon"]): r[col] for r in df.collect()}


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_spatial_stats_sparse_and_dense(cube):
    sparse = sp.spatial_stats(cube)
    assert by_cell(sparse, "avg_precipitation") == {CELLS["a"]: 19.375, CELLS["b"]: approx(1.0714285714),
                                                    CELLS["c"]: 1.25}
    assert by_cell(sparse, "max_precipitation") == {CELLS["a"]: 80, CELLS["b"]: 4, CELLS["c"]: 3}
    dense = sp.spatial_stats(cube, keep_empty=True)
    assert by_cell(dense, "avg_precipitation")[CELLS["d"]] is None
    assert dense.count() == 4


def test_yearly_stats(cube):
    rows = {r["year"]: (r["avg_precipitation"], r["max_precipitation"]) for r in tm.yearly_stats(cube).collect()}
    assert rows == {2012: (approx(2.333333), 10), 2013: (approx(5.4), 20), 2014: (approx(8.333333), 40),
                    2015: (approx(13.583333), 80)}


def test_describe_max(cube):
    out = {r["statistic"]: r["value"] for r in
           sp.describe(sp.spatial_stats(cube), ["max_precipitation"]).collect()}
    assert out == {"count": 3, "mean": 29, "std": approx(44.170126), "min": 3, "25%": 3.5, "50%": 4,
                   "75%": 42, "max": 80}


def test_thresholds(cube):
    n, t = qt.exact_quantile(drop_missing(cube), "pr", 0.95)
    assert (n, t) == (23, approx(38))
    cells = by_cell(qt.cell_quantile(cube), "threshold")
    assert cells == {CELLS["a"]: approx(66), CELLS["b"]: approx(3.4), CELLS["c"]: approx(3), CELLS["d"]: None}
    assert qt.mean_threshold(qt.cell_quantile(cube)).first()["mean_threshold"] == approx(24.133333)


def test_extreme_counts(cube):
    valid = drop_missing(cube)
    _, t = qt.exact_quantile(valid, "pr", 0.95)
    summary = ex.extreme_summary(valid, t).first()
    assert (summary["valid_count"], summary["event_count"]) == (23, 2)
    assert summary["event_percent"] == approx(8.695652)
    sparse = {r["year"]: r["extreme_event_count"] for r in
              ex.event_counts(ex.with_global_threshold(valid, t), ["year"], keep_empty=False).collect()}
    assert sparse == {2014: 1, 2015: 1}
    dense = {r["year"]: r["extreme_event_count"] for r in
             ex.event_counts(ex.with_global_threshold(cube, t), ["year"]).collect()}
    assert dense == {2012: 0, 2013: 0, 2014: 1, 2015: 1}
    per_cell = {r["year"]: r["extreme_event_count"] for r in
                ex.event_counts(ex.cell_thresholded(cube), ["year"]).collect()}
    assert per_cell == {2012: 1, 2013: 0, 2014: 0, 2015: 1}
    total = ex.cell_thresholded(cube).agg(F.count_if(ex.is_event())).first()[0]
    assert total == 2
    mean = ex.mean_count(ex.event_counts(ex.with_global_threshold(valid, t), ["year"], keep_empty=False)).first()
    assert (mean["years"], mean["mean_count"]) == (2, 1.0)


def test_trends(cube):
    fits = {r["series"]: r for r in tm.linear_trend(tm.yearly_stats(cube)).collect()}
    m = fits["avg_precipitation"]
    assert m["slope"] == approx(3.668333) and m["intercept"] == approx(-7378.776667)
    assert m["r"] == approx(0.989095) and m["r2"] == approx(0.978308)
    assert m["stderr"] == approx(0.386246) and m["p_value"] == approx(0.010905, rel=1e-4)
    x = fits["max_precipitation"]
    assert x["slope"] == approx(23) and x["intercept"] == approx(-46273)
    assert x["r"] == approx(0.959166) and x["r2"] == approx(0.92)
    assert x["stderr"] == approx(4.795832) and x["p_value"] == approx(0.040834, rel=1e-4)


def test_histogram(cube):
    counts = {r["bin"]: r["n"] for r in hg.histogram(drop_missing(cube)).collect()}
    expected = {0: 13, 1: 1, 2: 3, 3: 2, 7: 1, 15: 1, 30: 1, 59: 1}
    assert counts == {i: expected.get(i, 0) for i in range(60)}


def test_valid_counts_by_year(cube):
    rows = {r["year"]: r["n"] for r in drop_missing(cube).groupBy("year").agg(F.count("pr").alias("n")).collect()}
    assert rows == {2012: 6, 2013: 5, 2014: 6, 2015: 6}
    assert not math.isnan(sum(rows.values()))


def test_paths_beyond_the_broadcast_bounds(cube, spark):
    from pluvio.session import broadcast_if_small

    joined = ex.cell_thresholded(cube, max_broadcast_cells=0)
    counts = {r["year"]: r["extreme_event_count"] for r in ex.event_counts(joined, ["year"]).collect()}
    assert counts == {2012: 1, 2013: 0, 2014: 0, 2015: 1}
    three = spark.range(3)
    assert "broadcast" not in str(broadcast_if_small(three, max_rows=2)._jdf.queryExecution().analyzed()).lower()
    assert "broadcast" in str(broadcast_if_small(three, max_rows=3)._jdf.queryExecution().analyzed()).lower()
