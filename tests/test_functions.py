"""Column expressions and small operators against known values and NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvio.functions.numeric import fixed_decimals, grouped_integer, round_half_even
from pluvio.functions.stats import student_t_two_sided
from pluvio.functions.time import decode_time, reference_time, unit_micros
from pluvio.operators import histogram as hg
from pluvio.operators import quantile as qt
from pluvio.operators import temporal as tm
from pluvio.operators.scaling import scaling_metrics
from pluvio.operators.slicing import first_steps
from pluvio.operators.spatial import describe


def values_df(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "pr double")


@pytest.mark.parametrize("nu,t", [(1, 12.706204736), (2, 4.302652730), (3, 3.182446305), (5, 2.570581836),
                                  (8, 2.306004135), (30, 2.042272456)])
def test_t_test_critical_values(spark, nu, t):
    p = spark.range(1).select(student_t_two_sided(F.lit(t), F.lit(nu))).first()[0]
    assert p == pytest.approx(0.05, abs=1e-9)


def test_fit_degenerate_cases(spark):
    flat = spark.createDataFrame([(2012, 5.0), (2013, 5.0), (2014, 5.0)], "year int, y double")
    r = tm.linear_fit(flat, "year", "y").first()
    assert (r["slope"], r["intercept"], r["r"], r["r2"], r["p_value"], r["stderr"]) == (0.0, 5.0, None, None, None, 0.0)
    one = spark.createDataFrame([(2012, 5.0)], "year int, y double")
    r = tm.linear_fit(one, "year", "y").first()
    assert r["n"] == 1 and r["slope"] is None and r["p_value"] is None
    two = spark.createDataFrame([(2012, 1.0), (2013, 3.0)], "year int, y double")
    r = tm.linear_fit(two, "year", "y").first()
    assert (r["slope"], r["p_value"], r["stderr"]) == (2.0, 0.0, 0.0)


def test_round_half_even(spark):
    df = values_df(spark, [0.0625, 0.5015, 2.0035, 8.0005])
    got = [r[0] for r in df.select(round_half_even(F.col("pr"), 3)).collect()]
    assert got == [0.062, 0.501, 2.003, 8.001] == [round(x, 3) for x in [0.0625, 0.5015, 2.0035, 8.0005]]


def test_labels(spark):
    df = values_df(spark, [0.25, 0.35, 1234.56, 12345.0])
    got = [tuple(r) for r in df.select(fixed_decimals(F.col("pr"), 1), grouped_integer(F.col("pr"))).collect()]
    assert got == [("0.2", "0"), ("0.3", "0"), ("1234.6", "1,235"), ("12345.0", "12,345")]
    assert [f"{x:.1f}" for x in (0.25, 0.35, 1234.56)] == ["0.2", "0.3", "1234.6"]


def test_decode_time(spark):
    df = spark.createDataFrame([(11688.5, "days since 1980-01-01"), (36.0, "hours since 2017-01-01 00:00:00"),
                                (0.25, "days since 2020-01-01 06:00:00")], "t double, units string")
    got = [r[0] for r in df.select(decode_time(F.col("t"), unit_micros(F.col("units")),
                                               reference_time(F.col("units")))).collect()]
    assert got == [dt.datetime(2012, 1, 1, 12), dt.datetime(2017, 1, 2, 12), dt.datetime(2020, 1, 1, 12)]


def test_histogram_constant_values(spark):
    rows = hg.histogram(values_df(spark, [3, 3])).collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5
    assert {r["bin"]: r["n"] for r in rows if r["n"]} == {30: 2}


def test_histogram_matches_numpy_on_edges(spark):
    xs = [round(0.1 * i, 10) for i in range(61)]
    counts, edges = np.histogram(np.array(xs), bins=60)
    rows = sorted(hg.histogram(values_df(spark, xs)).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in rows] == counts.tolist()
    assert [r["lower"] for r in rows] == pytest.approx(edges[:-1].tolist(), abs=1e-12)


def test_histogram_empty(spark):
    assert hg.histogram(values_df(spark, []).where("pr > 0")).count() == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.0, 0.5, 1.25, 3.0, 7.5, 40.0, 212.0, -1.0]) | st.floats(-1e6, 1e6),
                min_size=1, max_size=200),
       st.sampled_from([0.0, 0.05, 0.5, 0.95, 1.0]))
def test_exact_quantile_matches_numpy(spark, xs, q):
    df = values_df(spark, xs)
    # tiny buckets force several refinement passes
    n, value = qt.exact_quantile(df, "pr", q, buckets=4, finish_rows=2, persist=False)
    assert n == len(xs)
    assert value == pytest.approx(float(np.quantile(np.array(xs), q)), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("xs", [
    [-1.7e308, 1.7e308, 0.0, 5.0],
    [5e-324, 1e-323, 0.0, 2e-323, 3e-323, 1e-300],
    [1.0, 1.0 + 2.2e-16, 1.0 + 4.4e-16, 1.0 + 6.6e-16, 2.0],
])
def test_exact_quantile_extreme_doubles(spark, xs, q=0.5):
    n, value = qt.exact_quantile(values_df(spark, xs), "pr", q, buckets=4, finish_rows=1, persist=False)
    assert value == pytest.approx(float(np.quantile(np.array(xs), q)), rel=1e-12, abs=0)


def test_exact_quantile_equals_percentile(spark):
    rng = np.random.default_rng(7)
    xs = np.round(rng.gamma(0.4, 8.0, 20000), 1).tolist()
    df = values_df(spark, xs)
    n, value = qt.exact_quantile(df, "pr", 0.95)
    assert value == df.agg(F.percentile("pr", 0.95)).first()[0]
    assert qt.exact_quantile(values_df(spark, []).where("pr > 0"), "pr", 0.95) == (0, None)


def test_approx_quantile_rank_error(spark):
    rng = np.random.default_rng(3)
    xs = rng.gamma(0.4, 8.0, 50000)
    est = qt.approx_global_quantile(values_df(spark, xs.tolist()), 0.95, 0.001).first()["estimate"]
    below, at_or_below = (xs < est).sum(), (xs <= est).sum()
    assert below <= (0.95 + 0.001) * len(xs) and at_or_below >= (0.95 - 0.001) * len(xs)


def test_describe_quartiles(spark):
    df = values_df(spark, [1, 2, 3, 4])
    out = {r["statistic"]: r["value"] for r in describe(df, ["pr"]).collect()}
    assert (out["25%"], out["50%"], out["75%"]) == (1.75, 2.5, 3.25)
    assert (out["count"], out["mean"], out["min"], out["max"]) == (4, 2.5, 1, 4)
    one = {r["statistic"]: r["value"] for r in describe(values_df(spark, [5]), ["pr"]).collect()}
    assert one["std"] is None and one["count"] == 1


def test_scaling_example(spark):
    # made-up run log for the test
    runs = spark.createDataFrame(
        [("w", "b", 1, 100.0, "ok"), ("w", "b", 2, 50.0, "ok"), ("w", "b", 4, 40.0, "ok"),
         ("w", "b", 4, None, "failed"), ("w", "b", 8, 10.0, "memory_error")],
        "workload string, backend string, cores int, seconds double, status string")
    got = sorted((r["cores"], r["speedup"], r["efficiency"], r["fastest"]) for r in scaling_metrics(runs).collect())
    assert got == [(1, 1.0, 1.0, False), (2, 2.0, 1.0, False), (4, 2.5, 0.625, True)]


def test_first_steps_skips_nothing_present(spark):
    days = [dt.datetime(2012, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    obs = spark.createDataFrame([(d, 0.0) for d in days], "time timestamp_ntz, pr double")
    kept = first_steps(obs, 365)
    assert kept.count() == 365
    assert kept.agg(F.max("time")).first()[0] == dt.datetime(2012, 12, 30)


def haversine(lat1, lon1, lat2, lon2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))
