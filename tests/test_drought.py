"""The drought index against a plain calculation of every cell and month."""

import datetime as dt
import math
import random
from statistics import NormalDist

import pytest

from pluvio.operators.drought import monthly_rain, standardized_index
from pluvio.plans.daily import drought_index_job
from tests.conftest import data_root


def gamma_below(a, x):
    """Simpson's rule over the gamma density, after u = ln t."""
    steps = 4000
    low, high = math.log(x) - 60 / a, math.log(x)
    f = lambda k: math.exp(a * (u := low + (high - low) * k / steps) - math.exp(u) - math.lgamma(a))
    return (high - low) / steps / 3 * math.fsum(f(k) * (1 if k in (0, steps) else 2 + 2 * (k % 2)) for k in range(steps + 1))


def expected(rain, months=3):
    """``{month number: (sum, index)}`` from ``{month number: rain}``."""
    sums = {m: math.fsum(rain[m - k] for k in range(months)) for m in rain if all(m - k in rain for k in range(months))}
    found = {}
    for m, total in sums.items():
        x = [v for other, v in sums.items() if other % 12 == m % 12]
        wet = [v for v in x if v > 0]
        index = None
        if len(set(wet)) > 1:
            mean = sum(wet) / len(wet)
            spread = math.log(mean) - sum(map(math.log, wet)) / len(wet)
            shape = (1 + math.sqrt(1 + 4 * spread / 3)) / (4 * spread)
            dry = 1 - len(wet) / len(x)
            p = dry + (1 - dry) * (gamma_below(shape, total * shape / mean) if total > 0 else 0)
            index = max(-3.0, min(3.0, NormalDist().inv_cdf(min(max(p, 1e-9), 1 - 1e-9))))
        found[m] = total, index
    return found


def test_index_matches_a_plain_calculation(spark):
    draw, rain = random.Random(3), {}
    for cell in range(6):
        months = [m for m in range(2000 * 12, 2012 * 12) if draw.random() < 0.97]
        rain[float(cell)] = {m: draw.choice([0.0, draw.gammavariate(1.5, 40)]) if m % 12 < 4 + cell else 0.0 for m in months}
    rain[7.0] = {m: 5.0 for m in range(2000 * 12, 2003 * 12)}  # no two different sums
    rows = [(0.0, lon, dt.date(m // 12, m % 12 + 1, 1), v) for lon, series in rain.items() for m, v in series.items()]
    got = standardized_index(spark.createDataFrame(rows, "lat double, lon double, month date, rain double")).collect()
    for lon, series in rain.items():
        mine = {r["month"].year * 12 + r["month"].month - 1: r for r in got if r["lon"] == lon}
        want = expected(series)
        assert mine.keys() == want.keys()
        for m, (total, index) in want.items():
            assert mine[m]["rain"] == pytest.approx(total, abs=1e-9)
            assert (mine[m]["spi"] is None) == (index is None) and (index is None or mine[m]["spi"] == pytest.approx(index, abs=1e-7)), (lon, m)


def test_months_with_missing_days_are_scaled_up(spark):
    days = [(0.0, 0.0, dt.date(2012, 2, k), v) for k, v in ((1, 2.0), (2, None), (3, 4.0))] + [(0.0, 0.0, dt.date(2012, 3, 1), None)]
    got = monthly_rain(spark.createDataFrame(days, "lat double, lon double, date date, pr double")).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0, dt.date(2012, 2, 1), 3.0 * 29)]


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_more_rain_never_gives_a_lower_index(spark, collection):
    rows = drought_index_job(spark, f"{data_root()}/{collection}").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["lat"], r["lon"], r["month"].month), []).append((r["rain_3m"], r["spi"]))
    assert rows and all(r["spi"] is None or -3 <= r["spi"] <= 3 for r in rows)
    for group in groups.values():
        index = [i for _, i in sorted(group, key=lambda g: g[0]) if i is not None]
        assert index == sorted(index)


def test_values_are_shuffled_once_and_then_months(spark):
    df = drought_index_job(spark, f"{data_root()}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2 and "Python" not in plan
