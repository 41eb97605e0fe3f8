"""Annual totals, seasonal statistics and area-weighted means on small hand-built observations."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pluvio.operators import climatology as cl

SCHEMA = "file_id long, time timestamp_ntz, lat double, lon double, pr double, year int"


def obs_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def day(y, m, d):
    return dt.datetime(y, m, d, 12)


@pytest.fixture(scope="module")
def rows():
    nan = float("nan")
    return [
        # cell A: December and January fall in the same season across the year boundary
        (1, day(2012, 12, 31), 10.0, 20.0, 4.0, 2012),
        (2, day(2013, 1, 1), 10.0, 20.0, 2.0, 2013),
        (2, day(2013, 2, 28), 10.0, 20.0, 0.0, 2013),
        (2, day(2013, 3, 1), 10.0, 20.0, 6.0, 2013),
        (2, day(2013, 8, 31), 10.0, 20.0, None, 2013),
        (2, day(2013, 9, 1), 10.0, 20.0, nan, 2013),
        (2, day(2013, 11, 30), 10.0, 20.0, 8.0, 2013),
        # cell B: rows but never a valid value
        (2, day(2013, 6, 1), -45.0, 170.0, None, 2013),
        (2, day(2013, 6, 2), -45.0, 170.0, nan, 2013),
        # cell C: dry every day
        (2, day(2013, 7, 1), 60.0, -10.0, 0.0, 2013),
    ]


def test_annual_totals(spark, rows):
    got = {(r["lat"], r["lon"], r["year"]): (r["total_precipitation"], r["valid_days"], r["missing_days"])
           for r in cl.annual_totals(obs_df(spark, rows)).collect()}
    assert got == {
        (10.0, 20.0, 2012): (4.0, 1, 0),
        (10.0, 20.0, 2013): (16.0, 4, 2),
        (-45.0, 170.0, 2013): (None, 0, 2),
        (60.0, -10.0, 2013): (0.0, 1, 0),
    }


def brute_seasons(rows):
    months = dict(cl.SEASONS)
    out = {}
    cells = {(r[2], r[3]) for r in rows}
    for cell in cells:
        values = [(r[1].month, r[4]) for r in rows if (r[2], r[3]) == cell
                  and r[4] is not None and not math.isnan(r[4])]
        cell_total = sum(v for _, v in values) if values else None
        for name, ms in months.items():
            vs = [v for m, v in values if m in ms]
            total = sum(vs) if vs else None
            share = total / cell_total if total is not None and cell_total else None
            out[(*cell, name)] = (sum(vs) / len(vs) if vs else None, max(vs) if vs else None, len(vs), total, share)
    return out


def test_seasonal_stats_matches_brute_force(spark, rows):
    got = {(r["lat"], r["lon"], r["season"]): (r["avg_precipitation"], r["max_precipitation"], r["valid_days"],
                                               r["total_precipitation"], r["share_of_total"])
           for r in cl.seasonal_stats(obs_df(spark, rows)).collect()}
    assert got == brute_seasons(rows)
    assert got[(10.0, 20.0, "DJF")] == (2.0, 4.0, 3, 6.0, 0.3)
    assert got[(60.0, -10.0, "JJA")] == (0.0, 0.0, 1, 0.0, None)


def test_area_weighted_yearly_stats(spark, rows):
    got = {r["year"]: r for r in cl.area_weighted_yearly_stats(obs_df(spark, rows)).collect()}
    assert set(got) == {2012, 2013}
    r = got[2013]
    w10, w60 = math.cos(math.radians(10.0)), math.cos(math.radians(60.0))
    expected = (w10 * (2.0 + 0.0 + 6.0 + 8.0) + w60 * 0.0) / (4 * w10 + w60)
    assert r["weighted_avg_precipitation"] == pytest.approx(expected, rel=1e-12)
    assert r["avg_precipitation"] == pytest.approx(16.0 / 5)
    assert (r["max_precipitation"], r["valid_count"]) == (8.0, 5)
    assert got[2012]["weighted_avg_precipitation"] == pytest.approx(4.0)


def brute_rolling(rows, days):
    by_cell = {}
    for _fid, time, lat, lon, pr, _year in rows:
        if pr is None or math.isnan(pr):
            continue
        by_cell.setdefault((lat, lon), {}).setdefault(time.date(), 0.0)
        by_cell[(lat, lon)][time.date()] += pr
    out = {}
    for cell, per_day in by_cell.items():
        for end in per_day:
            window = [end - dt.timedelta(k) for k in range(days)]
            out[(*cell, end)] = round(sum(per_day.get(x, 0.0) for x in window), 9)
    return out


@pytest.mark.parametrize("block_days", [4, 5, 7, 512])
def test_rolling_day_totals_match_brute_force(spark, rows, block_days):
    rng = random.Random(3)
    extra = [(3, dt.datetime(1969, 12, 20, 12) + dt.timedelta(days=i), 5.0, 5.0,
              rng.choice([0.0, 1.5, 12.0, None, 30.0]), 1969 + (i >= 12)) for i in range(40) if i % 9 != 4]
    data = rows + extra + [(3, dt.datetime(1970, 1, 2, 0), 5.0, 5.0, 2.0, 1970)]  # a second value on one date
    got = {(r["lat"], r["lon"], r["day"]): round(r["window_total"], 9)
           for r in cl.rolling_day_totals(obs_df(spark, data), 5, block_days=block_days).collect()}
    assert got == brute_rolling(data, 5)


def test_climate_indices(spark, rows):
    with_thr = obs_df(spark, rows).withColumn("threshold", F.lit(5.0))
    got = {(r["lat"], r["lon"], r["year"]): r.asDict() for r in cl.climate_indices(with_thr).collect()}
    a = got[(10.0, 20.0, 2013)]
    # valid 2013 values of cell A: 2 (Jan 1), 0 (Feb 28), 6 (Mar 1), 8 (Nov 30)
    assert (a["valid_days"], a["wet_days"], a["prcptot"], a["rx1day"], a["r10mm"], a["r20mm"]) == (4, 3, 16.0, 8.0, 0, 0)
    assert a["sdii"] == pytest.approx(16.0 / 3)
    assert (a["r95p"], a["r95ptot"]) == (14.0, 14.0 / 16.0)
    # the 5-day window ending 2013-01-01 reaches back into 2012 (4.0 on Dec 31)
    assert a["rx5day"] == 8.0 and got[(10.0, 20.0, 2012)]["rx5day"] == 4.0
    b = got[(-45.0, 170.0, 2013)]
    assert (b["valid_days"], b["prcptot"], b["sdii"], b["rx5day"], b["r95p"], b["r95ptot"]) == (0, None, None, None, None, None)
    c = got[(60.0, -10.0, 2013)]
    assert (c["wet_days"], c["prcptot"], c["sdii"], c["r95ptot"]) == (0, 0.0, None, None)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.sampled_from([0.0, 1.5, 7.25, None, float("nan")]), min_size=1, max_size=60),
       st.integers(min_value=4, max_value=30), st.integers(min_value=-300, max_value=300),
       st.sets(st.integers(min_value=0, max_value=59), max_size=10))
def test_rolling_day_totals_for_any_series(spark, series, block_days, start_offset, absent):
    start = dt.datetime(1970, 1, 1, 12) + dt.timedelta(days=start_offset)
    data = [(1, start + dt.timedelta(days=i), 2.5, -7.5, v, (start + dt.timedelta(days=i)).year)
            for i, v in enumerate(series) if i not in absent]
    if not data:
        return
    got = {(r["lat"], r["lon"], r["day"]): round(r["window_total"], 9)
           for r in cl.rolling_day_totals(obs_df(spark, data), 5, block_days=block_days).collect()}
    assert got == brute_rolling(data, 5)
