"""Exceedance and dry spells against a brute-force run finder, with runs crossing many block edges."""

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pluvio.operators.spells import dry_spells, exceedance_spells, longest_per_year, wet_spells

SCHEMA = "time timestamp_ntz, lat double, lon double, pr double, threshold double"
EPOCH = dt.date(1970, 1, 1)


def is_exceedance(pr, thr):
    return pr is not None and thr is not None and not math.isnan(pr) and pr > thr


def is_dry(pr, _thr):
    return pr is not None and not math.isnan(pr) and pr < 1.0


def is_wet(pr, _thr):
    return pr is not None and not math.isnan(pr) and pr >= 1.0


def brute_spells(rows, meets=is_exceedance):
    """Walk each cell's sorted dates that meet the condition and cut at every gap."""
    days = {}
    for time, lat, lon, pr, thr in rows:
        if not meets(pr, thr):
            continue
        d = (time.date() - EPOCH).days
        days.setdefault((lat, lon), {}).setdefault(d, []).append(pr)
    out = set()
    for cell, by_day in days.items():
        ds = sorted(by_day)
        start = prev = ds[0]
        for d in ds[1:] + [None]:
            if d is not None and d == prev + 1:
                prev = d
                continue
            values = [v for k in range(start, prev + 1) for v in by_day[k]]
            out.add((*cell, EPOCH + dt.timedelta(start), EPOCH + dt.timedelta(prev), prev - start + 1,
                     max(values), round(sum(values), 9)))
            if d is not None:
                start = prev = d
    return out


def spell_set(df):
    return {(r["lat"], r["lon"], r["start_date"], r["end_date"], r["length_days"], r["peak_precipitation"],
             round(r["total_precipitation"], 9)) for r in df.collect()}


def rows_of(series, lat=0.125, lon=0.125, thr=1.0, start=dt.date(2012, 1, 1)):
    return [(dt.datetime.combine(start + dt.timedelta(i), dt.time(12)), lat, lon, v, thr)
            for i, v in enumerate(series)]


@pytest.mark.parametrize("block_days", [1, 3, 4, 512])
def test_spells_match_brute_force(spark, block_days):
    rng = random.Random(7)
    rows = []
    # a long run crossing many small blocks, a run ending on a block's last day, isolated days
    rows += rows_of([2.0] * 23 + [0.0] + [3.0, 5.0] + [0.0, 2.0, 0.0] + [2.0] * 4, lat=0.125)
    # random series, with a missing value and a NaN inside would-be runs
    series = [rng.choice([0.0, 0.5, 1.0, 2.0, 9.0]) for _ in range(200)]
    series[50], series[51] = None, float("nan")
    rows += rows_of(series, lat=-33.375, lon=151.125)
    # a cell without a threshold has no events
    rows += rows_of([5.0] * 5, lat=10.0, lon=10.0, thr=None)
    # a run before 1970 (negative day numbers) and one date stamped twice
    rows += rows_of([4.0, 4.0, 0.0, 4.0], lat=1.0, lon=1.0, start=dt.date(1969, 12, 30))
    rows.append((dt.datetime(2012, 1, 2, 6), 0.125, 0.125, 7.0, 1.0))
    df = spark.createDataFrame(rows, SCHEMA)
    got = spell_set(exceedance_spells(df, block_days=block_days))
    assert got == brute_spells(rows)
    assert (0.125, 0.125, dt.date(2012, 1, 1), dt.date(2012, 1, 23), 23, 7.0, 53.0) in got


def test_no_events(spark):
    df = spark.createDataFrame(rows_of([0.0, 1.0, 0.5]), SCHEMA)
    assert exceedance_spells(df).count() == 0


def test_dry_spells_match_brute_force(spark):
    rng = random.Random(11)
    series = [rng.choice([0.0, 0.0, 0.5, 0.99, 1.0, 3.0, None, float("nan")]) for _ in range(300)]
    rows = rows_of(series, lat=-12.375, lon=44.125) + rows_of([0.0] * 30, lat=3.0, lon=3.0)
    df = spark.createDataFrame(rows, SCHEMA)
    for block_days in (2, 512):
        assert spell_set(dry_spells(df, block_days=block_days)) == brute_spells(rows, is_dry)
    assert spell_set(wet_spells(df, block_days=block_days)) == brute_spells(rows, is_wet)


def test_longest_per_year_counts_a_new_year_spell_where_it_ends(spark):
    # dry from 2012-12-29 to 2013-01-03, wet on 2013-01-04, dry again on 2013-01-05
    rows = rows_of([0.0] * 6 + [5.0, 0.0], start=dt.date(2012, 12, 29))
    got = longest_per_year(dry_spells(spark.createDataFrame(rows, SCHEMA), block_days=3)).collect()
    assert [(r["year"], r["spells"], r["longest_days"]) for r in got] == [(2013, 2, 6)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.5, 2.0, None]), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=40), st.integers(min_value=-400, max_value=400))
def test_runs_match_brute_force_for_any_series(spark, series, block_days, start_offset):
    rows = rows_of(series, start=dt.date(1970, 1, 1) + dt.timedelta(start_offset))
    df = spark.createDataFrame(rows, SCHEMA)
    assert spell_set(exceedance_spells(df, block_days=block_days)) == brute_spells(rows)
    assert spell_set(dry_spells(df, block_days=block_days)) == brute_spells(rows, is_dry)
    assert spell_set(wet_spells(df, block_days=block_days)) == brute_spells(rows, is_wet)
