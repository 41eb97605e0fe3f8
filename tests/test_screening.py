"""Screening, modes and exposure of places against plain calculations."""

import datetime as dt
import math
import random
import re
import tempfile

import numpy as np
import pytest

from pluvio.operators.modes import rainfall_modes
from pluvio.operators.screening import screened
from pluvio.plans.daily import observation_screening_job, rainfall_modes_job
from pluvio.plans.extremes import place_rainfall_job
from pluvio.plans.spatial import daily_observations
from pluvio.sources.decode import observations, read_table
from tests.conftest import data_root
from tests.test_surroundings import km

DAY = dt.timedelta(1)
DAYS = "lat double, lon double, date date, pr double"


def near(value_day, day):
    """Whether a date lies at most 14 days from another one's month and day, in any year."""
    month, number = (2, 28) if (day.month, day.day) == (2, 29) else (day.month, day.day)
    return any(abs((value_day - dt.date(value_day.year + k, month, number)).days) <= 14 for k in (-1, 0, 1))


def expected_screening(values):
    """``{date: (suspect_from, reason)}`` of one cell's ``{date: value}``."""
    found = {}
    for day, v in values.items():
        around = [x for d, x in values.items() if x > 0 and near(d, day)]
        limit = 9 * float(np.percentile(around, 95)) if len(around) >= 20 else None
        first = last = day
        while values.get(first - DAY) == v:
            first -= DAY
        while values.get(last + DAY) == v:
            last += DAY
        stuck = v > 0 and (last - first).days + 1 >= 20
        reason = "impossible" if v < 0 or v > 1825 else "stuck" if stuck else "outlier" if limit is not None and v >= limit else None
        found[day] = limit, reason
    return found


def test_screening_matches_a_plain_search(spark):
    draw, cells = random.Random(1), {}
    for cell in range(4):
        start = dt.date(2011, 12, 1)
        cells[float(cell)] = {start + k * DAY: draw.choice([0.0, 0.0, draw.expovariate(0.2), draw.expovariate(0.2) * (30 if draw.random() < 0.03 else 1)])
                              for k in range(500 + 200 * cell) if draw.random() < 0.95}
    for k in range(25):
        cells[1.0][dt.date(2012, 2, 20) + k * DAY] = 7.5  # a stuck gauge
        cells[2.0][dt.date(2012, 6, 1) + k * DAY] = 0.0  # a dry spell is not one
    cells[0.0][dt.date(2012, 3, 3)], cells[0.0][dt.date(2012, 3, 5)] = -1.0, 2000.0
    rows = [(0.0, lon, d, v) for lon, values in cells.items() for d, v in values.items()] + [(0.0, 0.0, dt.date(2020, 1, 1), None)]
    got, reasons = screened(spark.createDataFrame(rows, DAYS)).collect(), set()
    assert len(got) == len(rows) - 1
    for lon, values in cells.items():
        want = expected_screening(values)
        for r in (r for r in got if r["lon"] == lon):
            limit, reason = want[r["day"]]
            assert r["precipitation"] == values[r["day"]] and r["reason"] == reason
            assert r["suspect_from"] == (limit if limit is None else pytest.approx(limit))
            reasons.add(reason)
    assert reasons == {None, "impossible", "stuck", "outlier"}


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_every_value_is_in_one_of_the_tables(spark, collection):
    root, out = f"{data_root()}/{collection}", tempfile.mkdtemp(prefix="pluvio-screening-")
    rows = observation_screening_job(spark, root, out)
    kept = [spark.read.parquet(f"{out}/{t}").select("lat", "lon", "day") for t in ("clean", "quarantine")]
    assert kept[0].union(kept[1]).distinct().count() == kept[0].count() + kept[1].count() == rows.count()
    assert rows.count() == daily_observations(spark, root).where("pr is not null").count()
    assert spark.read.parquet(f"{out}/quarantine").where("reason is null").count() == 0
    assert kept[1].count() > 0 or collection == "sf0.001"  # its few cells have no suspect


def check_modes(days, weights, amplitudes, modes=3):
    """``days`` is ``{(lat, lon): {date: value}}``."""
    means = {c: {} for c in days}
    for cell, values in days.items():
        for d, v in values.items():
            means[cell].setdefault((d.year, d.month), []).append(v)
    months = sorted({m for c in means.values() for m in c})
    cells = [c for c, m in means.items() if len(m) == len(months) and abs(c[0]) <= 90]
    x = np.array([[np.mean(means[c][m]) for m in months] for c in cells])
    for k in range(1, 13):
        own = [t for t, m in enumerate(months) if m[1] == k]
        x[:, own] -= x[:, own].mean(axis=1, keepdims=True) if own else 0
    x *= np.sqrt(np.cos(np.radians([[c[0]] for c in cells])))
    strength = np.linalg.svd(x, compute_uv=False) ** 2
    count = int((strength[:modes] > 1e-12 * strength.sum()).sum())
    found = np.zeros((len(cells), count))
    for r in weights:
        found[cells.index((r["lat"], r["lon"])), r["mode"] - 1] = r["weight"]
        assert r["explained"] == pytest.approx(strength[r["mode"] - 1] / strength.sum(), rel=1e-6)
    assert len(weights) == len(cells) * count and np.allclose(found.T @ found, np.eye(count), atol=1e-7)
    stored = {((r["month"].year, r["month"].month), r["mode"]): r["amplitude"] for r in amplitudes}
    assert np.allclose([[stored[m, k + 1] for k in range(count)] for m in months], x.T @ found, atol=1e-7 * np.sqrt(strength[0]))


def test_modes_of_a_made_up_field(spark):
    draw, days = np.random.default_rng(2), {}
    for cell in range(30):
        days[cell * 3.0 - 45, 0.125] = {dt.date(2012 + m // 12, m % 12 + 1, 5): 20 + cell * np.sin(m) + draw.normal() for m in range(40)}
    days[10.125, 5.0] = {dt.date(2012, 1, 1): 3.0}  # lacks most months
    rows = [(*cell, d, float(v)) for cell, values in days.items() for d, v in values.items()]
    weights, amplitudes = rainfall_modes(spark.createDataFrame(rows, DAYS))
    check_modes(days, weights.collect(), amplitudes.collect())
    flat = spark.createDataFrame([(0.0, 0.0, dt.date(2012, k, 1), 5.0) for k in range(1, 13)], DAYS)
    assert rainfall_modes(flat)[0].count() == 0 == rainfall_modes(flat.limit(0))[0].count()


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_modes_of_a_collection(spark, collection):
    root, out, days = f"{data_root()}/{collection}", tempfile.mkdtemp(prefix="pluvio-modes-"), {}
    for r in daily_observations(spark, root).where("pr is not null").collect():
        days.setdefault((r["lat"], r["lon"]), {})[r["date"]] = r["pr"]
    weights = rainfall_modes_job(spark, root, out=out).collect()
    check_modes(days, weights, spark.read.parquet(f"{out}/amplitudes").collect())


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_places_take_their_nearest_cell(spark, collection):
    root, out, cells = f"{data_root()}/{collection}", tempfile.mkdtemp(prefix="pluvio-places-"), {}
    for r in observations(spark, root).where("pr is not null").collect():
        cells.setdefault((r["lat"], r["lon"]), {}).setdefault(r["year"], []).append(r["pr"])
    limit = np.percentile([v for c in cells.values() for y in c.values() for v in y], 95)
    want, alone, exposure = {}, set(), {}
    for p in read_table(spark, root, "places").collect():
        distance, cell = min((km((p["lat"], p["lon"]), c), c) for c in cells)
        if distance > 20:
            alone.add(p["place_id"])
            continue
        for year, values in cells[cell].items():
            extreme = sum(v > limit + 1e-9 for v in values)
            people = None if p["population"] is None else p["population"] * extreme
            want[p["place_id"], year] = (*cell, pytest.approx(distance), pytest.approx(math.fsum(values) / len(values)), max(values), extreme, people)
            exposure[year] = exposure.get(year, 0) + (people or 0)
    got = {(r["place_id"], r["year"]): tuple(r)[2:] for r in place_rainfall_job(spark, root, out=out).collect()}
    assert got == want and {r["place_id"] for r in spark.read.parquet(f"{out}/without_cell").collect()} == alone
    assert {r["year"]: r["person_days"] or 0 for r in spark.read.parquet(f"{out}/exposure").collect()} == exposure


def test_screening_shuffles_the_values_once(spark):
    rows = screened(daily_observations(spark, f"{data_root()}/sf0.001"))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_stuck_runs_end_at_gaps_and_other_values(spark):
    start, series = dt.date(2011, 12, 20), {
        0.0: [7.5] * 19 + [8.0] * 20 + [7.5],  # only the second run is long enough
        1.0: [7.5] * 12 + [None] + [7.5] * 12,  # a missing day in between
        2.0: [0.0] * 30 + [-1.0] * 30,  # neither dry days nor impossible values are stuck
        3.0: [7.5] * 45}
    rows = [(0.0, lon, start + k * DAY, v) for lon, values in series.items() for k, v in enumerate(values)]
    stuck = {(r["lon"], (r["day"] - start).days) for r in screened(spark.createDataFrame(rows[::-1], DAYS)).where("reason = 'stuck'").collect()}
    assert stuck == {(0.0, k) for k in range(19, 39)} | {(3.0, k) for k in range(45)}


def test_screening_gathers_days_by_cell_and_not_by_value(spark):
    rows = screened(spark.createDataFrame([(0.0, 0.0, dt.date(2012, 1, 1), 1.0)], DAYS))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    groups = re.findall(r"Aggregate\(keys=\[(.*?)\], functions", plan)
    assert groups and not any("pr#" in keys for keys in groups)
    assert "array_sort" not in plan  # it would compare the values one by one through an expression
