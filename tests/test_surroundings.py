"""Hot spots and regridding, which look across the borders of cells, against plain calculations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators.hotspots import hotspots
from pluvio.operators.regrid import regridded, target_cells
from pluvio.plans.daily import regrid_job
from pluvio.plans.extremes import extreme_hotspots_job
from pluvio.plans.spatial import daily_observations
from pluvio.sources.decode import observations
from tests.conftest import data_root


def km(a, b):
    p, q = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((q[0] - p[0]) / 2) ** 2 + math.cos(p[0]) * math.cos(q[0]) * math.sin((q[1] - p[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def expected_hotspots(shares, radius=250.0):
    """``{(lat, lon, year): (share, neighbours, z)}`` from ``{(lat, lon): {year: share}}``."""
    found = {}
    for year in {y for s in shares.values() for y in s}:
        cells = {c: s[year] for c, s in shares.items() if year in s}
        x, n = np.array(list(cells.values())), len(cells)
        for cell, share in cells.items():
            near = [v for c, v in cells.items() if km(cell, c) <= radius]
            w = len(near)
            z = None if w == n or x.min() == x.max() else (sum(near) - w * x.mean()) / (x.std() * math.sqrt((n * w - w * w) / (n - 1)))
            found[*cell, year] = share, w, z
    return found


def check_hotspots(got, want):
    assert len(got) == len(want)
    for r in got:
        share, w, z = want[r["lat"], r["lon"], r["year"]]
        assert r["extreme_share"] == pytest.approx(share) and r["neighbours"] == w
        assert r["z"] == (z if z is None else pytest.approx(z, abs=1e-7))
        assert r["cluster"] == ("none" if z is None or abs(z) < 1.96 else "hot" if z > 0 else "cold")


def test_hotspots_across_the_date_line_and_the_pole(spark):
    draw = random.Random(9)
    cells = {(a / 4 + 0.125, (o / 4 + 0.125 + 180) % 360 - 180) for a in range(36, 52) for o in range(708, 732)}
    cells |= {(89.375, float(o)) for o in range(-180, 180, 24)} | {(-45.125, 10.125)}
    shares = {c: {y: draw.random() * (3 if c[1] > 178 else 1) for y in (2012, 2013) if draw.random() < 0.9} | {2015: 0.25} for c in cells}
    rows = [(*c, list(s.items())) for c, s in shares.items()]
    got = hotspots(spark.createDataFrame(rows, "lat double, lon double, shares array<struct<year: int, share: double>>")).collect()
    check_hotspots(got, expected_hotspots(shares))
    assert {r["cluster"] for r in got} == {"hot", "cold", "none"}


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_hotspots_of_a_collection(spark, collection):
    root, cells = f"{data_root()}/{collection}", {}
    for r in observations(spark, root).where("pr is not null").collect():
        cells.setdefault((r["lat"], r["lon"]), []).append((r["year"], r["pr"]))
    shares = {}
    for cell, days in cells.items():
        limit = np.percentile([v for _, v in days], 95)
        years = {y: [v for other, v in days if other == y] for y, _ in days}
        shares[cell] = {y: sum(v > limit + 1e-9 for v in values) / len(values) for y, values in years.items()}
    check_hotspots(extreme_hotspots_job(spark, root).collect(), expected_hotspots(shares))


def area(south, north, width):
    return math.radians(width) * (math.sin(math.radians(north)) - math.sin(math.radians(south)))


def expected_grid(values, r):
    """``{(lat, lon): (precipitation, coverage)}`` from ``{(lat, lon): value}``, comparing all pairs of cells."""
    found = {}
    for i in range(round(180 / r) + 1):
        for j in range(round(360 / r)):
            lat, lon = i * r - 90, j * r - 180
            south, north = max(lat - r / 2, -90), min(lat + r / 2, 90)
            total = weight = 0.0
            for (a, o), v in values.items():
                low, high = max(south, a - 0.125), min(north, a + 0.125)
                width = sum(max(0.0, min(lon + r / 2, o + t + 0.125) - max(lon - r / 2, o + t - 0.125)) for t in (-360, 0, 360))
                if low < high and width > 0:
                    total, weight = total + v * area(low, high, width), weight + area(low, high, width)
            if weight:
                found[lat, lon] = total / weight, weight / area(south, north, r)
    return found


@pytest.mark.parametrize("resolution", [0.75, 2.5, 0.1, 45.0])
def test_regridding_matches_all_pairs_of_cells(spark, resolution):
    draw = random.Random(1)
    spots = [(-179.875, 89.875), (179.875, 89.875), (179.625, 89.625), (-179.875, 0.125), (179.875, 0.125), (10.125, -89.875), (10.375, 45.125), (10.625, 45.125), (180.0, 45.125)]
    if resolution < 0.5:
        spots = spots[5:7]
    values = {(a, o): draw.random() * 30 for o, a in spots}
    rows = [(a, o, dt.date(2012, 1, 1), v) for (a, o), v in values.items()] + [(95.0, 0.0, dt.date(2012, 1, 1), 9.0), (0.0, 0.0, dt.date(2012, 1, 1), None)]
    got = {(r["lat"], r["lon"]): r for r in regridded(spark.createDataFrame(rows, "lat double, lon double, date date, pr double"), resolution).collect()}
    want = {(round(a, 9), round(o, 9)): v for (a, o), v in expected_grid(values, resolution).items() if v[1] > 1e-9} if resolution >= 0.5 else None
    if want is not None:
        assert got.keys() == want.keys()
        for cell, (rain, coverage) in want.items():
            assert (got[cell]["precipitation"], got[cell]["coverage"]) == (pytest.approx(rain), pytest.approx(coverage))
    assert conserved(got.values(), resolution) == pytest.approx(sum(v * area(max(a - 0.125, -90), min(a + 0.125, 90), 0.25) for (a, _), v in values.items()))


def conserved(rows, r):
    return math.fsum(x["precipitation"] * x["coverage"] * area(max(x["lat"] - r / 2, -90), min(x["lat"] + r / 2, 90), r) for x in rows)


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_regridding_keeps_the_rain_of_every_day(spark, collection):
    root = f"{data_root()}/{collection}"
    days = {}
    for r in regrid_job(spark, root).collect():
        days.setdefault(r["day"], []).append(r)
    for r in daily_observations(spark, root).where("pr is not null and abs(lat) <= 90 and abs(lon) <= 180").groupBy("date").agg(
            F.sum(F.col("pr") * (F.sin(F.radians(F.least(F.col("lat") + 0.125, F.lit(90.0)))) - F.sin(F.radians(F.greatest(F.col("lat") - 0.125, F.lit(-90.0)))))).alias("rain")).collect():
        assert conserved(days.pop(r["date"]), 0.75) == pytest.approx(r["rain"] * math.radians(0.25), rel=1e-9)
    assert not days


def test_resolution_must_divide_the_globe(spark):
    with pytest.raises(ValueError, match="does not divide"):
        regridded(spark.createDataFrame([], "lat double, lon double, date date, pr double"), 0.7)


@pytest.mark.parametrize("resolution", [0.1, 0.75, 2.0, 45.0, 180.0])
def test_every_new_cell_is_worked_out_in_one_block(spark, resolution):
    cells = [(lat, lon) for lat in (-90.0, -89.875, -1.625, -1.5, 0.125, 1.375, 89.875, 90.0) for lon in (-180.0, -179.875, -1.625, 0.125, 1.375, 178.625, 179.875, 180.0)]
    days = spark.createDataFrame([(lat, lon, dt.date(2012, 1, 1), 1.0) for lat, lon in cells], "lat double, lon double, date date, pr double")
    want = days.select(F.explode(target_cells(F.col("lat"), F.col("lon"), resolution)).alias("to")).groupBy("to.lat", "to.lon").agg(F.sum("to.share").alias("share"))
    found = regridded(days, resolution)
    assert {(r["lat"], r["lon"]): r["coverage"] for r in found.collect()} == pytest.approx({(r["lat"], r["lon"]): r["share"] for r in want.collect()})


def test_regridding_shuffles_the_values_once(spark):
    rows = regrid_job(spark, f"{data_root()}/sf0.001")
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
