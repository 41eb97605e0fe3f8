"""Rain events against a plain flood fill."""

import datetime as dt
import random

import pytest

from pluvio.operators.events import rain_events
from pluvio.plans.daily import rain_event_tracking_job
from pluvio.plans.spatial import daily_observations
from tests.conftest import data_root

DAY = dt.timedelta(1)


def flood_fill(members, step=0.25):
    """Events of ``{(lat, lon, date): rain}``, as rows of the analysis."""
    left, events = set(members), []
    beside = lambda lon, d: (lon + 180 + d) % 360 - 180
    while left:
        queue = [left.pop()]
        event = list(queue)
        while queue:
            lat, lon, day = queue.pop()
            near = [(lat, lon, day - DAY), (lat, lon, day + DAY), (lat + step, lon, day), (lat - step, lon, day),
                    (lat, beside(lon, step), day), (lat, beside(lon, -step), day)]
            for n in near:
                if n in left:
                    left.remove(n)
                    queue.append(n)
                    event.append(n)
        start, lat, lon = min((d, a, o) for a, o, d in event)
        per_day = {}
        for _, _, d in event:
            per_day[d] = per_day.get(d, 0) + 1
        rain = [members[m] for m in event]
        events.append((start, lat, lon, max(per_day), len(event), len({m[:2] for m in event}), max(per_day.values()), max(rain), pytest.approx(sum(rain))))
    return sorted(events, key=lambda e: e[:3])


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda e: e[:3])


@pytest.mark.parametrize("share", [0.1, 0.3, 0.45])
def test_events_match_a_flood_fill(spark, share):
    draw = random.Random(int(share * 100))
    lons = [-179.875, -179.625, 179.625, 179.875, 100.125]  # across 180 degrees, and one apart
    days = [dt.date(2012, 12, 20) + k * DAY for k in range(30)]  # across New Year
    members = {(a / 8 + 10, lon, day): draw.random() * 50 for a in range(1, 12, 2) for lon in lons for day in days if draw.random() < share}
    rows = [(*m, rain) for m, rain in members.items()]
    assert found(rain_events(spark.createDataFrame(rows, "lat double, lon double, date date, pr double"))) == flood_fill(members)


def test_a_long_chain_is_one_event(spark):
    # steps to the next cell and the next day in turn
    rows = [(0.125, k * 0.25 - 10, dt.date(2012, 1, 1) + (k + j) * DAY, 1.0) for k in range(80) for j in (0, 1)]
    got = found(rain_events(spark.createDataFrame(rows, "lat double, lon double, date date, pr double")))
    assert [(g[0], g[4], g[5], g[6]) for g in got] == [(dt.date(2012, 1, 1), 160, 80, 2)]
    assert rain_events(spark.createDataFrame([], "lat double, lon double, date date, pr double")).count() == 0


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_every_extreme_day_is_in_one_event(spark, collection):
    root, cells = f"{data_root()}/{collection}", {}
    for r in daily_observations(spark, root).where("pr is not null").collect():
        cells.setdefault((r["lat"], r["lon"]), []).append((r["date"], r["pr"]))
    members = {}
    for cell, days in cells.items():
        values = sorted(v for _, v in days)
        at = (len(values) - 1) * 0.95
        low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
        limit = low + (high - low) * (at - int(at))
        members |= {(*cell, d): v for d, v in days if v > limit + 1e-9}
    assert found(rain_event_tracking_job(spark, root)) == flood_fill(members)
