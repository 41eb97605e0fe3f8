"""Rainy seasons against a search of every run of days."""

import datetime as dt
import random

import pytest

from pluvio.operators.series import rainy_seasons


def search(values, first, last):
    """Every season's best run, by trying all pairs of days above the mean."""
    mean = sum(values.values()) / len(values)
    months = {}
    for day, v in values.items():
        months.setdefault(day.month, []).append(v)
    driest = min(months, key=lambda m: (sum(months[m]) / len(months[m]), m))
    found = {}
    for year in range(first, last + (driest == 1)):
        days = sorted(d for d in values if (d.year, d.month) >= (year, driest) and (d.year, d.month) < (year + 1, driest))
        best = None
        for i, start in enumerate(days):
            total = 0.0
            for end in days[i:]:
                total += values[end] - mean
                if values[start] > mean < values[end] and (best is None or total > best[0] + 1e-9):
                    best = (total, start, end)
        if days:
            found[year] = None if best is None else (best[1], best[2])
    return found


def test_best_run_of_every_season(spark):
    draw, series = random.Random(8), {}
    for cell in range(12):
        start = dt.date(2012, 1, 1)
        series[float(cell)] = {start + dt.timedelta(k): draw.choice([0.0, 0.0, 1.5, 7.25]) * (1 + (k // 30 + cell) % 12) for k in range(1096) if draw.random() < 0.15}
    series[99.0] = {dt.date(2013, 5, k): 2.0 for k in (1, 2, 3)}  # no day is above the mean
    rows = [(0.0, lon, day.year, day, v) for lon, days in series.items() for day, v in days.items()] + [(0.0, 5.0, 2012, dt.date(2012, 1, 9), None)]
    got = rainy_seasons(spark.createDataFrame(rows, "lat double, lon double, year int, date date, pr double"), 2012, 2014).collect()
    for lon, days in series.items():
        want = search(days, 2012, 2014)
        mine = {r["season_year"]: r for r in got if r["lon"] == lon}
        assert {y: r["onset"] and (r["onset"], r["cessation"]) for y, r in mine.items()} == want
        for r in mine.values():
            if r["onset"]:
                assert r["season_days"] == (r["cessation"] - r["onset"]).days + 1
                assert r["season_rain"] == pytest.approx(sum(v for d, v in days.items() if r["onset"] <= d <= r["cessation"]))
