"""Rainfall regions keep the laws of a good division."""

import math

import numpy as np
import pytest

from pluvio.operators import regions
from pluvio.plans.daily import rainfall_regions_job
from pluvio.plans.spatial import daily_observations
from tests.conftest import data_root


def check(profiles, found, k):
    """The laws, for ``{cell: profile}`` and ``{cell: (region, distance)}``. Returns the sum of squared distances."""
    assert found.keys() == profiles.keys()
    different = {tuple(np.round(p, 6)) for p in profiles.values()}
    assert {r for r, _ in found.values()} == set(range(1, min(k, len(different)) + 1))
    members = {}
    for cell, (region, _) in found.items():
        members.setdefault(region, []).append(profiles[cell])
    means = {region: np.mean(rows, axis=0) for region, rows in members.items()}
    assert [means[r].mean() for r in sorted(means)] == sorted(m.mean() for m in means.values())
    shared = {}
    for cell, (region, distance) in found.items():
        away = {r: math.dist(profiles[cell], m) for r, m in means.items()}
        assert distance == pytest.approx(away[region], abs=1e-6) and all(a >= 0.99 * distance - 1e-6 for a in away.values())
        assert shared.setdefault(tuple(np.round(profiles[cell], 6)), region) == region
    return sum(d * d for _, d in found.values())


def smallest_known(points, k, starts=60):
    """Lloyd's algorithm from many random starts."""
    draw, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else points[draw.integers(len(points))] for c in range(k)])
        best = min(best, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return best


def divided(spark, profiles, k=5):
    rows = [(0.0, lon, [float(v) for v in p]) for lon, p in profiles.items()]
    got = regions.rainfall_regions(spark.createDataFrame(rows, "lat double, lon double, profile array<double>"), k)
    return {r["lon"]: (r["region"], r["distance"]) for r in got.collect()}


def test_regions_of_mixed_climates(spark):
    draw = np.random.default_rng(5)
    centres = draw.uniform(0, 20, (7, 12))
    profiles = {float(c): centres[c % 7] + draw.normal(0, 2.5, 12) for c in range(250)} | {1000.0 + c: centres[0] for c in range(90)}
    got = check(profiles, divided(spark, profiles), 5)
    assert got <= 1.1 * smallest_known(np.array(list(profiles.values())), 5)


def test_few_profiles_are_regions_of_their_own(spark):
    one, two = [1.0] * 12, [0.5] * 11 + [9.0]
    assert divided(spark, {0.0: one, 1.0: two, 2.0: one}) == {0.0: (1, 0.0), 1.0: (2, 0.0), 2.0: (1, 0.0)}
    assert divided(spark, {}) == {}


def test_empty_regions_are_filled(spark):
    kinds = spark.createDataFrame([([float(v)] * 12, 1) for v in (0, 1, 50, 51, 90)], "profile array<double>, cells long")
    centres = regions._balanced(kinds, [[0.0] * 12, [0.0] * 12, [0.0] * 12])
    assert sorted(round(c[0], 6) for c in centres) == [0.5, 50.5, 90.0]


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_regions_of_a_collection(spark, collection):
    root, months = f"{data_root()}/{collection}", {}
    for r in daily_observations(spark, root).where("pr is not null").collect():
        months.setdefault((r["lat"], r["lon"]), {}).setdefault(r["date"].month, []).append(r["pr"])
    profiles = {cell: np.array([np.mean(m[k]) for k in range(1, 13)]) for cell, m in months.items() if len(m) == 12}
    found = {(r["lat"], r["lon"]): (r["region"], r["distance"]) for r in rainfall_regions_job(spark, root).collect()}
    points = np.array(list(profiles.values()))
    assert check(profiles, found, 5) <= 1.1 * smallest_known(points, min(5, len(points))) + 1e-6
