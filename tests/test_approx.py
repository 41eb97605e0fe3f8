"""Approximate percentiles against brute-force rank bounds on the stored collections."""

import numpy as np
import pytest

from pluvio.plans import extremes
from pluvio.sources.decode import drop_missing, observations
from tests.conftest import data_root


@pytest.mark.parametrize("collection_dir", ["sf0.001", "odd"])
def test_rank_bounds(spark, collection_dir):
    root = f"{data_root()}/{collection_dir}"
    valid = drop_missing(observations(spark, root)).select("lat", "lon", "pr").toPandas()
    g = extremes.approx_global_quantile(spark, root).first()
    xs = valid["pr"].to_numpy()
    assert g["n"] == len(xs)
    below, at_or_below = (xs < g["estimate"]).sum(), (xs <= g["estimate"]).sum()
    assert below <= (0.95 + 0.001) * len(xs) and at_or_below >= (0.95 - 0.001) * len(xs)
    cells = {(r["lat"], r["lon"]): (r["n"], r["estimate"]) for r in extremes.approx_cell_quantile(spark, root).collect()}
    groups = valid.groupby(["lat", "lon"])["pr"]
    assert set(cells) == set(groups.groups)
    for key, series in groups:
        v = series.to_numpy()
        n, est = cells[key]
        assert n == len(v)
        assert (v < est).sum() <= (0.95 + 0.01) * n and (v <= est).sum() >= (0.95 - 0.01) * n
        assert est in set(np.unique(v))
