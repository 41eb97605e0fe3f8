"""Spells of heavy rain from a stream equal those of the finished collection, whatever the order of arrival."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pluvio.operators.series import daily_values
from pluvio.operators.spells import runs
from pluvio.plans.spatial import daily_observations
from pluvio.plans.streaming import live_rain_spells
from pluvio.sources.decode import decode_observations, read_collection
from pluvio.streaming.live_spells import run_live_spells
from tests.compare import assert_same_rows
from tests.conftest import data_root


def fresh():
    return tempfile.mkdtemp(prefix="pluvio-live-")


def expected(days, threshold):
    return runs(days, F.col("pr") > threshold, time="date").selectExpr(
        "lat", "lon", "start_date", "end_date", "cast(length_days as bigint) days", "peak_precipitation peak", "total_precipitation total_rain")


def same(found, want):
    assert_same_rows(found, want.columns, want.collect())


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_whole_collection(spark, collection):
    root = f"{data_root()}/{collection}"
    same(live_rain_spells(spark, root, out=fresh()), expected(daily_observations(spark, root), 20.0))


def arrive(values, folder, parts, which):
    """Write some of ``parts`` random parts of the values as new files of the stream."""
    part = F.pmod(F.xxhash64("file_id", "t", "lat", "lon"), F.lit(parts))
    for k in which:
        staged = fresh()
        values.where(part == k).coalesce(1).write.mode("overwrite").parquet(staged)
        name = next(f for f in os.listdir(staged) if f.startswith("part-"))
        os.rename(os.path.join(staged, name), os.path.join(folder, f"{len(os.listdir(folder))}-{name}"))


def test_restarts_late_rows_and_repeated_rows(spark):
    values, files = read_collection(spark, f"{data_root()}/sf0.001")
    folder, out = fresh(), fresh()
    arrive(values, folder, 4, [2, 0])
    early = run_live_spells(spark, folder, files, out, 5.0, max_files_per_trigger=1).count()
    assert run_live_spells(spark, folder, files, out, 5.0).count() == early
    arrive(values, folder, 4, [3, 1, 2])
    found = run_live_spells(spark, folder, files, out, 5.0, max_files_per_trigger=2)
    same(found, expected(daily_values(decode_observations(values, files), files), 5.0))


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old")])
def test_a_corrected_value_can_split_a_spell(spark, order):
    # two made-up deliveries of one file: the later one finds the third of five heavy days dry
    files = read_collection(spark, f"{data_root()}/sf0.001")[1].where("year = 2012").withColumn("fill_value", F.lit(None).cast("double"))
    file = files.first()
    again = files.withColumn("file_id", F.lit(1).cast("long")).withColumn("delivered_at", F.expr("delivered_at + interval 1 day"))
    files = files.unionByName(again)
    rows = {"old": [(file["file_id"], 11700.0 + k, 30.0 + k) for k in range(5)], "new": [(1, 11702.0, 0.0)]}
    folder, out = fresh(), fresh()
    for name in order:
        values = spark.createDataFrame([(i, t, 0.125, 0.125, v) for i, t, v in rows[name]], "file_id long, t double, lat double, lon double, raw float")
        arrive(values, folder, 1, [0])
        found = run_live_spells(spark, folder, files, out, 20.0)
        if name == "old" and order[0] == "old":
            assert [r["days"] for r in found.collect()] == [5]
    assert sorted((r["days"], r["total_rain"]) for r in found.collect()) == [(2, 61.0), (2, 67.0)]


def test_state_is_one_row_per_cell_and_date(spark):
    values, files = read_collection(spark, f"{data_root()}/sf0.001")
    folder, out = fresh(), fresh()
    arrive(values, folder, 3, [0, 1])
    run_live_spells(spark, folder, files, out, 5.0)
    assert not any("state" in folders for _, folders, _ in os.walk(out))  # no entry by entry store
    days = spark.read.parquet(f"{out}/values")
    assert days.count() == days.select("lat", "lon", "date").distinct().count() > 0
