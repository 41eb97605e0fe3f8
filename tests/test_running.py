"""Thresholds of a growing collection: rank error, order of arrival, and what is read again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pluvio.operators.running import add_files, running_thresholds
from pluvio.plans.thresholds import threshold_update_job
from pluvio.sources.decode import decode_observations, read_collection
from tests.conftest import data_root


def fresh():
    return tempfile.mkdtemp(prefix="pluvio-thresholds-")


def rows(spark, store):
    return sorted(tuple(r) for r in running_thresholds(spark, store).collect())


def check_ranks(obs, found):
    values = {}
    for r in obs.where("pr is not null").select("lat", "lon", "year", "pr").collect():
        values.setdefault((r["lat"], r["lon"]), []).append((r["year"], r["pr"]))
    assert {f[:3] for f in found} == {(*cell, year) for cell, v in values.items() for year, _ in v}
    for lat, lon, year, n, threshold in found:
        so_far = [v for y, v in values[lat, lon] if y <= year]
        assert n == len(so_far)
        assert sum(v < threshold for v in so_far) <= 0.96 * n and sum(v <= threshold for v in so_far) >= 0.94 * n


@pytest.mark.parametrize("collection", ["sf0.001", "odd"])
def test_rank_error_in_every_row(spark, collection):
    root = f"{data_root()}/{collection}"
    found = [tuple(r) for r in threshold_update_job(spark, root, fresh()).collect()]
    check_ranks(decode_observations(*read_collection(spark, root)), found)


def test_files_one_by_one_in_any_order(spark):
    values, files = read_collection(spark, f"{data_root()}/sf0.001")
    store = fresh()
    for year in (2015, 2013, 2020, 2014):
        one = files.where(F.col("year") == year)
        file_id = one.first()["file_id"]
        # nothing but the new file's rows can be read
        assert add_files(values.where(F.col("file_id") == file_id), one, store) == [file_id]
        assert add_files(values.where("false"), one, store) == []
    some = files.where("year in (2013, 2014, 2015, 2020)")
    check_ranks(decode_observations(values, some), rows(spark, store))


def test_a_stop_part_way_and_a_new_delivery(spark):
    values, files = read_collection(spark, f"{data_root()}/sf0.001")
    store, one = fresh(), files.where("year = 2016")
    add_files(values, one, store)
    before = rows(spark, store)
    # sketches were written, but the file was not noted yet
    stopped = fresh()
    spark.read.parquet(f"{store}/sketches").write.mode("overwrite").partitionBy("file_id", "delivery").parquet(f"{stopped}/sketches")
    add_files(values, one, stopped)
    assert [r[:4] for r in rows(spark, stopped)] == [r[:4] for r in before]
    # delivered again with half of its values
    again = one.withColumn("delivered_at", F.expr("delivered_at + interval 1 day"))
    add_files(values.where("pmod(floor(t), 2) = 0"), again, store)
    check_ranks(decode_observations(values.where("pmod(floor(t), 2) = 0"), one), rows(spark, store))


def test_long_series_stay_within_the_bound(spark):
    # a made-up file with 60,000 values of one cell, most of them dry
    files = read_collection(spark, f"{data_root()}/sf0.001")[1].where("time_units like 'days%'").limit(1)
    file_id = files.first()["file_id"]
    values = spark.range(60_000).select(F.lit(file_id).alias("file_id"), (F.lit(12000.0) + F.col("id") / 400).alias("t"), F.lit(0.125).alias("lat"), F.lit(0.125).alias("lon"),
                                        F.when(F.rand(1) < 0.6, 0.0).otherwise(F.rand(2) * 90 + 1).cast("float").alias("raw"))
    values.write.mode("overwrite").parquet(f"{(store := fresh())}/values")
    values = spark.read.parquet(f"{store}/values")
    add_files(values, files, store)
    check_ranks(decode_observations(values, files), rows(spark, store))
