"""Analyses of a small collection with answers worked out by hand.

The collection is made up for the tests: a packed file for 2013 with a fill value and a
step on 1 January 2014, a plain file for 2014, repeated rows, and values of an unknown file.
"""

import datetime as dt
import tempfile

import pytest

from pluvio.plans import collection, extremes, spatial, streaming, trends
from pluvio.sources.decode import stored_observations

NAN = float("nan")
FILES = [
    (1, "rain_2013.nc", 2013, ["time", "latitude", "longitude"], ["pr", "time_bnds"], "int16", -9999.0, 0.5, 1.0, "days since 2013-01-01"),
    (2, "rain_2014.nc", 2014, ["time", "lat", "lon"], ["pr"], "float32", None, 1.0, 0.0, "hours since 2014-01-01"),
]
VALUES = [  # file, step, latitude, longitude, stored value; a packed value v stands for v / 2 + 1 mm
    (1, 0.0, 0.125, 0.125, 2.0), (1, 0.0, 0.125, 0.125, 2.0), (1, 2.0, 0.125, 0.125, 6.0), (1, 365.0, 0.125, 0.125, 18.0),
    (1, 0.0, 0.125, 0.375, -9999.0), (1, 2.0, 0.125, 0.375, 0.0),
    (2, 24.0, 0.125, 0.125, 5.0), (2, 48.0, 0.125, 0.125, 1.0), (2, 24.0, 0.125, 0.375, NAN), (9, 0.0, 0.125, 0.125, 700.0),
]
A, B = (0.125, 0.125), (0.125, 0.375)


def write(spark, root, values=VALUES, files=FILES, parts=1):
    spark.createDataFrame([(*f[:5], "pr", *f[5:], "standard", dt.datetime(2020, 1, 1)) for f in files],
                          "file_id long, path string, year int, coord_names array<string>, data_vars array<string>, var_name string, value_type string, "
                          "fill_value double, scale_factor double, add_offset double, time_units string, calendar string, delivered_at timestamp"
                          ).coalesce(1).write.mode("overwrite").parquet(f"{root}/grid_files.parquet")
    spark.createDataFrame(values, "file_id long, t double, lat double, lon double, raw float").repartition(parts).write.mode("overwrite").parquet(f"{root}/grid_values.parquet")
    return root


@pytest.fixture(scope="module")
def root(spark):
    return write(spark, tempfile.mkdtemp(prefix="pluvio-small-"), parts=3)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def day(y, m, d):
    return dt.datetime(y, m, d)


def test_decoding(spark, root):
    got = {(r["file_id"], r["time"], r["lon"]): r["pr"] for r in collection.decoded_observations(spark, root).collect()}
    assert got == {(1, day(2013, 1, 1), 0.125): 2.0, (1, day(2013, 1, 3), 0.125): 4.0, (1, day(2014, 1, 1), 0.125): 10.0,
                   (1, day(2013, 1, 1), 0.375): None, (1, day(2013, 1, 3), 0.375): 1.0,
                   (2, day(2014, 1, 2), 0.125): 5.0, (2, day(2014, 1, 3), 0.125): 1.0, (2, day(2014, 1, 2), 0.375): None}


def test_first_and_last_rows(spark, root):
    assert rows(collection.head_rows(spark, root, 2), "rank", "time", "pr") == [(1, day(2013, 1, 1), 2.0), (2, day(2013, 1, 3), 4.0)]
    assert rows(collection.tail_rows(spark, root, 2), "rank", "time", "pr") == [(1, day(2014, 1, 2), 5.0), (2, day(2014, 1, 3), 1.0)]
    assert rows(collection.time_slice(spark, root, 2), "lat", "lon", "time") == [
        (*A, day(2013, 1, 1)), (*A, day(2013, 1, 3)), (*B, day(2013, 1, 1)), (*B, day(2013, 1, 3))]


def test_catalogue(spark, root):
    assert rows(collection.select_variable(spark, root), "file_id")[0] == (1,)
    assert collection.normalize_coords(spark, root).count() == collection.schema_audit_job(spark, root).count() == 2
    axis = {r["file_id"]: r for r in collection.file_time_axis(spark, root).collect()}
    assert day(2014, 1, 1) in axis[1].asDict().values() and day(2014, 1, 2) in axis[2].asDict().values()


def test_fields_and_thresholds(spark, root):
    fields = {(r["lat"], r["lon"]): (r["avg_precipitation"], r["max_precipitation"], r["threshold"]) for r in spatial.align_fields(spark, root).collect()}
    assert fields == {A: (pytest.approx(4.4), 10.0, pytest.approx(9.0)), B: (1.0, 1.0, 1.0)}
    events = {(r["lat"], r["lon"]): (r["valid_days"], r["cell_events"], r["global_events"]) for r in extremes.extremes_by_cell(spark, root).collect()}
    assert events == {A: (5, 1, 1), B: (1, 0, 0)}
    scopes = {r["scope"]: (r["threshold"], r["events"]) for r in extremes.threshold_scope_comparison(spark, root).collect()}
    assert scopes == {"global": (pytest.approx(8.75), 1), "cell": (pytest.approx(5.0), 1)}


def test_trend_of_two_years_meets_both(spark, root):
    fitted = rows(trends.trend_fitted(spark, root), "series", "year", "fitted")
    assert [f[2] for f in fitted] == pytest.approx([7 / 3, 16 / 3, 4.0, 10.0])


def test_base_period_is_not_changed_by_later_years(spark, root):
    got = rows(extremes.base_period_exceedances(spark, root, 2013, 2013), "lon", "year", "base_days", "threshold", "valid_days", "extreme_event_count")
    assert got == [(0.125, 2014, 2, pytest.approx(3.9), 3, 2), (0.375, 2014, 1, 1.0, 0, 0)]
    louder = write(spark, tempfile.mkdtemp(prefix="pluvio-small-"), [(*v[:4], 900.0) if v[0] == 2 else v for v in VALUES])
    assert rows(extremes.base_period_exceedances(spark, louder, 2013, 2013), "lon", "threshold") == [(0.125, pytest.approx(3.9)), (0.375, 1.0)]


def test_ingest_keeps_each_file_whole(spark, root):
    out = tempfile.mkdtemp(prefix="pluvio-small-") + "/obs"
    everything = rows(collection.ingest_grid_collection(spark, root, [2013, 2014], out), "file_id", "time", "lon")
    assert len(everything) == 8
    again = collection.ingest_grid_collection(spark, root, [2013], out)
    assert rows(again, "file_id", "time", "lon") == [r for r in everything if r[0] == 1]  # with its step of 2014
    assert rows(stored_observations(spark, out), "file_id", "time", "lon") == everything
    # the file of 2013 comes again without its step of 2014
    newer = write(spark, tempfile.mkdtemp(prefix="pluvio-small-"), [v for v in VALUES if v[1] != 365.0])
    collection.ingest_grid_collection(spark, newer, [2013], out)
    assert rows(stored_observations(spark, out), "file_id", "time", "lon") == [r for r in everything if r[:2] != (1, day(2014, 1, 1))]


def test_every_file_of_a_year_is_preprocessed(spark):
    second = (3, "rain_2014_b.nc", *FILES[1][2:])
    root = write(spark, tempfile.mkdtemp(prefix="pluvio-small-"), VALUES + [(3, 0.0, *A, 3.0)], [*FILES, second])
    assert collection.preprocess_hook(spark, root, [2014]).count() == collection.union_years(spark, root, [2014]).count() == 4


def test_stream_reads_a_folder_and_a_file(spark, root):
    expected = [(2013, 3, 4.0), (2014, 3, 10.0)]
    got = streaming.stream_yearly_stats(spark, root, tempfile.mkdtemp(prefix="pluvio-small-"), max_files_per_trigger=1)
    assert rows(got, "year", "valid_count", "max_precipitation") == expected


def test_one_data_shuffle_for_cell_percentiles(spark, root):
    plan = extremes.cell_quantile(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "percentile_approx" not in plan


def test_daily_series(spark, root):
    got = {(r["lon"], r["year"]): (r["valid_days"], r["daily"]) for r in spatial.cell_series_job(spark, root, tempfile.mkdtemp(prefix="pluvio-small-") + "/series").collect()}
    assert set(got) == {(0.125, 2013), (0.125, 2014), (0.375, 2013), (0.375, 2014)}
    assert {len(daily) for _, daily in got.values()} == {365}
    assert got[0.125, 2013][1][:4] == [2.0, None, 4.0, None] and got[0.125, 2014] == (3, [10.0, 5.0, 1.0] + [None] * 362)
    assert got[0.375, 2014] == (0, [None] * 365)


def test_later_delivery_counts_unless_it_is_missing(spark):
    import pluvio.operators.series as series

    # made-up deliveries: file 1 came last, but lacks a value on the second day
    files = spark.createDataFrame([(1, day(2020, 2, 1)), (2, day(2020, 1, 1))], "file_id long, delivered_at timestamp")
    obs = spark.createDataFrame([(1, day(2012, 1, 1), *A, 5.0, 2012), (2, day(2012, 1, 1), *A, 9.0, 2012), (1, day(2012, 1, 2), *A, None, 2012), (2, day(2012, 1, 2), *A, 3.0, 2012)],
                                "file_id long, time timestamp_ntz, lat double, lon double, pr double, year int")
    row = series.cell_series(series.daily_values(obs, files)).first()
    assert len(row["daily"]) == 366 and row["daily"][:3] == [5.0, 3.0, None]


def test_return_levels(spark, root):
    got = {(r["lon"], r["return_years"]): (r["n_years"], r["return_level"]) for r in spatial.return_level_map(spark, root).collect()}
    # yearly maxima 4 and 10: mean 7, standard deviation 4.242641
    assert got[0.125, 2] == (2, pytest.approx(6.303001, abs=1e-5)) and got[0.125, 100] == (2, pytest.approx(20.307757, abs=1e-5))
    assert got[0.375, 10] == (1, None)
