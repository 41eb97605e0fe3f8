"""Jobs that write tables: errors before writing, reruns, restarts, and plan shape."""

import glob
import os
import shutil
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from pluvio.operators import extremes as ex
from pluvio.operators import spatial as sp
from pluvio.plans import collection, extremes, reports, spatial, trends
from pluvio.session import in_ranges
from pluvio.sources import collection as col
from pluvio.sources.decode import decode_observations, read_collection, stored_observations
from pluvio.streaming.yearly import run_yearly_stream
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.001"


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"pluvio-{prefix}-")


def test_missing_year_fails_naming_path_and_writes_nothing(spark, root):
    out = os.path.join(fresh("ingest"), "obs")
    with pytest.raises(col.MissingYearError, match=r"daily_rain_0p25_2011_r2\.nc"):
        collection.ingest_grid_collection(spark, root, years=[2011, 2012], out=out)
    assert not os.path.exists(out)
    with pytest.raises(col.MissingYearError, match="2030"):
        collection.scan_year_range(spark, root, years=[2030])


def test_ingest_rerun_keeps_one_copy(spark, root):
    out = os.path.join(fresh("ingest"), "obs")
    first = collection.ingest_grid_collection(spark, root, out=out).count()
    again = collection.ingest_grid_collection(spark, root, out=out).count()
    part = collection.ingest_grid_collection(spark, root, years=[2014], out=out)
    assert first == again == collection.decoded_observations(spark, root).count()
    assert stored_observations(spark, out).count() == first
    assert part.count() == stored_observations(spark, out, years=[2014]).count()
    partitions = [d for d in os.listdir(out) if not d.startswith(("_", "."))]
    assert partitions and all(d.startswith("year=") for d in partitions)


def test_stored_table_feeds_the_analyses(spark, root):
    from pluvio.operators.spatial import spatial_stats

    out = os.path.join(fresh("ingest"), "obs")
    collection.ingest_grid_collection(spark, root, out=out)
    stored = stored_observations(spark, out, years=[2014, 2015])
    assert stored.columns == ["file_id", "time", "lat", "lon", "pr", "year"]
    plan = stored._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pruned = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert pruned and "year" in pruned[0]
    direct = collection.decoded_observations(spark, root).where("year IN (2014, 2015)")
    expected = spatial_stats(direct)
    assert_same_rows(spatial_stats(stored), expected.columns, expected.collect())


def test_listed_twice_gives_rows_twice(spark, root):
    once = collection.union_years(spark, root, years=[2013]).count()
    assert collection.union_years(spark, root, years=[2013, 2013]).count() == 2 * once
    assert collection.scan_year_range(spark, root, years=[2013, 2013]).count() == 2 * \
        collection.scan_year_range(spark, root, years=[2013]).count()


def test_write_results_replaces_tables(spark, root):
    out = fresh("results")
    first = {r["name"]: r["rows"] for r in reports.write_result_tables(spark, root, out=out).collect()}
    second = {r["name"]: r["rows"] for r in reports.write_result_tables(spark, root, out=out).collect()}
    assert first == second
    assert spark.read.parquet(f"{out}/histogram").count() == 60 == first["histogram"]
    assert set(os.listdir(out)) == set(first)


def test_stream_restart_counts_late_rows_once(spark, root):
    values, files = read_collection(spark, root)
    base = fresh("stream")
    src = os.path.join(base, "in")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "checkpoint")
    ordered = values.orderBy("file_id", "t")
    early = ordered.where(F.col("t") < 13000)
    late = ordered.where(F.col("t") >= 13000)
    early.coalesce(1).write.parquet(os.path.join(src, "part1"))
    shutil.copytree(os.path.join(src, "part1"), os.path.join(src, "batch1"))
    first = run_yearly_stream(spark, os.path.join(src, "batch1"), files, table, checkpoint)
    n_first = first.count()
    # a restart with nothing new changes nothing
    assert run_yearly_stream(spark, os.path.join(src, "batch1"), files, table, checkpoint).count() == n_first
    # late rows of every year, plus the early file again under a new name (repeated rows)
    late.coalesce(1).write.parquet(os.path.join(base, "late"))
    for f in os.listdir(os.path.join(base, "late")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(base, "late", f), os.path.join(src, "batch1", "late-" + f))
    for f in os.listdir(os.path.join(src, "part1")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, "part1", f), os.path.join(src, "batch1", "again-" + f))
    final = {r["year"]: (r["valid_count"], r["max_precipitation"]) for r in
             run_yearly_stream(spark, os.path.join(src, "batch1"), files, table, checkpoint).collect()}
    batch = decode_observations(values, files).where("pr IS NOT NULL").groupBy("year").agg(
        F.count("pr").alias("n"), F.max("pr").alias("m"))
    assert final == {r["year"]: (r["n"], r["m"]) for r in batch.collect()}


def test_stream_remembers_values_as_a_table(spark, root):
    values, files = read_collection(spark, root)
    base = fresh("stream-state")
    values.unionByName(values).write.parquet(os.path.join(base, "in"))
    run_yearly_stream(spark, os.path.join(base, "in"), files, os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    assert not os.path.exists(os.path.join(base, "checkpoint", "state"))  # no entry by entry store
    assert spark.read.parquet(os.path.join(base, "checkpoint", "values")).count() == decode_observations(values, files).where("pr IS NOT NULL").count()


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("make", [
    lambda s, r: spatial.spatial_stats(s, r),
    lambda s, r: spatial.align_fields(s, r),
    lambda s, r: trends.cell_trend_map(s, r),
    lambda s, r: ex.extremes_by_cell(collection.decoded_observations(s, r), 10.0),
    lambda s, r: spatial.labelled_cells(s, r),
    lambda s, r: spatial.seasonal_stats(s, r),
    lambda s, r: spatial.cell_dry_spells(s, r),
    lambda s, r: extremes.cell_exceedance_spells(s, r),
    lambda s, r: extremes.cell_climate_indices(s, r),
])
def test_plans_stay_in_the_jvm_without_pair_explosions(spark, root, make):
    df = make(spark, root)
    df.collect()
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def window_partitions(text):
    """The partition-key part of every Window operator in a physical plan string."""
    return [line.split("], [")[1] for line in text.splitlines() if line.strip(" +-:").startswith("Window [")]


@pytest.mark.parametrize("make", [
    lambda s, r: spatial.cell_dry_spells(s, r),
    lambda s, r: extremes.cell_climate_indices(s, r),
])
def test_day_windows_are_bounded_by_blocks(spark, root, make):
    df = make(spark, root)
    df.collect()
    parts = window_partitions(plan_text(df))
    assert parts
    # every window is keyed by a date block or by the edge-piece key, never by the cell alone
    assert all("blk" in p or "stitch" in p for p in parts), parts


def test_seasonal_stats_is_one_aggregation_per_cell(spark, root):
    df = spatial.seasonal_stats(spark, root)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "Window" not in final and "SortMergeJoin" not in final
    assert final.count("BroadcastHashJoin") == 1  # the file catalogue


def test_observation_scan_is_pruned(spark, root):
    df = ex.extremes_by_cell(collection.decoded_observations(spark, root), 10.0)
    assert "ReadSchema: struct<file_id:bigint,t:double,lat:double,lon:double,raw:float>" in \
        df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("make", [
    extremes.extreme_events, extremes.extreme_mask, extremes.attach_global_threshold, extremes.extreme_summary, extremes.extremes_by_year,
    extremes.extremes_by_year_dense, extremes.mean_extremes_per_year, extremes.histogram, extremes.histogram_first_steps,
    extremes.extremes_by_cell, extremes.threshold_scope_comparison, extremes.global_quantile, extremes.approx_global_quantile,
    trends.format_labels, spatial.describe_cells], ids=lambda f: f.__name__)
def test_values_are_decoded_once(spark, root, monkeypatch, make):
    passed, expected = spark.sparkContext.accumulator(0), collection.decoded_observations(spark, root).count()

    def counting(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    def counted(spark, root, **kw):
        df = decode_observations(*read_collection(spark, root), **kw)
        return df.mapInArrow(counting, df.schema)

    for module in (extremes, trends, spatial):
        monkeypatch.setattr(module, "observations", counted)
    make(spark, root).collect()
    assert passed.value == expected


def test_keep_empty_groups(spark, root):
    obs = collection.decoded_observations(spark, root)
    dense = sp.spatial_stats(obs, keep_empty=True)
    missing = sp.missing_cells(obs)
    assert dense.where("avg_precipitation IS NULL").count() == missing.count() > 0


@pytest.mark.parametrize("calendar,units,message", [
    ("noleap", "days since 1980-01-01", "unsupported calendar"),
    ("standard", "fortnights since 1980-01-01", "unreadable time units"),
])
def test_decode_rejects_other_calendars_and_units(spark, root, calendar, units, message):
    values, files = read_collection(spark, root)
    bad = files.withColumn("calendar", F.lit(calendar)).withColumn("time_units", F.lit(units))
    with pytest.raises(Exception, match=message):
        decode_observations(values, bad).agg(F.count("pr")).collect()


def test_ingest_rerun_after_a_stop_part_way(spark, root):
    out = os.path.join(fresh("ingest"), "obs")
    expected = collection.ingest_grid_collection(spark, root, out=out).count()
    # a stop part way through an earlier run: a stray copy of one year's file and a staging folder
    year_dir = glob.glob(os.path.join(out, "year=2014", "file_id=*"))[0]
    part = next(f for f in os.listdir(year_dir) if f.endswith(".parquet"))
    shutil.copy(os.path.join(year_dir, part), os.path.join(year_dir, "part-stale-copy.parquet"))
    os.makedirs(os.path.join(out, "_temporary", "0"), exist_ok=True)
    assert spark.read.parquet(out).count() > expected
    again = collection.ingest_grid_collection(spark, root, out=out)
    assert again.count() == expected == spark.read.parquet(out).count()
    assert again.groupBy("file_id", "time", "lat", "lon").count().where("count > 1").count() == 0


def test_a_file_delivered_again_loses_its_old_rows(spark, root):
    values, files = read_collection(spark, root)
    out = os.path.join(fresh("ingest"), "obs")
    moved = files.where("year = 2014").select("file_id").first()[0]
    # the first delivery reaches into the following year; the second does not
    shifted = values.where(F.col("file_id") == moved).withColumn("t", F.col("t") + 200)
    col.ingest(shifted, files.where("year = 2014"), out, [2014])
    assert stored_observations(spark, out, [2015]).count() > 0
    again = col.ingest(values, files.where("year = 2014"), out, [2014])
    assert stored_observations(spark, out, [2015]).count() == 0
    assert again.count() == stored_observations(spark, out).count() == values.where(F.col("file_id") == moved).distinct().count()


def test_ranges_of_values_need_no_second_shuffle(spark, root):
    values, files = read_collection(spark, root)
    plan = plan_text(decode_observations(in_ranges(values, "file_id", "t", "lat", "lon", rows=5000), files))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_ingest_keeps_rows_without_a_time_and_drops_repeats(spark, root, monkeypatch):
    monkeypatch.setattr(col, "in_ranges", partial(in_ranges, rows=5000))  # several ranges, although the table is small
    values, files = read_collection(spark, root)
    first = values.where("t = 11688 or t % 100 = 0")
    odd = first.withColumn("t", F.lit(None).cast("double")).unionByName(first.withColumn("lat", F.lit(None).cast("double")))
    given, expected = values.unionByName(odd).unionByName(values), decode_observations(values.unionByName(odd), files)
    stored = col.ingest(given, files, os.path.join(fresh("ingest"), "obs")).drop("pr")
    expected = expected.select(stored.columns)
    assert stored.where("time is null").count() > 0
    assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0
