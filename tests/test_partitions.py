"""How stored values are dealt to tasks."""

import tempfile

import pytest

from pluvio.plans import daily, spatial
from pluvio.session import READ_SETTING, short_reads, together
from tests.conftest import data_root


def test_partitions_grow_with_the_rows(spark):
    rows = spark.range(1000).selectExpr("id % 50 as cell", "id")
    dealt = together(rows, "cell", rows=20)
    assert dealt.rdd.getNumPartitions() >= 50
    parts = dealt.selectExpr("cell", "spark_partition_id() as part").distinct()
    assert parts.count() == parts.select("cell").distinct().count() == 50


def test_short_reads_deal_a_file_to_more_tasks(spark):
    folder = tempfile.mkdtemp(prefix="pluvio-reads-") + "/rows"
    spark.range(200_000).repartition(1).write.option("parquet.block.size", 100_000).parquet(folder)
    before = spark.conf.get(READ_SETTING)
    with short_reads(spark, 50_000):
        assert spark.read.parquet(folder).rdd.getNumPartitions() > 10
    assert spark.conf.get(READ_SETTING) == before


@pytest.mark.parametrize("job", [spatial.rainy_season_job, daily.rain_event_tracking_job, daily.rainfall_modes_job, daily.rainfall_regions_job])
def test_values_are_read_before_the_job_returns(spark, job):
    # what is read later would be read in long pieces again
    assert "grid_values" not in job(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()


def test_drought_index_deals_its_months_by_their_number(spark):
    plan = daily.drought_index_job(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == 1
