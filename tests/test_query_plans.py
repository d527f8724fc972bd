"""Tests for the physical plan properties that determine how jobs scale to large catalogs."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from catalog_press import Snapshots, catalog_rows
from catalog_press.plans.capacity.sizes import largest_tables
from catalog_press.plans.discovery.search import keyword_search
from catalog_press.plans.publishing.daily import column_documents
from catalog_press.sources.schemas import RESOURCE_KINDS
from tests.support import DAY, get_physical_plan, session_settings


@pytest.fixture(scope="module")
def partitioned(spark, catalogs, tmp_path_factory):
    """Yield the sample snapshots partitioned by day."""
    folder = tmp_path_factory.mktemp("partitioned")
    sample = Snapshots.from_folder(spark, catalogs["sample"])
    for kind in RESOURCE_KINDS:
        sample[kind].write.partitionBy("p_day").parquet(
            f"{folder}/{kind.source_table}.parquet"
        )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield Snapshots.from_folder(spark, folder)


def test_daily_job_prunes_partitions_and_shuffles_each_join_side_once(partitioned):
    plan = get_physical_plan(catalog_rows(partitioned.on(DAY)))
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)

    assert len(partition_filters) == 4 and all(
        DAY in predicate for predicate in partition_filters
    )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_column_documents_avoids_shuffle_and_prunes_columns(spark, partitioned):
    plan = get_physical_plan(column_documents(spark, partitioned))
    assert "Exchange" not in plan
    assert not re.search(
        "column_type|table_gdid|column_index",
        re.search(r"ReadSchema: .*", plan).group(),
    )


def test_day_filter_is_pushed_down_to_unpartitioned_files(spark, catalogs):
    assert f"EqualTo(p_day,{DAY})" in get_physical_plan(
        column_documents(spark, catalogs["sample"])
    )


def test_single_day_scan_of_unpartitioned_table_uses_multiple_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, 4000 * parallelism, numPartitions=1)
    source_df = ids_df.selectExpr(
        f"if(id < 4000, '{DAY}', 'later') AS p_day", "md5(string(id)) AS gdid"
    )
    source_df.write.option("parquet.block.size", 4096).parquet(
        f"{tmp_path}/meta_column.parquet"
    )

    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        conf_before = spark.conf.getAll
        day_df = Snapshots.from_folder(spark, tmp_path).on(DAY).columns
        assert day_df.sparkSession is spark and spark.conf.getAll == conf_before
        assert day_df.count() == 4000
        assert day_df.select(spark_partition_id()).distinct().count() >= 6


@pytest.mark.parametrize("job", [largest_tables, keyword_search])
def test_rankings_apply_window_group_limit_before_shuffle(spark, partitioned, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, partitioned))
    )
