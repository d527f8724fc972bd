"""Tests for work folders and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.folders import Folder
from catalog_press.sources.schemas import BIGINT, schema_of
from catalog_press.sources.workspace import (
    releasing_intermediates,
    store,
    create_work_folder,
)
from tests.support import to_sorted_tuples

SCHEMA = schema_of(id=BIGINT, total=BIGINT)


def make_ones_df(spark, count):
    return spark.range(count).withColumn("total", lit(1))


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("total").alias("total"))


def test_intermediates_are_stored_in_checkpoint_dir_until_released(spark):
    stored = store(spark.range(5), total=F.sum("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert (stored.count, stored.measures, stored.rows.count()) == (5, {"total": 10}, 5)
    assert stored.folder.name in Folder(spark, checkpoint_dir).names()
    stored.release()
    assert stored.folder.name not in Folder(spark, checkpoint_dir).names()


def test_releases_only_intermediates_created_inside_context(spark):
    stored_before = store(spark.range(1))
    with releasing_intermediates():
        stored_inside = store(spark.range(1))
    stored_after = store(spark.range(1))
    assert (
        stored_before.folder.names()
        and stored_after.folder.names()
        and not stored_inside.folder.names()
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_text("marker", "第一")
    with pytest.raises(FileExistsError):
        folder.write_text("marker", "second")
    assert folder.read_text("marker") == "第一"


def test_replace_removes_only_superseded_parts_from_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path, SCHEMA).replace(make_ones_df(spark, 1))
    table = VersionedTable(spark, tmp_path, SCHEMA)
    parts = table.parts()
    for count in (2, 3, 4):
        table.replace(make_ones_df(spark, count), progress={"count": count})
        parts += table.parts()

    earlier_run_part, _, previous_part, current_part = parts
    assert {path.name for path in Path(tmp_path).glob("part_*")} == {
        earlier_run_part,
        previous_part,
        current_part,
    }
    assert (table.read().count(), table.progress) == (4, {"count": 4})


def test_upserts_are_merged_on_read_and_compacted_above_max_parts(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["id"], add_up, max_parts=2)
    assert table.read().isEmpty()
    stored_row_counts = []
    for batch_id, count in enumerate((1, 2, 3, 1)):
        table.upsert(make_ones_df(spark, count), batch_id)
        stored_row_counts.append(table.read_uncombined().count())

    assert to_sorted_tuples(table.read()) == [(0, 4), (1, 2), (2, 1)]
    assert stored_row_counts == [1, 3, 3, 4]


def test_buckets_split_on_growth_and_single_key_upsert_compacts_only_its_bucket(
    spark, tmp_path
):
    table = UpsertTable(spark, tmp_path, SCHEMA, ["id"], add_up, max_parts=1)
    assert len(table.upsert(make_ones_df(spark, 1000), 0).buckets) == 1
    split_result = table.upsert(make_ones_df(spark, 10_000), 1)
    assert (
        len(split_result.buckets) == 4 and split_result.divided == split_result.buckets
    )

    files_before = set(table.read().inputFiles())
    single_key_result = table.upsert(make_ones_df(spark, 1), 2)
    assert (
        len(single_key_result.buckets)
        == len(files_before - set(table.read().inputFiles()))
        == 1
        and not single_key_result.divided
    )
    assert table.upsert(make_ones_df(spark, 1), 2) == single_key_result
    assert to_sorted_tuples(table.read().groupBy("total").count()) == [
        (1, 9000),
        (2, 999),
        (3, 1),
    ]
