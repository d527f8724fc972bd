"""Check that daily runs avoid scanning the full history by corrupting the partitions they should prune."""

from pathlib import Path

import pytest

from catalog_press import Snapshots
from catalog_press.plans.capacity.census import approx_distinct_columns
from catalog_press.plans.history.change_feed import CHANGE_FEED_SCHEMA, publish_changes
from catalog_press.plans.history.current import current_catalog_upsert
from catalog_press.plans.publishing.carry_forward import (
    CARRIED_RESOURCE_SCHEMA,
    publish_completed_day,
)
from catalog_press.sources.schemas import RESOURCE_KINDS
from tests.small_catalog import make_rows_for_days
from tests.support import catalog, to_sorted_tuples

D1, D2, D3, D4 = DAYS = [f"2024-03-0{number}" for number in range(1, 5)]


@pytest.fixture
def snapshots(spark, tmp_path) -> Snapshots:
    """Build snapshots with four daily partitions. The last two days have no column snapshots."""
    databases, tables, _ = make_rows_for_days(*DAYS)
    source_snapshots = catalog(spark, databases, tables, make_rows_for_days(D1, D2)[2])
    for kind in RESOURCE_KINDS:
        source_snapshots[kind].write.partitionBy("p_day").parquet(
            f"{tmp_path}/source/{kind.source_table}.parquet"
        )
    return Snapshots.of(
        *(
            spark.read.parquet(f"{tmp_path}/source/{kind.source_table}.parquet")
            for kind in RESOURCE_KINDS
        )
    )


def corrupt_source_partitions(folder: Path, *days: str) -> None:
    for day in days:
        for file in folder.glob(f"source/*/p_day={day}/*.parquet"):
            file.write_bytes(b"corrupted on purpose for the test")


def test_change_feed_reads_only_current_and_previous_partitions(
    snapshots, new_table, tmp_path
):
    corrupt_source_partitions(tmp_path, D1, D4)
    changes_df = publish_changes(snapshots, new_table(CHANGE_FEED_SCHEMA), D3, D3)
    assert to_sorted_tuples(changes_df.groupBy("change_type").count()) == [
        ("changed", 1),
        ("removed", 3),
    ]


def test_approx_distinct_reads_only_new_or_requested_partitions(
    spark, snapshots, tmp_path
):
    location = str(tmp_path / "sketches")
    approx_distinct_columns(spark, snapshots, location, last_day=D1)
    corrupt_source_partitions(tmp_path, D1)
    counts = to_sorted_tuples(
        approx_distinct_columns(spark, snapshots, location).filter("db_engine = 'hive'")
    )
    assert counts == [(day, "hive", 2, 2, 2, 2) for day in (D1, D2)]
    assert (
        approx_distinct_columns(spark, snapshots, location, first_day=D2).count() == 4
    )


def test_current_catalog_upsert_reads_only_new_partition(spark, snapshots, tmp_path):
    location = str(tmp_path / "current")
    current_catalog_upsert(spark, snapshots, location, last_day=D3)
    corrupt_source_partitions(tmp_path, D1, D2, D3)
    assert to_sorted_tuples(
        current_catalog_upsert(spark, snapshots, location).groupBy("last_day").count()
    ) == [(D2, 3), (D4, 3)]


def test_carry_forward_reads_only_current_and_source_day_partitions(
    snapshots, new_table, tmp_path
):
    table = new_table(CARRIED_RESOURCE_SCHEMA)
    publish_completed_day(snapshots, table, D3)
    corrupt_source_partitions(tmp_path, D1, D3)
    assert to_sorted_tuples(
        publish_completed_day(snapshots, table, D4).groupBy("source_day").count()
    ) == [(D2, 2), (D4, 3)]
