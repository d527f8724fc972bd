"""Tests for how publishing and maintenance jobs manage folders and partitions, including failure recovery."""

import shutil
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from catalog_press import DayTable, Snapshots, catalog_rows, publish_day
from catalog_press.plans.publishing.backfill import publish_days
from catalog_press.plans.publishing.carry_forward import (
    CARRIED_RESOURCE_SCHEMA,
    publish_completed_day,
)
from catalog_press.plans.publishing.maintenance import (
    expire_days,
    register_complete_days,
)
from catalog_press.plans.publishing.quarantine import (
    QUARANTINE_SCHEMA,
    publish_screened_day,
)
from catalog_press.sources.schemas import RESOURCE_KINDS
from catalog_press.sources.snapshots import count_rows_by_day
from tests.small_catalog import COLUMNS, DATABASES, TABLES, make_rows_for_days
from tests.support import DAY, catalog, get_file_mtimes, to_sorted_tuples

DAYS = ["2023-12-30", "2023-12-31", "2024-01-01", DAY]
DAY_BEFORE = DAYS[-2]


@pytest.fixture
def snapshots(spark):
    return catalog(spark, *make_rows_for_days(*DAYS))


def to_local_path(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def simulate_failed_write(table, snapshots, day):
    failing_df = (
        catalog_rows(snapshots.on(day))
        .repartition(2)
        .withColumn("gdid", raise_error("stopped").cast("string"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite_day(failing_df, day)


def test_publish_registers_partition_and_keeps_partition_column_in_files(
    snapshots, new_table
):
    table = new_table()
    published_df = publish_day(snapshots, table, DAY)

    assert to_sorted_tuples(published_df) == to_sorted_tuples(
        catalog_rows(snapshots.on(DAY))
    )
    assert table.registered_days() == [DAY]
    files = list((to_local_path(table.root.path) / f"p_day={DAY}").glob("*.parquet"))
    assert files and all(
        pq.read_schema(file).names == table.schema.names for file in files
    )


def test_rerun_overwrites_only_target_partition_even_with_empty_input(
    spark, snapshots, new_table
):
    table = new_table()
    publish_day(snapshots, table, DAY_BEFORE)
    mtimes_before = get_file_mtimes(table.folder_of(DAY_BEFORE))

    for source, row_count in [
        (catalog(spark, DATABASES), 1),
        (snapshots, 6),
        (catalog(spark), 0),
    ]:
        publish_day(source, table, DAY)
        assert spark.table(table.name).count() == 6 + row_count
    assert table.registered_days() == [DAY_BEFORE, DAY]
    assert get_file_mtimes(table.folder_of(DAY_BEFORE)) == mtimes_before


def test_rerun_after_failed_write_produces_same_rows(snapshots, new_table):
    table = new_table()
    expected = to_sorted_tuples(publish_day(snapshots, table, DAY))
    simulate_failed_write(table, snapshots, DAY)
    assert not table.is_complete(DAY)
    assert to_sorted_tuples(publish_day(snapshots, table, DAY)) == expected


def test_day_defaults_to_today(spark, new_table):
    table = new_table()
    start_day = datetime.now(UTC).date().isoformat()
    publish_day(catalog(spark), table)
    assert table.registered_days() in (
        [start_day],
        [datetime.now(UTC).date().isoformat()],
    )


@pytest.mark.parametrize(
    "day",
    ["2024-1-2", "20240102", "2023-02-30", "2024-01-02/../x", "2024-01-02' OR '1", ""],
)
def test_invalid_date_is_rejected(snapshots, new_table, day):
    table = new_table()
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        publish_day(snapshots, table, day)
    assert table.root.names() == []


@pytest.mark.parametrize(
    "publish", [partial(publish_day, day=DAY), partial(publish_days, redo=True)]
)
def test_missing_column_is_reported_before_any_write(snapshots, new_table, publish):
    table = new_table()
    publish_day(snapshots, table, DAY)
    mtimes_before = get_file_mtimes(table.root.path)
    with pytest.raises(ValueError, match="column_type"):
        publish(snapshots.map(lambda _, df: df.drop("column_type")), table)
    assert get_file_mtimes(table.root.path) == mtimes_before


def test_registered_partition_keeps_its_location(spark, snapshots, new_table):
    table, other_table = new_table(), new_table()
    publish_day(catalog(spark, DATABASES), other_table, DAY)
    table.create()
    spark.sql(
        f"ALTER TABLE {table.name} ADD PARTITION (p_day = '{DAY}') LOCATION '{other_table.folder_of(DAY)}'"
    )

    assert publish_day(snapshots, table, DAY).count() == 1
    assert table.read_folder(DAY).count() == 6


def test_publish_supports_catalog_tables_with_reserved_names_and_special_path_characters(
    spark, snapshots, tmp_path
):
    spark.sql("CREATE DATABASE IF NOT EXISTS meta")
    table_names = [f"meta.{kind.source_table}" for kind in RESOURCE_KINDS]
    for kind, name, file_format in zip(
        RESOURCE_KINDS, table_names, ["json", "orc", "parquet"]
    ):
        snapshots[kind].write.format(file_format).partitionBy("p_day").saveAsTable(name)

    for _ in range(2):
        target = DayTable(spark, "meta.`select`", tmp_path / "it's 100% here")
        published_df = publish_day(
            Snapshots.from_tables(spark, *table_names), target, DAY
        )
    assert target.registered_folders() == [target.folder_of(DAY)]
    assert to_sorted_tuples(published_df) == to_sorted_tuples(
        catalog_rows(snapshots.on(DAY))
    )


def test_backfill_writes_only_requested_date_range(snapshots, new_table):
    table = new_table()
    assert count_rows_by_day(
        publish_days(snapshots, table, DAYS[1], DAYS[2])
    ) == dict.fromkeys(DAYS[1:3], 6)
    assert table.written_days() == table.registered_days() == DAYS[1:3]


def test_backfill_skips_complete_partitions_and_rewrites_incomplete_ones(
    spark, snapshots, new_table
):
    table = new_table()
    complete_day, unregistered_day, failed_day, missing_rows_day = DAYS
    publish_day(snapshots, table, complete_day)
    table.overwrite_day(catalog_rows(snapshots.on(unregistered_day)), unregistered_day)
    simulate_failed_write(table, snapshots, failed_day)
    publish_day(catalog(spark, DATABASES), table, missing_rows_day)
    mtimes_before = {day: get_file_mtimes(table.folder_of(day)) for day in DAYS}

    assert to_sorted_tuples(publish_days(snapshots, table)) == to_sorted_tuples(
        catalog_rows(snapshots)
    )
    assert [
        day
        for day in DAYS
        if get_file_mtimes(table.folder_of(day)) != mtimes_before[day]
    ] == [failed_day, missing_rows_day]

    publish_days(snapshots, table, complete_day, complete_day, redo=True)
    assert get_file_mtimes(table.folder_of(complete_day)) != mtimes_before[complete_day]


def test_backfill_does_not_register_partition_with_missing_rows(
    snapshots, new_table, monkeypatch
):
    table = new_table()
    original_overwrite = table.overwrite_day
    monkeypatch.setattr(
        table,
        "overwrite_day",
        lambda df, day: original_overwrite(df.filter("gdid != 'c1'"), day),
    )
    with pytest.raises(RuntimeError, match="6 rows"):
        publish_days(snapshots, table, DAY, DAY)
    assert table.registered_days() == []


def test_repair_registers_only_complete_partitions(snapshots, new_table):
    table = new_table()
    publish_day(snapshots, table, DAYS[0])
    table.overwrite_day(catalog_rows(snapshots.on(DAYS[1])), DAYS[1])
    simulate_failed_write(table, snapshots, DAYS[2])
    (to_local_path(table.root.path) / "p_day=notes").mkdir()
    mtimes_before = get_file_mtimes(table.root.path)

    report_df = register_complete_days(table).filter("resource_type = 'column'")
    assert to_sorted_tuples(report_df) == [
        (DAYS[0], "column", "kept", 3),
        (DAYS[1], "column", "registered", 3),
    ]
    assert table.registered_days() == DAYS[:2]
    assert {row.outcome for row in register_complete_days(table).collect()} == {"kept"}
    assert get_file_mtimes(table.root.path) == mtimes_before


def test_retention_resumes_after_failure_and_preserves_later_partitions(
    snapshots, new_table
):
    table = new_table()
    publish_days(snapshots, table)
    retained_mtimes = {day: get_file_mtimes(table.folder_of(day)) for day in DAYS[2:]}

    def fail_delete(folder):
        raise OSError(f"stopped at {folder}")

    with pytest.raises(OSError, match="stopped"):
        expire_days(table, 2, fail_delete, DAY_BEFORE)
    assert list(count_rows_by_day(table.read())) == DAYS[1:]

    report_df = expire_days(
        table, 1, lambda folder: shutil.rmtree(to_local_path(folder)), DAY_BEFORE
    )
    assert to_sorted_tuples(report_df) == [
        (DAYS[1], "dropped", 6, 0),
        (DAYS[2], "kept", 6, 6),
        (DAYS[3], "kept", 6, 6),
    ]
    assert table.written_days() == table.registered_days() == DAYS[2:]
    assert {
        day: get_file_mtimes(table.folder_of(day)) for day in DAYS[2:]
    } == retained_mtimes
    assert (
        expire_days(table, 1, fail_delete, DAY_BEFORE)
        .filter("outcome = 'dropped'")
        .isEmpty()
    )


def test_repair_does_not_reregister_expired_partitions(snapshots, new_table):
    table = new_table()
    publish_days(snapshots, table)
    expire_days(table, 2, print, DAY)
    expire_days(table, 9, print, DAY)
    register_complete_days(table)
    assert (table.written_days(), table.registered_days()) == (DAYS, DAYS[2:])


def test_retention_does_not_delete_registered_partition_location(snapshots, new_table):
    table, deleted_folders = new_table(), []
    publish_days(snapshots, table)
    table.point_day(DAY, table.folder_of(DAYS[0]))
    expire_days(table, 2, deleted_folders.append, DAY)
    assert deleted_folders == [table.folder_of(DAYS[1])]


@pytest.mark.parametrize(
    ("columns", "levels", "folder", "problem"),
    [
        ("segment STRING,", "p_day, segment", "", "not by p_day alone"),
        ("", "category, p_day", "", "p_day first"),
        ("extra INT,", "p_day", "", "other columns"),
        ("", "p_day", "_elsewhere", "lies in"),
    ],
)
def test_incompatible_table_layout_is_rejected_before_any_write(
    spark, snapshots, new_table, columns, levels, folder, problem
):
    table = new_table()
    spark.sql(
        f"CREATE TABLE {table.name} ({columns} {table.schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({levels}) LOCATION '{table.root.path}{folder}'"
    )
    for publish in (publish_day, publish_completed_day):
        with pytest.raises(ValueError, match=problem):
            publish(snapshots, table, DAY)
    assert table.root.names() == []


def test_retention_requires_at_least_one_day(new_table):
    with pytest.raises(ValueError, match="At least one day"):
        expire_days(new_table(), 0, print, DAY)


def test_retention_rejects_managed_table(spark, tmp_path):
    spark.sql(
        "CREATE TABLE managed_days USING parquet PARTITIONED BY (p_day) AS SELECT 1 AS n, '2020-01-01' AS p_day"
    )
    with pytest.raises(ValueError, match="managed table"):
        expire_days(
            DayTable(
                spark, "managed_days", tmp_path, spark.table("managed_days").schema
            ),
            1,
            print,
            DAY,
        )
    assert spark.table("managed_days").count() == 1


def test_quarantine_preserves_raw_fields_and_is_overwritten_on_rerun(spark, new_table):
    target = new_table()
    quarantine = new_table(QUARANTINE_SCHEMA)
    tables = [TABLES[0], TABLES[1] | {"gdid": "t9", "table_name": "NULL"}]
    columns = [COLUMNS[0] | {"gdid": ""}, COLUMNS[1] | {"column_name": " "}, COLUMNS[2]]
    publish_screened_day(
        catalog(spark, DATABASES, tables, columns), target, quarantine, DAY
    )

    assert to_sorted_tuples(target.read().select("gdid")) == [("c1",), ("d1",), ("t1",)]
    assert target.read().filter("json_detail LIKE '%dt%'").isEmpty()
    assert to_sorted_tuples(
        quarantine.read().select("gdid", "reason", "column_comment", "data_length")
    ) == [
        ("", "missing_id", None, None),
        ("c3", "missing_parent", "orphan", None),
        ("t9", "missing_name", None, "512"),
    ]

    publish_screened_day(
        catalog(spark, DATABASES, TABLES, COLUMNS[:2]), target, quarantine, DAY
    )
    assert (target.read().count(), quarantine.read().count()) == (5, 0)


def test_carry_forward_applies_only_to_listed_databases_without_rows(spark, new_table):
    sales_table, unlisted_table = TABLES
    tables = [
        sales_table,
        sales_table | {"gdid": "t3", "p_day": DAY_BEFORE},
        unlisted_table | {"p_day": DAY_BEFORE},
    ]
    columns = [
        COLUMNS[0] | {"p_day": DAYS[0]},
        COLUMNS[1] | {"p_day": DAYS[1]},
        COLUMNS[0] | {"p_day": "2024-01-03"},
    ]
    table = new_table(CARRIED_RESOURCE_SCHEMA)
    published_df = publish_completed_day(
        catalog(spark, DATABASES, tables, columns), table, DAY
    )

    assert table.registered_days() == [DAY]
    assert to_sorted_tuples(published_df.select("gdid", "source_day")) == [
        ("c1", DAYS[1]),
        ("d1", DAY),
        ("t1", DAY),
    ]
    assert "bigint" in published_df.filter("gdid = 't1'").first().json_detail
