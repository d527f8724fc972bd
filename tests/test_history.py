"""Tests for the jobs that compare daily snapshots and the tables they maintain."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error

from catalog_press import Snapshots, catalog_rows, settings
from catalog_press.plans.history import current as current_job
from catalog_press.plans.history.change_feed import CHANGE_FEED_SCHEMA, publish_changes
from catalog_press.plans.history.current import (
    CURRENT_CATALOG_SCHEMA,
    merge_day,
    merge_new_days,
)
from catalog_press.plans.history.drift import (
    detect_column_changes,
    detect_column_renames,
)
from catalog_press.plans.history.periods import find_gaps, build_validity_periods
from catalog_press.plans.history.plain_sql import CURRENT_CATALOG_SQL
from catalog_press.plans.history.renames import detect_table_renames
from catalog_press.sinks.versioned_table import VersionedTable
from tests.small_catalog import make_rows_for_days
from tests.support import (
    assert_matches_sql,
    catalog,
    get_file_mtimes,
    measured,
    session_settings,
    to_sorted_tuples,
    write_catalog,
)

D1, D2, D3, D4, D5 = DAYS = [f"2024-03-0{i}" for i in range(1, 6)]


def make_hive_column(day, table_gdid, name, position=0, data_type="int", flag=0):
    base_fields = {
        "p_day": day,
        "table_gdid": table_gdid,
        "db_engine": "hive",
        "column_index": position,
    }
    return base_fields | {
        "column_name": name,
        "column_type": data_type,
        "is_partition_column": flag,
    }


def test_merge_is_idempotent_and_accepts_out_of_order_days(spark, catalogs, tmp_path):
    snapshots = Snapshots.from_folder(spark, catalogs["messy"])
    current = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    for day in ["2024-01-01", "2024-01-03", "2023-12-28", "2024-01-01"]:
        merge_day(current, catalog_rows(snapshots.on(day)), day)
    assert_matches_sql(
        merge_new_days(current, snapshots), CURRENT_CATALOG_SQL, catalogs["messy"]
    )


def test_failed_merge_leaves_table_readable_and_can_resume(
    spark, tmp_path, monkeypatch
):
    snapshots = catalog(spark, *make_rows_for_days(D1, D2))
    current = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    rows_before = to_sorted_tuples(merge_new_days(current, snapshots.on(D1)))
    failing_df = (
        catalog_rows(snapshots)
        .repartition(2)
        .withColumn("category", raise_error("stopped").cast("string"))
    )
    with pytest.raises(Exception, match="stopped"):
        merge_day(current, failing_df, D2)

    reopened = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    assert to_sorted_tuples(reopened.read()) == rows_before
    merged_days = []
    monkeypatch.setattr(
        current_job,
        "merge_day",
        lambda *args: merged_days.append(args[-1]) or merge_day(*args),
    )
    resumed_df = merge_new_days(reopened, snapshots)
    assert merged_days == [D2]
    assert (
        to_sorted_tuples(resumed_df.select("first_day", "last_day", "is_present"))
        == [(D1, D2, True)] * 6
    )


def test_merge_does_not_collect_incoming_ids_to_driver(spark, tmp_path):
    row_count = 400_000
    current = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    content_columns = dict.fromkeys(
        ("gdid_md5", "resource_name", "resource_type", "category", "json_detail"),
        lit("x"),
    )
    resources_df = spark.range(0, row_count, numPartitions=2).selectExpr(
        "string(id) AS gdid", f"'{D1}' AS p_day"
    )
    broadcast_conf = {
        settings.BROADCAST_BYTES: str(10**7),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, broadcast_conf), measured(spark) as metrics:
        merge_day(current, resources_df.withColumns(content_columns), D1)
    assert to_sorted_tuples(
        current.read().groupBy("first_day", "last_day", "is_present").count()
    ) == [(D1, D1, True, row_count)]
    assert 0 < metrics["driver_bytes"] < 2 * row_count


def test_merge_does_not_reread_results_for_unchanged_resources(spark, tmp_path):
    row_count = 5000
    current = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    content_columns = dict.fromkeys(
        ("gdid_md5", "resource_name", "resource_type", "category", "json_detail"),
        lit("x"),
    )
    resources_df = (
        spark.range(row_count)
        .selectExpr("string(id) AS gdid")
        .withColumns(content_columns)
    )
    merge_day(current, resources_df.withColumn("p_day", lit(D1)), D1)
    with measured(spark) as metrics:
        merge_day(
            current,
            resources_df.replace("0", "1", "gdid").withColumn("p_day", lit(D2)),
            D2,
        )

    assert to_sorted_tuples(
        current.read().groupBy("first_day", "last_day").count()
    ) == [(D1, D1, 1), (D1, D2, row_count - 1)]
    # Allow one scan of the input, three of the incoming batch and two of the table.
    assert row_count < metrics["read_rows"] < 6.5 * row_count


def test_remerge_breaks_ties_with_stored_rows_for_null_empty_and_duplicate_ids(
    spark, tmp_path
):
    rows = [
        {"gdid": gdid, "p_day": D1} for gdid in (None, "NULL", "", "", "gone", "stays")
    ]
    day1_rows = [row | {"owner_name": "b"} for row in rows]
    day2_rows = [{"gdid": "stays", "p_day": D2}] * 2
    late_rows = [
        row | {"owner_name": owner}
        for row, owner in zip(rows, ("c", "c", "a", None, "c", "c"))
    ]
    current = VersionedTable(spark, tmp_path / "current", CURRENT_CATALOG_SCHEMA)
    for day, tables in [(D1, day1_rows), (D2, day2_rows), (D1, late_rows), (D2, [])]:
        merge_day(current, catalog_rows(catalog(spark, tables=tables)), day)
    full_catalog = write_catalog(
        tmp_path / "whole", tables=day1_rows + day2_rows + late_rows
    )
    assert_matches_sql(current.read(), CURRENT_CATALOG_SQL, full_catalog)


def test_merge_matches_sql_when_broadcast_limit_is_exceeded(spark, tmp_path):
    rng, days = random.Random(0), (D2, D3, D1)
    samples = (
        (day, rng.randrange(200), rng.choice("abc")) for day in days for _ in range(200)
    )
    tables = [
        {"gdid": f"t{table_id}", "owner_name": owner, "p_day": day}
        for day, table_id, owner in samples
    ]
    folder = write_catalog(tmp_path / "source", tables=tables)
    current = VersionedTable(spark, tmp_path / "current", CURRENT_CATALOG_SCHEMA)
    with session_settings(spark, {settings.BROADCAST_BYTES: "640"}):
        for day in days:
            merge_day(
                current, catalog_rows(Snapshots.from_folder(spark, folder).on(day)), day
            )
    assert_matches_sql(current.read(), CURRENT_CATALOG_SQL, folder)


def test_change_feed_tracks_only_published_content_and_overwrites_by_partition(
    spark, new_table
):
    databases, tables, columns = make_rows_for_days(D1, D2, D3)
    retyped_columns = [
        (
            row | {"column_type": "text"}
            if (row["gdid"], row["p_day"]) == ("c1", D2)
            else row
        )
        for row in columns
    ]
    feed = new_table(CHANGE_FEED_SCHEMA)

    changes_df = publish_changes(
        catalog(spark, databases[:2], tables, retyped_columns), feed
    )
    assert to_sorted_tuples(
        changes_df.select(
            "p_day", "gdid", "change_type", col("json_detail").contains("text")
        )
    ) == [
        (D2, "t1", "changed", True),
        (D3, "d1", "removed", None),
        (D3, "t1", "changed", False),
    ]

    mtimes_before = get_file_mtimes(feed.folder_of(D2))
    assert publish_changes(
        catalog(spark, databases, tables, columns), feed, first_day=D3
    ).isEmpty()
    assert to_sorted_tuples(feed.read().select("p_day", "gdid")) == [(D2, "t1")]
    assert get_file_mtimes(feed.folder_of(D2)) == mtimes_before


def test_unchanged_columns_are_not_shuffled_when_changes_exceed_broadcast_limit(
    spark, new_table
):
    # The synthetic comments are long enough to dominate the data size.
    comments = [random.Random(i).randbytes(1000).hex() for i in range(1000)]
    tables, columns = [], []
    for day in (D1, D2):
        for i, comment in enumerate(comments):
            tables.append(
                {"gdid": f"t{i}", "owner_name": day if i < 50 else None, "p_day": day}
            )
            columns.append(
                {
                    "gdid": f"c{i}",
                    "table_gdid": f"t{i}",
                    "column_comment": comment,
                    "p_day": day,
                }
            )

    with session_settings(spark, {settings.BROADCAST_BYTES: "2000"}), measured(
        spark
    ) as metrics:
        changes_df = publish_changes(
            catalog(spark, [], tables, columns), new_table(CHANGE_FEED_SCHEMA)
        )
    documents = dict(changes_df.select("gdid", "json_detail").collect())
    assert len(documents) == 50 and all(
        comments[i] in documents[f"t{i}"] for i in range(50)
    )
    assert 0 < metrics["shuffled_bytes"] < sum(map(len, comments)) / 2


def test_change_feed_is_cleared_for_removed_snapshot(spark, new_table):
    tables = [
        {"gdid": "t", "p_day": day, "owner_name": owner}
        for day, owner in zip(DAYS, "aba")
    ]
    feed = new_table(CHANGE_FEED_SCHEMA)
    assert publish_changes(catalog(spark, tables=tables), feed).count() == 2
    assert all(map(feed.is_complete, (D1, D2, D3)))
    publish_changes(catalog(spark, tables=tables[::2]), feed, D2, D3)
    assert feed.read().isEmpty()


def test_remerge_includes_late_arriving_rows(spark, tmp_path):
    databases, tables, columns = make_rows_for_days(D1, D2)
    current = VersionedTable(spark, tmp_path, CURRENT_CATALOG_SCHEMA)
    merge_new_days(current, catalog(spark, databases, tables))
    full_snapshots = catalog(spark, databases, tables, columns)
    assert merge_new_days(current, full_snapshots).count() == 3
    merged_df = merge_new_days(current, full_snapshots, first_day=D2)
    assert to_sorted_tuples(merged_df.groupBy("first_day", "last_day").count()) == [
        (D1, D2, 3),
        (D2, D2, 3),
    ]
    assert "bigint" in merged_df.filter("gdid = 't1'").first().json_detail


def test_validity_period_ends_on_change_or_gap(spark):
    owner_by_day = {D1: None, D2: None, D3: "ann", D5: "ann"}
    tables = [
        {"gdid": "t", "p_day": day, "owner_name": owner}
        for day, owner in owner_by_day.items()
    ] + [{"p_day": D4}]
    snapshots = catalog(spark, tables=tables)

    assert to_sorted_tuples(
        build_validity_periods(snapshots.tables).select(
            "valid_from", "valid_to", "version_no", "owner_name"
        )
    ) == [
        (D1, D3, 1, None),
        (D3, D4, 2, "ann"),
        (D5, None, 3, "ann"),
    ]
    assert to_sorted_tuples(find_gaps(snapshots)) == [("table", "t", D3, D5, 1)]


def test_detects_schema_drift_and_column_renames(spark):
    columns_df = catalog(
        spark,
        columns=[
            make_hive_column(D1, "t", "id", 0),
            make_hive_column(D2, "t", "id", 2, "bigint", flag=1),
            make_hive_column(D1, "t", "amt", 1),
            make_hive_column(D2, "t", "amount", 1),
            make_hive_column(D2, "new table", "id"),
        ],
    ).columns

    assert to_sorted_tuples(
        detect_column_changes(columns_df).drop("p_day", "table_gdid")
    ) == [
        ("amount", "added", None, "int"),
        ("amt", "dropped", "int", None),
        ("id", "moved", "0", "2"),
        ("id", "repartitioned", "0", "1"),
        ("id", "retyped", "int", "bigint"),
    ]
    assert to_sorted_tuples(detect_column_renames(columns_df)) == [
        (D2, "t", "amt", "amount", 1, "int")
    ]


def test_rename_chain_can_revisit_original_id(spark):
    rename_chain = [
        make_hive_column(day, table_gdid, "id")
        for day, table_gdid in zip(DAYS, "abacd")
    ]
    ambiguous_rows = [
        make_hive_column(day, table_gdid, "other")
        for day, table_gdid in [(D1, "x"), (D2, "y"), (D2, "z")]
    ]
    assert to_sorted_tuples(
        detect_table_renames(
            catalog(spark, columns=rename_chain + ambiguous_rows).columns
        )
    ) == [
        (D2, "a", "b", "d", 4),
        (D3, "b", "a", "d", 3),
        (D4, "a", "c", "d", 2),
        (D5, "c", "d", "d", 1),
    ]
