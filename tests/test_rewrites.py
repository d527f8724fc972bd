"""Tests for compaction and owner erasure, which rewrite published day partitions."""

import pytest

from catalog_press import DayTable, Snapshots, catalog_rows, settings
from catalog_press.plans.publishing.compaction import compact_days
from catalog_press.plans.publishing.erasure import erase_owners
from catalog_press.sinks.day_rewrites import rewrite_day
from tests.small_catalog import make_rows_for_days
from tests.support import (
    DAY,
    catalog,
    get_file_mtimes,
    measured,
    session_settings,
    to_sorted_tuples,
)
from tests.test_publishing import simulate_failed_write

D1, D2, D3 = DAYS = ["2024-03-01", "2024-03-02", "2024-03-03"]


def create_published_table(new_table, snapshots, files_per_day: dict[str, int]):
    table = new_table()
    for day, file_count in files_per_day.items():
        df = catalog_rows(snapshots.on(day)).coalesce(1)
        with session_settings(
            table.spark, {"spark.sql.files.maxRecordsPerFile": df.count() // file_count}
        ):
            table.publish(df, day)
    return table


def test_compacts_only_partitions_in_range_with_too_many_files(spark, new_table):
    table = create_published_table(
        new_table, catalog(spark, *make_rows_for_days(*DAYS)), {D1: 6, D2: 2, D3: 6}
    )
    rows = to_sorted_tuples(table.read())
    mtimes_before = get_file_mtimes(table.root.path)
    report = compact_days(table, last_day=D2)

    assert to_sorted_tuples(report.select("p_day", "files_before", "files_after")) == [
        (D1, 6, 1),
        (D2, 2, 2),
    ]
    assert (to_sorted_tuples(table.read()), table.registered_folders()) == (
        rows,
        [table.folder_of(day) for day in DAYS],
    )
    assert {
        name.split("/")[0]
        for name, _ in mtimes_before.items() ^ get_file_mtimes(table.root.path).items()
    } == {f"p_day={D1}"}


def test_erasure_matches_publishing_without_owner_and_skips_other_partitions(
    spark, new_table
):
    owners = ["ann", "ANN", "ann ", "anna", 'É"\t', 'é"\t', "NULL", None]
    # The synthetic table comment mimics the JSON field being erased.
    base_row = {"gdid": "ann", "table_comment": ',"owner_name":"ann"', "p_day": D1}
    tables = [base_row | {"owner_name": owner} for owner in owners]
    tables += [{"owner_name": "bo", "p_day": D2}, {"p_day": D2}]
    table = create_published_table(
        new_table, catalog(spark, tables=tables), {D1: 1, D2: 1}
    )
    d2_mtimes = get_file_mtimes(table.folder_of(D2))

    erased_rows = [
        (
            row | {"owner_name": None}
            if row.get("owner_name") in ("ann", "ANN", 'É"\t')
            else row
        )
        for row in tables
    ]
    assert to_sorted_tuples(
        erase_owners(table, ["aNn", 'É"\t', "null"])
    ) == to_sorted_tuples(catalog_rows(catalog(spark, tables=erased_rows)))
    assert get_file_mtimes(table.folder_of(D2)) == d2_mtimes
    mtimes_after_erasure = get_file_mtimes(table.root.path)
    for accounts in (["ann"], []):
        erase_owners(table, accounts)
    assert get_file_mtimes(table.root.path) == mtimes_after_erasure


def test_erasure_finds_owners_and_counts_partition_rows_in_one_scan(spark, new_table):
    table = create_published_table(
        new_table, catalog(spark, *make_rows_for_days(D1)), {D1: 1}
    )
    with measured(spark) as metrics:
        erase_owners(table, ["ann"])
    # The six rows are read four times: to search, stage, verify and copy back.
    assert metrics["read_rows"] == 4 * 6


def test_erasure_handles_empty_table_and_null_duplicate_and_malformed_documents(
    spark, new_table
):
    # The documents are synthetic, and most are intentionally malformed.
    unmatched_docs = [
        None,
        "",
        "{}",
        "owner_name ann",
        '{"a":1,"owner_name":"NULL","b":{"owner_name":"ann"}}',
    ]
    matched_docs = [
        '"owner_name":"ann"',
        '{"a": "订单", "owner_name" : "ann"}',
        '{"name":"owner_name","owner_name":"ann"}',
        '{"owner_name":"ann","b":{"a":1,"owner_name":"NULL"}}',
    ] * 2
    table = new_table()
    assert erase_owners(table, ["ann"]).isEmpty()
    for day, documents in {
        D1: unmatched_docs + matched_docs,
        D2: unmatched_docs,
        D3: [],
    }.items():
        table.publish(
            spark.createDataFrame(
                [(*[None] * 5, text, day) for text in documents], table.schema
            ),
            day,
        )
    d2_mtimes = get_file_mtimes(table.folder_of(D2))

    expected = unmatched_docs * 2 + [
        text.replace("ann", "NULL") for text in matched_docs
    ]
    assert to_sorted_tuples(
        erase_owners(table, ["ann", ""]).select("json_detail")
    ) == sorted(zip(expected), key=repr)
    assert get_file_mtimes(table.folder_of(D2)) == d2_mtimes


def test_publish_and_erase_write_fewer_bytes_with_default_codec_than_snappy(
    spark, new_table, catalogs
):
    df = catalog_rows(Snapshots.from_folder(spark, catalogs["sample"]).on(DAY))

    def publish_and_erase(conf: dict[str, str]) -> tuple[list[tuple], int]:
        table = new_table()
        with session_settings(spark, conf), measured(spark) as metrics:
            table.publish(df, DAY)
            erase_owners(table, ["svc_import"])
        return to_sorted_tuples(table.read()), metrics["written_bytes"]

    (result, default_bytes), (expected, snappy_bytes) = publish_and_erase(
        {}
    ), publish_and_erase({settings.COMPRESSION: "snappy"})
    assert result == expected != to_sorted_tuples(df)
    assert 0 < default_bytes < 0.65 * snappy_bytes


@pytest.mark.parametrize("catalog_is_lost", [False, True])
def test_failed_partition_overwrite_loses_no_rows(
    spark, new_table, monkeypatch, catalog_is_lost
):
    snapshots = catalog(spark, *make_rows_for_days(D1))
    table = create_published_table(new_table, snapshots, {D1: 1})
    unpatched_table = DayTable(spark, table.name, table.root.path)

    def fail_overwrite(rows, day):
        simulate_failed_write(unpatched_table, snapshots, day)
        raise OSError("stopped")

    monkeypatch.setattr(table, "overwrite_day", fail_overwrite)
    with pytest.raises(OSError, match="stopped"):
        erase_owners(table, ["ann"])
    assert table.read().count() == 6 and not table.is_complete(D1)

    if catalog_is_lost:
        spark.sql(f"DROP TABLE {table.name}")
    reopened_table = DayTable(spark, table.name, table.root.path)
    assert (
        erase_owners(reopened_table, ["ann"])
        .filter("json_detail NOT LIKE '%ann%'")
        .count()
        == 6
    )
    assert reopened_table.registered_folders() == [table.folder_of(D1)]


def test_rewrite_with_row_count_mismatch_leaves_files_unchanged(spark, new_table):
    table = create_published_table(
        new_table, catalog(spark, *make_rows_for_days(D1)), {D1: 1}
    )
    mtimes_before = get_file_mtimes(table.root.path)
    with pytest.raises(RuntimeError, match="number of rows"):
        rewrite_day(table, D1, lambda df: df.limit(5))
    assert get_file_mtimes(table.root.path) == mtimes_before
