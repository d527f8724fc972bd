"""Edge case tests for the reports, with manually verified expected results."""

from datetime import date
from decimal import Decimal

from catalog_press.plans.capacity.growth import forecast_sizes
from catalog_press.plans.capacity.layouts import (
    summarize_shard_groups,
    summarize_layouts,
)
from catalog_press.plans.capacity.sizes import rank_tables_by_size, roll_up_storage
from catalog_press.plans.capacity.stewardship import (
    summarize_usage_by_owner,
    find_stale_tables,
)
from catalog_press.plans.discovery.facets import compute_facet_counts
from catalog_press.plans.discovery.search import search_snapshots, build_inverted_index
from catalog_press.plans.discovery.sensitive import find_keyword_columns
from catalog_press.plans.quality.counts import detect_volume_anomalies
from catalog_press.plans.quality.engines import audit_ordinals
from catalog_press.plans.quality.ids import find_duplicate_ids
from catalog_press.plans.relations.references import find_key_type_mismatches
from tests.support import DAY, catalog, to_sorted_tuples

HIVE_DB_FIELDS = {"db_engine": "hive", "db_name": "shop"}


def make_table_row(gdid, size, **fields):
    return HIVE_DB_FIELDS | {"gdid": gdid, "total_size": size} | fields


def test_volume_alerts_trigger_below_half_and_at_double(spark):
    row_counts = {"gone": 0, "under half": 1, "half": 2, "under double": 7, "double": 8}
    previous_rows = [
        {"db_name": name, "p_day": "2023-12-01"} for name in row_counts
    ] * 4
    current_rows = [
        {"db_name": name} for name, count in row_counts.items() for _ in range(count)
    ]
    alerts = detect_volume_anomalies(
        catalog(spark, tables=previous_rows + current_rows)
    )
    assert dict(alerts.select("db_name", "alert").collect()) == {
        "gone": "missing",
        "under half": "drop",
        "double": "surge",
    }


def test_duplicate_ids_distinguish_null_strings_and_null_positions(spark):
    databases = [
        *[{"gdid": "repeated", "status": None}] * 3,
        *({"gdid": "word", "status": status} for status in (None, "NULL", None)),
        *({"gdid": "swapped", field: "x"} for field in ("db_name", "category")),
    ]
    assert to_sorted_tuples(
        find_duplicate_ids(catalog(spark, databases)).drop("p_day", "resource_type")
    ) == [
        ("repeated", 3, 1, ""),
        ("swapped", 2, 2, "category,db_name"),
        ("word", 3, 2, "status"),
    ]


def test_ordinal_audit_handles_any_start_and_full_int_range(spark):
    positions = {
        "sound": [7, 8, 9],
        "flawed": [1, 1, 4, None],
        "extreme": [-(2**31), 2**31 - 1],
    }
    columns = [
        HIVE_DB_FIELDS
        | {"table_gdid": table, "column_name": f"c{i}", "column_index": position}
        for table in positions
        for i, position in enumerate(positions[table])
    ]
    assert to_sorted_tuples(
        audit_ordinals(catalog(spark, columns=columns * 2).columns).drop("p_day")
    ) == [
        ("extreme", 2, 0, 0, 2**32 - 2),
        ("flawed", 4, 1, 1, 2),
    ]


def test_totals_do_not_overflow_and_shares_include_tables_outside_top_n(spark):
    tables = catalog(
        spark,
        tables=[
            *(make_table_row(gdid, 2**62) for gdid in "abcdd"),
            make_table_row("e", -1),
        ],
    ).tables
    total = roll_up_storage(tables).filter("scope = 'all'").first()
    assert (total.table_count, total.sized_tables, total.total_bytes) == (
        5,
        4,
        Decimal(2**64),
    )
    assert to_sorted_tuples(
        rank_tables_by_size(tables, top=2).select("gdid", "db_share")
    ) == [("a", 0.25), ("b", 0.25)]


def test_forecast_uses_calendar_days_and_keeps_precision_for_large_tables(spark):
    histories = {
        "creeping": [2**60, 2**60 + 1, 2**60 + 9],
        "constant": [2**60 + 1] * 3,
        "shrinking": [90, 80, 0],
    }
    days = ["2024-02-28", "2024-02-29", "2024-03-08"]
    tables = [
        make_table_row(gdid, size, p_day=day)
        for gdid in histories
        for day, size in zip(days, histories[gdid])
    ]
    assert to_sorted_tuples(
        forecast_sizes(catalog(spark, tables=tables).tables, days_ahead=30)
    ) == [
        ("constant", 3, 0.0, float(2**60)),
        ("creeping", 3, 1.0, float(2**60)),
        ("shrinking", 3, -10.0, 0.0),
    ]


def test_staleness_check_ignores_unparseable_timestamps(spark):
    updates = {
        "90 days": "2023-10-04 00:00:00",
        "91 days": "2023-10-03 23:59:59.0",
        "epoch": "1704153600",
        "future": "2031-01-01 00:00:00",
    }
    tables = [
        {
            "gdid": gdid,
            "create_time": "2023-01-02 00:00:00",
            "update_time": updates[gdid],
        }
        for gdid in updates
    ]
    assert to_sorted_tuples(
        find_stale_tables(catalog(spark, tables=tables).tables, DAY, max_idle_days=90)
    ) == [
        ("91 days", date(2023, 10, 3), 91, None),
        ("epoch", date(2023, 1, 2), 365, None),
    ]


def test_usage_of_unowned_table_falls_back_to_database_owner(spark):
    tables = [
        make_table_row("own", 1, owner_name="zoe"),
        make_table_row("inherits", 2, owner_name=""),
        make_table_row("stray", 4, db_name=None),
    ]
    databases = [
        HIVE_DB_FIELDS | {"owner_name": "ann"},
        HIVE_DB_FIELDS | {"db_name": None, "owner_name": "bo"},
    ]
    usage_df = summarize_usage_by_owner(catalog(spark, databases, tables))
    assert to_sorted_tuples(usage_df) == [
        ("ann", 1, 1, 0, 2),
        ("zoe", 1, 0, 0, 1),
        (None, 1, 0, 0, 4),
    ]


def test_summarizes_partition_layouts_and_shard_groups(spark):
    tables = [
        make_table_row(name, 10, table_name=name)
        for name in ("log_00", "log_01", "log_02", "log_v2")
    ]
    partition_keys = [
        ("log_00", "hr", 10),
        ("log_00", "dt", 2),
        ("log_00", "area", None),
        ("log_01", "dt", 0),
    ]
    columns = [
        HIVE_DB_FIELDS
        | {
            "table_gdid": table,
            "column_name": name,
            "column_index": position,
            "is_partition_column": 1,
        }
        for table, name, position in partition_keys
    ]
    snapshots = catalog(spark, [], tables, columns)
    layouts = summarize_layouts(snapshots.tables, snapshots.columns)
    assert to_sorted_tuples(layouts) == [
        ("", 2, 20),
        ("dt", 1, 10),
        ("dt/hr/area", 1, 10),
    ]
    assert to_sorted_tuples(
        summarize_shard_groups(snapshots.tables, snapshots.columns)
    ) == [("hive", "shop", "log", 3, 2, 30)]


def test_facet_total_counts_multi_category_resource_once(spark):
    tables = [{"gdid": "t", "category": "risk"}, {"gdid": "t"}, {"category": "risk"}]
    facets = compute_facet_counts(catalog(spark, tables=tables)).filter(
        "resource_type IS NULL AND db_engine IS NULL"
    )
    assert to_sorted_tuples(
        facets.select("category", "row_count", "resource_count")
    ) == [
        ("NULL", 1, 1),
        ("risk", 2, 1),
        (None, 3, 1),
    ]


def test_inverted_index_counts_all_terms_in_long_comment(spark):
    comment = "route " * 20_000 + "\N{KELVIN SIGN}m 发票"
    columns = [{"gdid": "long", "column_name": "ROUTE_id", "column_comment": comment}]
    snapshots = catalog(
        spark, [{"gdid": "short", "db_name": "发票"}, {"gdid": "blank"}], [], columns
    )

    assert to_sorted_tuples(
        build_inverted_index(snapshots)
        .filter("gdid = 'long'")
        .drop("resource_type", "gdid")
    ) == [
        ("id", 1, 0, 1),
        ("m", 0, 1, 1),
        ("route", 1, 20_000, 1),
        ("发", 0, 1, 2),
        ("票", 0, 1, 2),
    ]
    hits = search_snapshots(snapshots, ["发票", "发票", "nothing", ""], top=5)
    assert to_sorted_tuples(hits.select("search_text", "hit_no", "gdid")) == [
        ("发票", 1, "short"),
        ("发票", 2, "long"),
    ]


def test_ascii_keywords_match_whole_words_and_cjk_keywords_match_substrings(spark):
    names = [
        "Phone2",
        "member_phone",
        "headphone",
        "phones",
        "备用手机号",
        "id no.",
        "id nob",
    ]
    snapshots = catalog(
        spark, columns=[{"table_gdid": "t", "column_name": name} for name in names]
    )
    matches_df = find_keyword_columns(
        snapshots.tables, snapshots.columns, ["phone", "手机", "id no."]
    )
    assert {row.column_name for row in matches_df.collect()} == {
        "Phone2",
        "member_phone",
        "备用手机号",
        "id no.",
    }


def test_key_type_check_allows_types_in_same_family(spark):
    types = {"same": "INT(11) unsigned", "other": "varchar(32)", "untyped": None}
    tables = [
        HIVE_DB_FIELDS | {"gdid": name, "table_name": name}
        for name in ("member", *types)
    ]
    columns = [
        HIVE_DB_FIELDS
        | {"table_gdid": name, "column_name": "member_id", "column_type": types[name]}
        for name in types
    ]
    columns.append(
        HIVE_DB_FIELDS
        | {"table_gdid": "member", "column_name": "id", "column_type": "bigint"}
    )
    snapshots = catalog(spark, [], tables, columns)
    mismatches = find_key_type_mismatches(snapshots.tables, snapshots.columns)
    assert to_sorted_tuples(mismatches) == [
        ("other", "member_id", "member", "varchar(32)", "bigint")
    ]
