"""Tests for the reports on small synthetic catalogs, with manually computed expected rows."""

import math

import pytest

from catalog_press.plans.capacity.growth import storage_growth
from catalog_press.plans.discovery.dictionary import column_dictionary
from catalog_press.plans.discovery.documentation import (
    documentation_coverage,
    suggest_column_comments,
)
from catalog_press.plans.discovery.search import keyword_search
from catalog_press.plans.quality.counts import column_count_audit, table_count_audit
from catalog_press.plans.quality.engines import engine_field_coverage
from catalog_press.plans.quality.fields import field_profile, separator_hazards
from catalog_press.plans.quality.ids import id_hash_audit
from catalog_press.plans.quality.parents import orphan_columns, parent_conflicts
from catalog_press.plans.relations.likeness import identical_schemas
from catalog_press.plans.relations.mirrors import mirror_schema_check
from catalog_press.plans.relations.references import inferred_references
from tests.support import DAY, catalog, to_sorted_tuples

D1, D2, D3, D4, D5 = (f"2024-03-0{day}" for day in range(1, 6))


def rows(fields: str, *values: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in values]


@pytest.fixture
def report(spark):
    def run_report(job, **tables) -> list[tuple]:
        return to_sorted_tuples(job(spark, catalog(spark, **tables)))

    return run_report


def test_column_count_audit_reports_first_matching_status(report):
    tables = rows(
        "gdid table_cols",
        ("bare", None),
        ("mute", None),
        ("off", 1),
        ("off", 3),
        ("twice", 1),
        ("ok", 1),
    )
    columns = rows(
        "table_gdid column_name",
        ("mute", "a"),
        ("off", "a"),
        ("twice", "a"),
        ("twice", None),
        ("ok", "a"),
    )
    assert report(column_count_audit, tables=tables, columns=columns) == [
        (DAY, "bare", None, 0, 0, "no_columns"),
        (DAY, "mute", None, 1, 1, "undeclared"),
        (DAY, "off", 3, 1, 1, "mismatch"),
        (DAY, "twice", 1, 1, 2, "extra_rows"),
    ]


def test_table_count_audit_groups_by_engine_and_matches_null_names(report):
    databases = rows(
        "db_engine db_name table_number",
        ("hive", "a", 1),
        ("hive", None, 2),
        ("hive", "b", None),
    )
    tables = rows(
        "db_engine db_name gdid",
        *[("hive", "a", "t")] * 2,
        ("hive", None, "u"),
        ("mysql", "a", None),
    )
    assert report(table_count_audit, databases=databases, tables=tables) == [
        (DAY, "hive", "a", 1, 1, "match"),
        (DAY, "hive", "b", None, 0, "undeclared"),
        (DAY, "hive", None, 2, 1, "mismatch"),
        (DAY, "mysql", "a", None, 0, "unlisted"),
    ]


def test_id_hash_audit_compares_across_resource_kinds_and_days(report):
    tables = rows(
        "gdid gdid_md5 p_day",
        ("a", "h", D1),
        ("a", "h", D3),
        ("a", "H", D2),
        ("fine", "f", D1),
    )
    columns = rows(
        "gdid gdid_md5 p_day", ("", "h", D2), (None, "f", D1), ("fine", None, D1)
    )
    assert report(id_hash_audit, tables=tables, columns=columns) == [
        ("", "h", 1, 2, D2, D2),
        ("a", "H", 2, 1, D2, D2),
        ("a", "h", 2, 2, D1, D3),
    ]


def test_orphan_columns_report_nearest_days_with_parent_table(report):
    tables = rows("gdid p_day", ("t", D1), ("t", D2), ("t", D4), ("t", D5), (None, D3))
    columns = rows("table_gdid p_day", ("t", D2), ("t", D3), ("t", D3), (None, D3))
    assert report(orphan_columns, tables=tables, columns=columns) == [
        (D3, "t", 2, D2, D4),
        (D3, None, 1, None, None),
    ]


def test_parent_conflict_is_reported_only_if_no_table_row_matches(report):
    tables = rows("gdid db_name table_name", ("t", "b", None), ("t", "a", None))
    columns = rows(
        "table_gdid db_name table_name",
        ("t", "b", None),
        *[("t", None, "x")] * 2,
        ("gone", "z", "z"),
    )
    assert report(parent_conflicts, tables=tables, columns=columns) == [
        (DAY, "t", "db_name", None, "a", 2),
        (DAY, "t", "table_name", "x", None, 2),
    ]


def test_field_coverage_checks_engine_specific_field(report):
    tables = rows(
        "db_engine total_size data_length",
        *[("hive", -1, None)] * 2,
        ("mysql", 5, None),
        ("Hive", 5, 5),
    )
    columns = rows(
        "db_engine column_index ordinal_position",
        ("mysql", None, 1),
        ("hive", None, None),
    )
    assert report(engine_field_coverage, tables=tables, columns=columns) == [
        (DAY, "column", "hive", "missing", 1),
        (DAY, "column", "mysql", "filled", 1),
        (DAY, "table", "Hive", "unknown_engine", 1),
        (DAY, "table", "hive", "filled", 2),
        (DAY, "table", "mysql", "other_field_only", 1),
    ]


def test_separator_hazards_are_reported_only_for_concatenated_fields(report):
    databases = rows("gdid db_name db_comment", ("d", "a\tb", "#\t"))
    tables = rows("gdid db_name owner_name", ("", "a\tb", "##"))
    columns = rows("gdid column_name table_name", *[(None, "#\t", "#")] * 2)
    assert report(
        separator_hazards, databases=databases, tables=tables, columns=columns
    ) == [
        (DAY, "column", None, "column_name", "hash_sign", 2),
        (DAY, "column", None, "column_name", "tab", 2),
        (DAY, "db", "d", "db_name", "tab", 1),
        (DAY, "table", "", "gdid", "empty_id", 1),
        (DAY, "table", "", "owner_name", "hash_sign", 1),
    ]


def test_profile_distinguishes_null_empty_and_null_string_and_counts_code_points(
    report,
):
    databases = rows(
        "status db_level",
        (None, -10),
        ("", 3),
        ("NULL", 3),
        ("NULL", None),
        ("\U0001f600" * 5, None),
    )
    profile = {row[2]: row[3:] for row in report(field_profile, databases=databases)}
    assert len(profile) == 10
    assert profile["status"] == (5, 1, 1, 2, 3, 5)
    assert profile["db_level"] == (5, 2, 0, 0, 2, 3)
    assert profile["gdid"] == (5, 5, 0, 0, 0, None)


def test_column_dictionary_normalizes_names_and_counts_distinct_tables(report):
    columns = rows(
        "table_gdid db_name column_name column_type",
        *[("t1", "a", " ID ", "TEXT")] * 3,
        ("t2", "a", "id", "int"),
        ("t3", None, "Id", " "),
        ("t1", "a", "É", None),
        (None, "b", "id", "text"),
        ("t4", "b", " ", "int"),
    )
    assert report(column_dictionary, columns=columns) == [
        (None, "id", 3, 1, 2, "int", 1),
        (None, "É", 1, 1, 0, None, 0),
    ]


def test_resource_is_documented_if_any_row_has_comment(report):
    tables = rows(
        "gdid table_comment",
        ("t1", None),
        ("t1", "orders"),
        ("t2", "NULL"),
        (None, "no id"),
    )
    columns = rows(
        "gdid column_comment db_name",
        ("c1", " \t\r\n", None),
        ("c2", "", None),
        ("c3", "null", "other"),
    )
    assert report(documentation_coverage, tables=tables, columns=columns) == [
        (DAY, None, "other", 0, 0, 1, 1, 1.0),
        (DAY, None, None, 2, 1, 2, 0, 0.25),
    ]


def test_suggests_comment_used_by_most_tables(report):
    existing_comments = [
        *[("t1", "id", "a rare one")] * 3,
        ("t2", "id", "key "),
        ("t3", "id", "key "),
        ("t3", "id", None),
    ]
    columns = rows(
        "table_gdid column_name column_comment",
        *existing_comments,
        ("t4", "id", "NULL"),
        ("t4", "ID", None),
    )
    assert report(suggest_column_comments, columns=columns) == [
        ("t4", "ID", None, 0),
        ("t4", "id", "key ", 2),
    ]


def test_growth_skips_unknown_and_unchanged_sizes(report):
    sizes = [(D1, 0), (D2, 100), (D2, 80), (D3, 100), (D4, -1), (D5, 25)]
    tables = [
        {"gdid": "t", "db_engine": "hive", "p_day": day, "total_size": size}
        for day, size in sizes
    ]
    assert report(storage_growth, tables=tables) == [
        ("t", D2, D1, 100, 100, None),
        ("t", D5, D3, 25, -75, -0.75),
    ]


def test_schemas_are_compared_as_sets_of_name_type_pairs(report):
    schemas = {
        "b": [("id", "int"), ("x", None)],
        "a": [("x", None), ("id", "int"), ("id", "int")],
        "swapped": [("id", "int"), (None, "x")],
        "worded": [("id", "int"), ("x", "NULL")],
    }
    column_tuples = (
        (table, *field) for table, schema in schemas.items() for field in schema
    )
    columns = rows("table_gdid column_name column_type", *column_tuples)
    assert report(identical_schemas, columns=columns) == [
        ("a", "a", 2, 2),
        ("b", "a", 2, 2),
    ]


def test_mirror_schema_check_ignores_added_partition_columns_and_case(report):
    columns = rows(
        "db_engine table_name column_name column_type is_partition_column",
        ("mysql", "t", "ID", "int", 0),
        ("hive", "t", "id", "bigint", 0),
        ("hive", "t", "dt", "string", 1),
        ("hive", "t", "Extra", None, 2),
        ("mysql", "t", "lost", "text", 1),
        ("mysql", "t", "lost", "char", 0),
        ("mysql", "unmirrored", "id", "int", 0),
    )
    assert report(
        mirror_schema_check, columns=[row | {"db_name": "d"} for row in columns]
    ) == [
        (DAY, "d", "t", "extra", "hive", None),
        (DAY, "d", "t", "lost", "mysql", "char"),
    ]


def test_infers_references_only_between_known_tables_in_same_database(report):
    table_tuples = [
        ("U", "user", "a"),
        ("O", "order", "a"),
        ("P", "pay", "a"),
        ("X", "user", "b"),
    ]
    tables = rows("gdid table_name db_name", *table_tuples)
    column_tuples = [
        ("O", "user_id"),
        ("O", "user_id"),
        ("P", "user_id"),
        ("U", "order_id"),
        ("U", "user_id"),
        ("?", "pay_id"),
    ]
    columns = [
        {"table_gdid": table, "column_name": name, "db_name": "a"}
        for table, name in column_tuples
    ]
    tables, columns = (
        [row | {"db_engine": "hive"} for row in source_rows]
        for source_rows in (tables, columns)
    )
    assert report(inferred_references, tables=tables, columns=columns) == [
        ("O", "user_id", "U", 2, True),
        ("P", "user_id", "U", 2, False),
        ("U", "order_id", "O", 1, True),
    ]


def test_search_scores_are_bm25(spark):
    table_tuples = [
        ("a", "parcel_route", "Parcel 2"),
        ("b", "route", None),
        ("c", "x", ""),
    ]
    tables = rows("gdid table_name table_comment", *table_tuples)
    hits = (
        keyword_search(spark, catalog(spark, tables=tables), searches=["parcel route"])
        .orderBy("hit_no")
        .collect()
    )
    # The three resources have 4, 1 and 1 terms, so the average document length is 2.
    parcel_idf = math.log(1 + 2.5 / 1.5)
    route_idf = math.log(1 + 1.5 / 2.5)
    assert [row.gdid for row in hits] == ["a", "b"]
    assert [row.score for row in hits] == pytest.approx(
        [parcel_idf * 4.4 / 4.1 + route_idf * 2.2 / 3.1, route_idf * 2.2 / 1.75]
    )
