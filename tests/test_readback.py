"""Tests that published documents round-trip without data loss."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, length, lit

from catalog_press import Snapshots, catalog_rows
from catalog_press.operators.documents import table_rows
from catalog_press.plans.publishing.daily import table_column_lists
from catalog_press.plans.publishing.readback import parse_documents, unnest_column_lists
from catalog_press.plans.publishing.reconcile import reconcile_day
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import TEXT
from tests.small_catalog import COLUMNS, DATABASES, TABLES
from tests.support import DAY, catalog, to_sorted_tuples


def test_parses_documents_into_typed_rows(spark):
    parsed_df = parse_documents(
        catalog_rows(catalog(spark, DATABASES, TABLES, COLUMNS[2:]).on(DAY))
    )
    assert to_sorted_tuples(parsed_df) == [
        (
            "column",
            "c3",
            "x",
            "misc",
            "mysql",
            "crm",
            "gone",
            None,
            "orphan",
            None,
            None,
            None,
            None,
        ),
        (
            "db",
            "d1",
            "sales",
            "core",
            "hive",
            "sales",
            None,
            "online",
            None,
            "ann",
            None,
            9,
            None,
        ),
        (
            "table",
            "t1",
            "orders",
            "core",
            "hive",
            "sales",
            None,
            "online",
            "订单",
            "ann",
            2048,
            None,
            5,
        ),
        (
            "table",
            "t2",
            "users",
            None,
            "mysql",
            "crm",
            None,
            "offline",
            "",
            "bo",
            512,
            None,
            0,
        ),
    ]


def test_edge_case_text_round_trips(spark, catalogs):
    snapshots = Snapshots.from_folder(spark, catalogs["messy"])
    source_df = snapshots.pooled(
        lambda kind, df: df.selectExpr(
            "gdid", f"{kind.name_field} AS name", f"{kind.comment_field} AS comment"
        )
    )
    parsed_df = parse_documents(catalog_rows(snapshots)).select(
        "resource_type", "gdid", "name", "description"
    )
    assert to_sorted_tuples(parsed_df) == to_sorted_tuples(
        source_df.replace("NULL", None)
    )


def test_column_lists_round_trip(spark, catalogs, either_route):
    snapshots = Snapshots.from_folder(spark, catalogs["messy"]).on(DAY)
    lists_by_table = {
        row.table_gdid: row for row in table_column_lists(spark, snapshots).collect()
    }
    expected = [
        (gdid, list_name, entry_no, *entry)
        for (gdid,) in snapshots.tables.select("gdid").fillna("NULL").collect()
        if gdid in lists_by_table
        for list_name, entries in [
            ("columns", lists_by_table[gdid].column_list),
            ("partitions", lists_by_table[gdid].partition_list),
        ]
        for entry_no, entry in enumerate(entries, 1)
    ]
    assert to_sorted_tuples(unnest_column_lists(catalog_rows(snapshots))) == sorted(
        expected, key=repr
    )


def test_column_list_exceeding_default_parser_limit_is_fully_parsed(spark):
    column_count = 250_000
    snapshots = catalog(spark, [], TABLES[:1], COLUMNS[:1])
    template = {
        name: lit(value).cast("string")
        for name, value in snapshots.columns.first().asDict().items()
    }
    columns_df = spark.range(column_count).withColumns(
        template | {"column_index": col("id")}
    )
    resources_df = table_rows(snapshots.tables, columns_df)

    assert resources_df.select(length("json_detail")).first()[0] > 2 * 20_000_000
    entry_counts_df = (
        unnest_column_lists(resources_df)
        .groupBy("list_name", expr("entry_no - int(col_index)"))
        .count()
    )
    assert to_sorted_tuples(entry_counts_df) == [
        ("columns", 1, column_count),
        ("partitions", 1, column_count),
    ]


def reformat_document(row):
    """Return the row with equivalent JSON: keys and column entries reversed, spaces added and non-ASCII text escaped."""
    data = dict(reversed(json.loads(row.json_detail)["data"].items()))
    if "columns" in data:
        data["columns"] = json.dumps(json.loads(data["columns"])[::-1])
    return row.asDict() | {"json_detail": json.dumps({"data": data})}


def test_reconciliation_ignores_formatting_and_detects_content_changes(
    spark, either_route
):
    snapshots = catalog(spark, DATABASES, TABLES, COLUMNS)
    rows_by_gdid = {
        row.gdid: reformat_document(row) for row in catalog_rows(snapshots).collect()
    }

    def get_differences():
        published_df = spark.createDataFrame(
            pa.Table.from_pylist(list(rows_by_gdid.values()))
        )
        return to_sorted_tuples(
            reconcile_day(snapshots, published_df, DAY).drop("resource_type")
        )

    assert get_differences() == []

    # These rows are deliberately corrupted for the test.
    rows_by_gdid["c1"]["category"] = "shifted"
    rows_by_gdid["t1"]["json_detail"] = rows_by_gdid["t1"]["json_detail"].replace(
        "bigint", "int"
    )
    rows_by_gdid["t2"]["json_detail"] = "lost"
    rows_by_gdid["c3"]["gdid"] = None
    differences = get_differences()
    assert ("t2", "unreadable", "json_detail", None, None, None, 0, 1) in differences
    assert [row for row in differences if row[0] != "t2"] == [
        ("c1", "category", "core", None, None, None, 1, 0),
        ("c1", "category", "shifted", None, None, None, 0, 1),
        ("c3", "row", None, None, None, None, 1, 0),
        ("t1", "data.columns", "id", "2", "bigint", "key", 1, 0),
        ("t1", "data.columns", "id", "2", "int", "key", 0, 1),
        (None, "row", None, None, None, None, 0, 1),
    ]


def test_reconciliation_reports_corrupt_fields_and_lists_without_failing(spark):
    entry = {"col_index": "1", "name": "a", "data_type": "int", "description": ""}
    invalid_lists = [
        [None],
        [[]],
        entry,
        [entry | {"name": 1}],
        [entry | {"more": ""}],
        [{"name": "a"}],
        None,
    ]
    # These values are deliberately corrupted for the test.
    corrupt_fields = [
        ("columns", text)
        for text in (
            "",
            "[",
            "[] []",
            "[]}",
            '[{"col_index":"1',
            *map(json.dumps, invalid_lists),
            [],
        )
    ]
    corrupt_fields += [
        ("tags", "core"),
        ("tags", [1]),
        ("tags", '["core"]'),
        ("level", None),
        ("level", 1),
        ("new", {}),
    ]
    snapshots = catalog(
        spark, tables=[{"gdid": str(i)} for i in range(len(corrupt_fields))]
    )
    rows = [row.asDict() for row in catalog_rows(snapshots).collect()]
    for row in rows:
        data = json.loads(row["json_detail"])["data"] | dict(
            [corrupt_fields[int(row["gdid"])]]
        )
        row["json_detail"] = json.dumps({"data": data})

    differences_df = reconcile_day(
        snapshots, spark.createDataFrame(pa.Table.from_pylist(rows)), DAY
    )
    assert to_sorted_tuples(
        differences_df.filter("published_count > 0").select("gdid", "field", "value")
    ) == sorted(
        (str(i), "unreadable", f"data.{key}")
        for i, (key, _) in enumerate(corrupt_fields)
    )


def make_resource_df(spark, document):
    return create_small_dataframe(
        spark,
        [("t1", "table", document)],
        gdid=TEXT,
        resource_type=TEXT,
        json_detail=TEXT,
    )


# These documents are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "document", [None, "", "{}", '{"data":{"gdid":"t', '{"data":{"space_used":"big"}}']
)
def test_corrupt_document_fails_job(spark, document):
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|The document of t1|CAST_INVALID_INPUT"
    ):
        parse_documents(make_resource_df(spark, document)).collect()


# These lists are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "columns",
    ["", "[", "none", "[null]", r"[{\"col_index\":\"1\"}]", r"[{\"col_index\":\"1"],
)
def test_corrupt_column_list_fails_job(spark, either_route, columns):
    document = f'{{"data":{{"description":"{"long " * 100}","columns":"{columns}","partitions":"[]"}}}}'
    with pytest.raises(Exception, match="MALFORMED_RECORD|The document of t1"):
        unnest_column_lists(make_resource_df(spark, document)).collect()
