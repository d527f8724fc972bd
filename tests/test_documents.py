"""Check the exact serialized output of resource rows."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from catalog_press import catalog_rows
from catalog_press.functions.json_text import Field, render_json
from catalog_press.operators.attributes import normalize_text
from catalog_press.operators.documents import table_rows
from tests.small_catalog import COLUMNS, DATABASES, TABLES
from tests.support import DAY, catalog, to_sorted_tuples


def parse_data_by_id(df):
    return {row.gdid: json.loads(row.json_detail)["data"] for row in df.collect()}


def extract_list_values(data, list_name="columns", key="name"):
    return [entry[key] for entry in json.loads(data[list_name])]


def test_serializes_database_table_and_column_documents(spark):
    resources_df = catalog_rows(catalog(spark, DATABASES, TABLES, COLUMNS).on(DAY))

    assert to_sorted_tuples(resources_df.drop("json_detail")) == [
        ("c1", "m-c1", "id", "column", "core", DAY),
        ("c2", "m-c2", "dt", "column", "core", DAY),
        ("c3", "m-c3", "x", "column", "misc", DAY),
        ("d1", "m-d1", "sales", "db", "core", DAY),
        ("t1", "m-t1", "orders", "table", "core", DAY),
        ("t2", "m-t2", "users", "table", "NULL", DAY),
    ]
    documents = dict(resources_df.select("gdid", "json_detail").collect())
    assert documents["d1"] == (
        '{"data":{"gdid":"d1","name":"sales","tags":["core"],"type":"database","store_engine":"hive",'
        '"database":"sales","online_status":"online","level":"1","description":"NULL","creator_name":"NULL",'
        '"owner_name":"ann","updater_name":"NULL","create_time":"NULL","update_time":"NULL","space_used":"NULL",'
        '"table_count":"9"}}'
    )
    assert documents["t1"] == (
        '{"data":{"gdid":"t1","name":"orders","tags":["core"],"type":"table","store_engine":"hive",'
        '"database":"sales","online_status":"online","level":"NULL","description":"订单","creator_name":"NULL",'
        '"owner_name":"ann","updater_name":"NULL","create_time":"2023-05-01 08:00:00","update_time":"NULL",'
        '"space_used":"2048","column_count":"5",'
        r'"columns":"[{\"col_index\":\"2\",\"name\":\"id\",\"data_type\":\"bigint\",\"description\":\"key\"},'
        r'{\"col_index\":\"10\",\"name\":\"dt\",\"data_type\":\"string\",\"description\":\"NULL\"}]",'
        r'"partitions":"[{\"col_index\":\"10\",\"name\":\"dt\",\"data_type\":\"string\",\"description\":\"NULL\"}]"}}'
    )
    assert documents["t2"] == (
        '{"data":{"gdid":"t2","name":"users","tags":["NULL"],"type":"table","store_engine":"mysql",'
        '"database":"crm","online_status":"offline","level":"NULL","description":"","creator_name":"NULL",'
        '"owner_name":"bo","updater_name":"NULL","create_time":"NULL","update_time":"NULL","space_used":"512",'
        '"column_count":"0","columns":"[]","partitions":"[]"}}'
    )
    assert documents["c3"] == (
        '{"data":{"gdid":"c3","name":"x","tags":["misc"],"type":"field","store_engine":"mysql","database":"crm",'
        '"table":"gone","online_status":"NULL","level":"NULL","description":"orphan","creator_name":"NULL",'
        '"owner_name":"NULL","updater_name":"NULL","create_time":"NULL","update_time":"NULL"}}'
    )


def test_null_table_id_joins_columns_with_null_parent_id(spark):
    columns = [
        {"table_gdid": parent_id, "column_name": name}
        for parent_id, name in [(None, "a"), ("NULL", "b"), ("", "c")]
    ]
    snapshots = catalog(spark, tables=[{"gdid": None}, {"gdid": ""}], columns=columns)
    tables = parse_data_by_id(table_rows(snapshots.tables, snapshots.columns))
    assert {gdid: extract_list_values(data) for gdid, data in tables.items()} == {
        "NULL": ["a", "b"],
        "": ["c"],
    }


@pytest.mark.parametrize("engine", ["Hive", "mysql ", "hbase", None])
def test_unknown_engines_have_null_size_and_position(spark, engine):
    engine_override = {"db_engine": engine}
    snapshots = catalog(
        spark,
        [],
        [TABLES[0] | engine_override],
        [COLUMNS[0] | engine_override, COLUMNS[1]],
    )
    table = parse_data_by_id(catalog_rows(snapshots))["t1"]
    assert table["space_used"] == "NULL"
    assert extract_list_values(table, key="col_index") == ["2", "NULL"]


@pytest.mark.parametrize(
    ("flag", "partitions"),
    [("1", ["dt"]), ("'1'", ["dt"]), ("2", []), ("true", []), ("1.0", [])],
)
def test_partition_flag_must_cast_to_string_1(spark, flag, partitions):
    snapshots = catalog(spark, [], TABLES, COLUMNS[:1])
    columns_df = snapshots.columns.withColumn("is_partition_column", F.expr(flag))
    table = parse_data_by_id(table_rows(snapshots.tables, columns_df))["t1"]
    assert extract_list_values(table) == ["dt"]
    assert extract_list_values(table, "partitions") == partitions


def test_preserves_duplicate_rows(spark, either_route):
    resources_df = catalog_rows(
        catalog(spark, DATABASES[:1] * 2, TABLES * 6, COLUMNS * 5)
    )
    assert resources_df.count() == 2 + 12 + 15
    assert (
        extract_list_values(parse_data_by_id(resources_df)["t1"])
        == ["id"] * 5 + ["dt"] * 5
    )


def test_wide_table_columns_are_sorted_regardless_of_partitioning(spark, either_route):
    positions = [*range(-2, 150), *[None] * 50]
    columns = [
        COLUMNS[0]
        | {
            "column_name": f"n{i:03d}",
            "column_index": position,
            "is_partition_column": int(i % 90 == 7),
        }
        for i, position in enumerate(positions)
    ]
    snapshots = catalog(spark, [], TABLES, columns[::-1])
    table = parse_data_by_id(
        table_rows(snapshots.tables, snapshots.columns.repartition(5))
    )["t1"]
    assert extract_list_values(table) == [column["column_name"] for column in columns]
    assert extract_list_values(table, "partitions") == ["n007", "n097", "n187"]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=40, max_size=40))
def test_arbitrary_text_round_trips_with_minimal_json_escaping(spark, texts):
    texts = [*texts, *map(chr, range(0xA1)), "a#b\tc", "[]", "\u2028\U0001f600"]
    tables = [{"gdid": f"t{i}", "table_comment": text} for i, text in enumerate(texts)]
    columns = [
        {"gdid": f"c{i}", "table_gdid": f"t{i}", "column_comment": text}
        for i, text in enumerate(texts)
    ]

    for row in catalog_rows(catalog(spark, [], tables, columns)).collect():
        document, text = json.loads(row.json_detail), texts[int(row.gdid[1:])]
        assert len(row.json_detail) == len(
            json.dumps(document, ensure_ascii=False, separators=(",", ":"))
        )
        assert document["data"]["description"] == text
        if row.resource_type == "table":
            assert extract_list_values(document["data"], key="description") == [text]


def test_escapes_json_template_keys_and_literals(spark):
    rendered = (
        spark.sql("SELECT 'v' AS field")
        .select(render_json({"it's": ['a\\"b', Field("field")]}))
        .first()[0]
    )
    assert json.loads(rendered) == {"it's": ['a\\"b', "v"]}


def test_normalizes_primitive_types_to_strings(spark):
    expected = {
        "TIMESTAMP '2023-05-01 08:00:00'": "2023-05-01 08:00:00.0",
        "TIMESTAMP_NTZ '2023-05-01 08:00:00.250'": "2023-05-01 08:00:00.25",
        "timestamp(NULL)": "NULL",
        "DATE '2023-05-01'": "2023-05-01",
        "CAST(4096 AS DECIMAL(21, 2))": "4096.00",
        "1.5D": "1.5",
        "-7Y": "-7",
        "false": "false",
        "NULL": "NULL",
    }
    df = spark.range(1).selectExpr(
        *(f"{expr} AS f{i}" for i, expr in enumerate(expected))
    )
    assert list(normalize_text(df, df.columns).first()) == list(expected.values())


@pytest.mark.parametrize(
    "value", ["binary('x')", "array('x')", "map('k', 'v')", "struct('x')"]
)
def test_binary_and_nested_types_raise_error_with_field_name(spark, value):
    snapshots = catalog(spark, [], TABLES, COLUMNS)
    with pytest.raises(ValueError, match="owner_name"):
        table_rows(
            snapshots.tables.withColumn("owner_name", F.expr(value)), snapshots.columns
        )


def test_extra_fields_are_ignored(spark):
    snapshots = catalog(spark, DATABASES, TABLES, COLUMNS)
    extra_columns = dict.fromkeys(
        ["columns", "position", "space_used", "col_index", "raw"], array(lit(b"x"))
    )
    extended_snapshots = snapshots.map(lambda _, df: df.withColumns(extra_columns))
    assert to_sorted_tuples(catalog_rows(extended_snapshots)) == to_sorted_tuples(
        catalog_rows(snapshots)
    )


def test_position_field_is_required_only_if_engine_has_columns(spark):
    def build_without_mysql_position(columns):
        snapshots = catalog(spark, DATABASES, TABLES, columns)
        return catalog_rows(snapshots.map(lambda _, df: df.drop("ordinal_position")))

    assert extract_list_values(
        parse_data_by_id(build_without_mysql_position(COLUMNS[:2]))["t1"],
        key="col_index",
    ) == ["2", "10"]
    with pytest.raises(ValueError, match="ordinal_position"):
        build_without_mysql_position(COLUMNS)
