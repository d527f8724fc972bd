"""Parse published documents into flat tables. Malformed documents fail the job instead of producing nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    from_json,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    size,
)

from catalog_press import settings
from catalog_press.functions.strict_json import UNLIMITED_STRING_OPTIONS
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.nesting import ENTRY_FIELDS, LIST_FIELDS

_STRICT_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    **UNLIMITED_STRING_OPTIONS,
}

_DOCUMENT_SCHEMA = """data STRUCT<
    gdid: STRING, name: STRING, tags: ARRAY<STRING>, store_engine: STRING, database: STRING, table: STRING,
    online_status: STRING, description: STRING, owner_name: STRING,
    space_used: STRING, table_count: STRING, column_count: STRING>"""
_LISTS_SCHEMA = "data STRUCT<columns: STRING, partitions: STRING>"
_ENTRIES_SCHEMA = (
    f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in ENTRY_FIELDS)}>>"
)
_TYPICAL_ENTRY_BYTES = 100

# Output column name -> (source expression on the parsed document, SQL type).
_FLAT_COLUMNS = {
    "gdid": ("data.gdid", "STRING"),
    "name": ("data.name", "STRING"),
    "tag": ("get(data.tags, 0)", "STRING"),
    "store_engine": ("data.store_engine", "STRING"),
    "db_name": ("data.database", "STRING"),
    "table_name": ("data.table", "STRING"),
    "online_status": ("data.online_status", "STRING"),
    "description": ("data.description", "STRING"),
    "owner_name": ("data.owner_name", "STRING"),
    "space_used": ("data.space_used", "BIGINT"),
    "table_count": ("data.table_count", "INT"),
    "column_count": ("data.column_count", "INT"),
}


def parse_documents(resources: DataFrame) -> DataFrame:
    """Flatten each resource of any kind into a typed row. Missing keys and the string ``NULL`` become null."""
    data = _require_non_null(
        from_json("json_detail", _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS)["data"],
        "has no data",
    )
    cast_exprs = (
        f"{_build_cast_sql(source, sql_type)} AS {name}"
        for name, (source, sql_type) in _FLAT_COLUMNS.items()
    )
    return resources.select("resource_type", data.alias("data")).selectExpr(
        "resource_type", *cast_exprs
    )


def unnest_column_lists(resources: DataFrame) -> DataFrame:
    """Explode each table document's ``columns`` and ``partitions`` into one row per entry, numbered from 1.

    The lists of very wide tables are split into blocks of entries so that separate tasks can parse them.
    """
    block_size = settings.get_hot_key_rows(resources.sparkSession)
    tables = resources.filter("resource_type = 'table'")
    is_wide = (
        coalesce(octet_length("json_detail"), lit(0))
        > block_size * _TYPICAL_ENTRY_BYTES
    )
    unsplit_lists = _extract_list_json(tables.filter(~is_wide)).withColumn(
        "block_no", lit(0)
    )
    blocks = _split_into_blocks(_extract_list_json(tables.filter(is_wide)), block_size)

    entries = _require_non_null(
        from_json("text", _ENTRIES_SCHEMA, _STRICT_JSON_OPTIONS), "lacks a list"
    )
    exploded = unsplit_lists.unionByName(blocks).select(
        "gdid", "list_name", "block_no", posexplode(entries).alias("place", "entry")
    )
    return exploded.select(
        col("gdid").alias("table_gdid"),
        "list_name",
        expr(f"block_no * {block_size} + place + 1 AS entry_no"),
        *(
            _require_non_null(
                col(f"entry.{name}"), f"lists a column without {name}"
            ).alias(name)
            for name in ENTRY_FIELDS
        ),
    )


def _extract_list_json(tables: DataFrame) -> DataFrame:
    parsed = tables.select(
        "gdid",
        from_json("json_detail", _LISTS_SCHEMA, _STRICT_JSON_OPTIONS)["data"].alias(
            "data"
        ),
    )
    return parsed.select("gdid", "data.*").unpivot(
        "gdid", list(LIST_FIELDS), "list_name", "text"
    )


def _split_into_blocks(lists: DataFrame, block_size: int) -> DataFrame:
    """Split each serialized list into JSON arrays of up to ``block_size`` entries, without parsing it.

    Quotes within values are escaped, so ``{"col_index":`` occurs only at the start of an entry. The regex
    always consumes the entire input, so malformed JSON still reaches the parser and is rejected there.
    """
    entry_pattern = r'.[^{]*(?:\{(?!"col_index":)[^{]*)*+'
    block_pattern = rf"(?s)(?:\A\[)?(?:{entry_pattern}){{1,{block_size}}}+"
    split_lists = lists.withColumn(
        "blocks",
        regexp_extract_all(
            _require_non_null(col("text"), "lacks a list"), lit(block_pattern), 0
        ),
    )
    with_last_index = split_lists.withColumn("last_no", size("blocks") - 1)
    blocks = with_last_index.select(
        "gdid",
        "list_name",
        "last_no",
        posexplode_outer("blocks").alias("block_no", "text"),
    )
    json_array_sql = "concat(if(block_no = 0, '', '['), if(block_no = last_no, text, left(text, length(text) - 1) || ']'))"
    return (
        blocks.repartition("gdid", "block_no")
        .withColumn("text", expr(json_array_sql))
        .drop("last_no")
    )


def _build_cast_sql(source_expr: str, sql_type: str) -> str:
    value = f"nullif({source_expr}, '{NULL_TEXT}')"
    # Cast through DECIMAL because sources with decimal fields publish integers as, for example, 4096.00.
    return (
        value
        if sql_type == "STRING"
        else f"CAST(CAST({value} AS DECIMAL(38, 0)) AS {sql_type})"
    )


def _require_non_null(value: Column, error_detail: str) -> Column:
    return coalesce(
        value, raise_error(format_string(f"The document of %s {error_detail}", "gdid"))
    )
