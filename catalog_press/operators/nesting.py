"""Aggregate each table's columns into ordered lists and join them to the table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    concat_ws,
    flatten,
    lit,
    to_json,
)

from catalog_press.functions.json_text import escape_json
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.attributes import with_column_ordinal, normalize_text
from catalog_press.operators.ordered import collect_in_order
from catalog_press.operators.skew import HotKeys

LIST_FIELDS = ("columns", "partitions")
ENTRY_FIELDS = ("col_index", "name", "data_type", "description")
_TABLE_DAY_KEYS = ("table_gdid", "p_day")


def build_column_descriptors(columns: DataFrame) -> DataFrame:
    """Convert each column row to the descriptor struct used in its table's document.

    IDs are normalized to strings first, so columns with a null ``table_gdid`` match tables with a null ``gdid``.
    A column is a partition column only if its flag casts to exactly the string ``1``.
    """
    fields = [
        "table_gdid",
        "column_name",
        "column_type",
        "column_comment",
        "is_partition_column",
    ]
    return with_column_ordinal(normalize_text(columns, fields)).selectExpr(
        "p_day",
        "table_gdid",
        "struct(col_index, column_name AS name, column_type AS data_type, column_comment AS description)"
        " AS descriptor",
        "is_partition_column = '1' AS is_partition",
    )


def collect_columns(descriptors: DataFrame) -> DataFrame:
    """Collect the ``columns`` and ``partitions`` arrays per table and day. Partition columns appear in both.

    Entries are sorted by ordinal position (missing positions last), then by their string fields. Duplicates are kept.
    """
    renderers = {"columns": _all_columns, "partitions": _partition_columns}
    return collect_in_order(
        _with_sort_key(descriptors), _TABLE_DAY_KEYS, renderers, splice=flatten
    )


def collect_columns_json(descriptors: DataFrame, escaped: bool = False) -> DataFrame:
    """Return the ``collect_columns`` lists as JSON. Set ``escaped`` to embed them in a JSON string."""

    def serialize_entries(entries: Column) -> Column:
        serialized = btrim(to_json(entries), lit("[]"))
        return escape_json(serialized) if escaped else serialized

    column_lists = collect_in_order(
        _with_sort_key(descriptors),
        _TABLE_DAY_KEYS,
        {
            "columns": lambda entries: serialize_entries(_all_columns(entries)),
            "partitions": lambda entries: serialize_entries(
                _partition_columns(entries)
            ),
        },
        splice=lambda chunks: concat_ws(",", array_remove(chunks, "")),
    )
    return column_lists.withColumns(
        {name: concat(lit("["), name, lit("]")) for name in LIST_FIELDS}
    )


def attach_columns(tables: DataFrame, column_lists: DataFrame) -> DataFrame:
    """Left-join tables to their column lists on ID and day. No table rows are dropped or duplicated."""
    # Prevent a broadcast: Spark estimates the lists' size from their compressed source, which can be 100x smaller.
    column_lists = column_lists.withColumnRenamed("table_gdid", "gdid").hint("merge")
    return HotKeys.find(tables, ["gdid", "p_day"]).join(tables, column_lists, "left")


def fill_missing_lists(tables: DataFrame) -> DataFrame:
    """Replace null lists with the string ``[]`` for tables that have no columns."""
    return tables.fillna("[]", LIST_FIELDS)


def _with_sort_key(descriptors: DataFrame) -> DataFrame:
    # NaN sorts after every number, whereas null would sort first. Failed casts are slow, hence the nullif.
    position_sql = f"coalesce(try_cast(nullif(descriptor.col_index, '{NULL_TEXT}') AS DOUBLE), double('NaN')) AS position"
    return descriptors.selectExpr(
        *_TABLE_DAY_KEYS, position_sql, "descriptor", "is_partition"
    )


def _all_columns(entries: Column) -> Column:
    return entries["descriptor"]


def _partition_columns(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["is_partition"])["descriptor"]
