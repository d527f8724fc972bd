"""Parse resource rows published by an external writer, whose JSON documents may be arbitrarily malformed."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    forall,
    lit,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from catalog_press.functions.strict_json import (
    is_string,
    marked,
    parse_marked,
    parse_nested,
    unmarked,
)
from catalog_press.operators.nesting import ENTRY_FIELDS, LIST_FIELDS

_JSON_OBJECT_SCHEMA = "MAP<STRING, STRING>"


def parse_json_detail(resources: DataFrame) -> DataFrame:
    """Parse ``json_detail`` into separate columns, each null unless it matches the published format.

    ``document`` and its ``data`` are maps of marked keys and values (see ``strict_json``). ``tags`` is an array
    of strings, and ``columns`` and ``partitions`` are arrays of column descriptor structs.
    """
    parsed = resources.withColumn(
        "document", parse_marked("json_detail", _JSON_OBJECT_SCHEMA)
    )
    parsed = parsed.withColumn(
        "data", parse_nested(col("document")[marked("data")], _JSON_OBJECT_SCHEMA)
    )
    parsed = parsed.withColumns(
        {
            "tags": parse_nested(get_data_value("tags"), "ARRAY<STRING>"),
            **{
                name: parse_marked(
                    unmarked(get_data_value(name)), f"ARRAY<{_JSON_OBJECT_SCHEMA}>"
                )
                for name in LIST_FIELDS
            },
        }
    )
    return parsed.withColumns(
        {
            "tags": when(forall("tags", is_string), transform("tags", unmarked)),
            **{
                name: when(
                    forall(name, _is_valid_entry), transform(name, _to_entry_struct)
                )
                for name in LIST_FIELDS
            },
        }
    )


def get_data_value(key: str) -> Column:
    """Return the marked value for ``key`` from a parsed document's ``data`` map."""
    return col("data")[marked(key)]


def has_exact_keys(members: Column, expected_keys: Iterable[str]) -> Column:
    """Return whether a marked JSON object has exactly the expected keys, with no duplicates."""
    return sort_array(map_keys(members)).eqNullSafe(
        lit(sorted(map(marked, expected_keys)))
    )


def _is_valid_entry(members: Column) -> Column:
    return has_exact_keys(members, ENTRY_FIELDS) & forall(
        map_values(members), is_string
    )


def _to_entry_struct(members: Column) -> Column:
    return struct(
        *(unmarked(members[marked(name)]).alias(name) for name in ENTRY_FIELDS)
    )
