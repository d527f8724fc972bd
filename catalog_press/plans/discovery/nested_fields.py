"""Extract nested fields from struct, array and map types so they are searchable like top-level columns."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, udf

from catalog_press.operators.skew import lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.shipping import ship_library
from catalog_press.sources.snapshots import Source, open_snapshots

_FIELDS_SCHEMA = (
    "ARRAY<STRUCT<field_no: INT, field_path: STRING, depth: INT, field_type: STRING>>"
)
_MALFORMED_RESULT = [(0, None, None, None)]

_FIELD_NAME_PATTERN = re.compile(r" *+([^<>:,]++):")
_COMPLEX_TYPE_START_PATTERN = re.compile(
    r" *+((struct|array|map) *+<)", re.IGNORECASE | re.ASCII
)
_LEAF_TYPE_PATTERN = re.compile(r" *+((?:\([^<>:)]*+\)|[^<>:,])++)")
_SEPARATOR_PATTERN = re.compile(r" *+([,>])")
_CHILD_PATH_SEGMENTS = {"array": ["element"], "map": ["key", "value"]}


@dataclass
class _Node:
    path: list[str]
    start: int
    end: int = 0
    keyword: str = ""
    children: int = 0


def parse_type(text: str) -> list[tuple]:
    """Return ``(number, path, depth, type)`` per nested field, or a single entry numbered 0 for a malformed type."""
    nodes, stack, pos = [], [], 0
    while stack or not nodes:
        path = []
        if stack:
            parent = stack[-1]
            if parent.keyword == "struct" and (
                name_match := _FIELD_NAME_PATTERN.match(text, pos)
            ):
                path = [*parent.path, name_match[1].rstrip(" ")]
                pos = name_match.end()
            elif parent.children < len(_CHILD_PATH_SEGMENTS.get(parent.keyword, ())):
                path = [
                    *parent.path,
                    _CHILD_PATH_SEGMENTS[parent.keyword][parent.children],
                ]
            else:
                return _MALFORMED_RESULT
            parent.children += 1

        if complex_match := _COMPLEX_TYPE_START_PATTERN.match(text, pos):
            nodes.append(
                _Node(path, complex_match.start(1), keyword=complex_match[2].lower())
            )
            stack.append(nodes[-1])
            pos = complex_match.end()
            continue
        if not (leaf_match := _LEAF_TYPE_PATTERN.match(text, pos)):
            return _MALFORMED_RESULT
        nodes.append(_Node(path, *leaf_match.span(1)))
        pos = _close_nested_types(text, leaf_match.end(), stack)
        if pos is None:
            return _MALFORMED_RESULT

    if text[pos:].strip(" "):
        return _MALFORMED_RESULT
    fields = (
        (".".join(node.path), len(node.path), text[node.start : node.end].rstrip(" "))
        for node in nodes[1:]
    )
    return [(field_no, *field) for field_no, field in enumerate(fields, 1)]


def list_nested_fields(columns: DataFrame) -> DataFrame:
    """Return one row per nested field of each column, at any depth. Each distinct type is parsed only once."""
    ship_library(columns.sparkSession)
    complex_columns = columns.filter("gdid IS NOT NULL AND contains(column_type, '<')")
    column_types = complex_columns.groupBy("gdid").agg(
        F.min("column_type").alias("column_type")
    )
    fields = udf(parse_type, _FIELDS_SCHEMA, useArrow=True)("column_type")
    parsed_types = (
        column_types.select("column_type").distinct().withColumn("fields", fields)
    )
    return lookup_join(column_types, parsed_types, ["column_type"]).select(
        "gdid", inline("fields")
    )


def nested_type_fields(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """List the nested fields of struct, array and map columns with their paths and types."""
    return list_nested_fields(open_snapshots(spark, source).on(day).columns)


def _close_nested_types(text: str, pos: int, stack: list[_Node]) -> int | None:
    """Pop the complex types that end after a leaf. Return the next parse position, or None if malformed."""
    while stack:
        if not (separator := _SEPARATOR_PATTERN.match(text, pos)):
            return None
        pos = separator.end()
        if separator[1] == ",":
            break
        node = stack.pop()
        node.end = pos
        if node.children < len(_CHILD_PATH_SEGMENTS.get(node.keyword, ())):
            return None
    return pos
