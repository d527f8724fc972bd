"""Tests for extracting fields from nested column types."""

import pytest

from catalog_press.plans.discovery.nested_fields import nested_type_fields, parse_type
from tests.support import catalog, to_sorted_tuples


def test_fields_are_numbered_by_start_position_and_preserve_original_text(spark):
    nested_type = " STRUCT < a b : decimal(18, 2) , a b:Map<string, array<int> > > "
    column_types = [
        ("c1", nested_type),
        ("c1", "struct<later:int>"),
        ("c2", "array<>"),
        ("c3", "int"),
        (None, "array<int>"),
    ]
    columns = [
        {"gdid": gdid, "column_type": column_type} for gdid, column_type in column_types
    ]
    assert to_sorted_tuples(
        nested_type_fields(spark, catalog(spark, columns=columns * 2))
    ) == [
        ("c1", 1, "a b", 1, "decimal(18, 2)"),
        ("c1", 2, "a b", 1, "Map<string, array<int> >"),
        ("c1", 3, "a b.key", 2, "string"),
        ("c1", 4, "a b.value", 2, "array<int>"),
        ("c1", 5, "a b.value.element", 3, "int"),
        ("c2", 0, None, None, None),
    ]
    assert nested_type_fields(spark, catalog(spark)).isEmpty()


@pytest.mark.parametrize(
    "text",
    "struct<> struct<a> struct<a:> struct<:int> struct<a:int,> struct<a:b:c> array<int,int> map<int> map<a,b,c> "
    "array<int array<int>> array<int>x list<int> <int> array<int>,int array<f(1,2> array<array<int>int>".split(),
)
def test_malformed_type_returns_only_sentinel_field(text):
    assert parse_type(text) == [(0, None, None, None)]


def test_nesting_depth_can_exceed_recursion_limit():
    assert parse_type("array<" * 1500 + "int" + ">" * 1500)[-1] == (
        1500,
        ".".join(["element"] * 1500),
        1500,
        "int",
    )
