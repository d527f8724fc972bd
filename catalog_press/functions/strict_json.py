"""Strictly parse untrusted JSON, returning null for malformed input and distinguishing strings from other types.

Spark's JSON reader coerces numbers and nested values to text when the schema specifies strings, and a wide table's
document exceeds the variant type's size limit. Every JSON string is therefore prefixed with a marker before
parsing. A parsed value has the marker only if it was originally a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    substring,
    transform,
    when,
)

# A wide table's column list exceeds the parser's default string limit of 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_STRING_MARKER = "'"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_marked(text: Column | str, schema: str) -> Column:
    """Parse JSON with all strings and keys marked. Return null unless it is one valid value matching ``schema``."""
    return parse_nested(
        regexp_replace(text, JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'), schema
    )


def parse_nested(text: Column, schema: str) -> Column:
    """Parse a nested object or array that ``parse_marked`` returned as text."""
    # The parser ignores trailing content, so detect it with a sentinel key that the input cannot forge.
    wrapped = concat(lit('{"whole":{"value":'), text, lit(',"end":null}}'))
    parsed = from_json(
        wrapped,
        f"whole MAP<STRING, {schema}>, damage STRING",
        _STRICT_JSON_OPTIONS | UNLIMITED_STRING_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_single_value = map_keys(result["whole"]) == lit(["value", "end"])
        return when(
            is_single_value & result["damage"].isNull(), result["whole"]["value"]
        )

    # Bind the result to a lambda argument so the JSON is parsed once, however often it is referenced.
    return transform(array(parsed), extract_if_valid)[0]


def marked(key: str) -> str:
    return _STRING_MARKER + key


def is_string(value: Column) -> Column:
    return coalesce(value.startswith(_STRING_MARKER), lit(False))


def unmarked(value: Column) -> Column:
    """Strip the string marker, or return null if the value was not a JSON string."""
    return when(value.startswith(_STRING_MARKER), substring(value, 2, 2**31 - 1))
