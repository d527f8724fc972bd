"""Render JSON documents from a fixed template and string columns.

``to_json`` serialises every key and constant again for each row. Here they are rendered once, when
the plan is built, and concatenated with each row's values. This is about four times faster and
allows very large values to be inserted as is, without another pass over them.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace

# List control characters individually so Java can test the character class with a single lookup.
_NO_ESCAPE_PATTERN = (
    r'\A[^"\\' + "".join(rf"\x{code:02x}" for code in range(0x20)) + r"]*\z"
)


@dataclass(frozen=True)
class Field:
    """Placeholder for a non-null string column. ``escaped`` means it is already JSON-escaped, without outer quotes."""

    name: str
    escaped: bool = False


# A document template: nested dicts and lists whose leaves are string constants or field placeholders.
JsonTemplate = dict[str, "Shape"] | list["Shape"] | str | Field


def render_json(template: JsonTemplate) -> Column:
    """Render a template as compact JSON, preserving key order and escaping only where necessary."""
    unescaped_cols = ", ".join(
        field.name for field in get_template_fields(template) if not field.escaped
    )
    fast_path_sql = _build_concat_sql(template, _quote_field_sql)
    escaping_sql = _build_concat_sql(template, _json_string_sql)
    return expr(
        f"if(concat({unescaped_cols}) RLIKE r'{_NO_ESCAPE_PATTERN}', {fast_path_sql}, {escaping_sql})"
    )


def get_template_fields(template: JsonTemplate) -> list[Field]:
    """Return the template's distinct fields in order of first appearance."""
    return list(
        dict.fromkeys(
            token for token in _tokenize_template(template) if isinstance(token, Field)
        )
    )


def escape_json(text: Column) -> Column:
    """Escape compact JSON text, which has no control characters, for use inside a JSON string."""
    return replace(replace(text, lit("\\"), lit("\\\\")), lit('"'), lit('\\"'))


def _tokenize_template(template: JsonTemplate) -> Iterator[str | Field]:
    if isinstance(template, dict):
        yield "{"
        for position, (key, value) in enumerate(template.items()):
            yield f"{',' if position else ''}{json.dumps(key, ensure_ascii=False)}:"
            yield from _tokenize_template(value)
        yield "}"
    elif isinstance(template, list):
        yield "["
        for position, value in enumerate(template):
            yield "," if position else ""
            yield from _tokenize_template(value)
        yield "]"
    else:
        yield (
            template
            if isinstance(template, Field)
            else json.dumps(template, ensure_ascii=False)
        )


def _build_concat_sql(
    template: JsonTemplate, quote_field: Callable[[Field], str]
) -> str:
    concat_args = []
    for is_field, tokens in groupby(
        _tokenize_template(template), key=lambda token: isinstance(token, Field)
    ):
        if is_field:
            concat_args.extend(map(quote_field, tokens))
        else:
            literal = "".join(tokens).replace("\\", "\\\\").replace("'", "\\'")
            concat_args.append(f"'{literal}'")
    return f"concat({', '.join(concat_args)})"


def _quote_field_sql(field: Field) -> str:
    return f"""'"', {field.name}, '"'"""


def _json_string_sql(field: Field) -> str:
    return (
        _quote_field_sql(field)
        if field.escaped
        else f"btrim(to_json(array({field.name})), '[]')"
    )
