"""Normalize source columns of any primitive type to their published string format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from catalog_press.functions.engines import ORDINAL_FIELDS, ordinal, reported_size
from catalog_press.functions.text import NULL_TEXT, fill_null_text
from catalog_press.sources.schemas import TABLE

_UNSUPPORTED_TEXT_TYPES = (
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
    UserDefinedType,
)


def check_fields(df: DataFrame, fields: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any fields that are missing or cannot be published as strings."""
    data_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in fields if name not in data_types]:
        raise ValueError(f"The input lacks required fields: {', '.join(missing)}")
    if unsupported := [
        name for name in fields if isinstance(data_types[name], _UNSUPPORTED_TEXT_TYPES)
    ]:
        details = ", ".join(
            f"{name} ({data_types[name].simpleString()})" for name in unsupported
        )
        raise ValueError(
            f"Binary and nested fields cannot be published as text: {details}"
        )


def normalize_text(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast ``fields`` to strings and replace nulls with the string ``NULL``. Other fields are unchanged."""
    check_fields(df, fields)
    return df.withColumns(
        {name: expr(_to_text_sql(df.schema[name])) for name in fields}
    )


def select_table_attributes(tables: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select a table document's source fields as strings, along with the day and any ``keep`` fields."""
    return normalize_text(tables, TABLE.fields).select(*TABLE.schema.names, *keep)


def with_space_used(attributes: DataFrame) -> DataFrame:
    """Add ``space_used``, the size reported by the table's engine, without unit conversion."""
    return attributes.withColumn("space_used", fill_null_text(reported_size()))


def with_column_ordinal(columns: DataFrame) -> DataFrame:
    """Add ``col_index``, the ordinal position reported by the column's engine, as a string.

    The engine's index base is preserved. Its ordinal field is required only if the input has rows for that engine.
    """
    columns = normalize_text(columns, ["db_engine"])
    for engine, field in ORDINAL_FIELDS.items():
        if (
            field not in columns.columns
            and columns.filter(col("db_engine") == engine).isEmpty()
        ):
            columns = columns.withColumn(field, lit(None))
    return normalize_text(columns, list(ORDINAL_FIELDS.values())).withColumn(
        "col_index", fill_null_text(ordinal())
    )


def with_category_tags(df: DataFrame) -> DataFrame:
    """Add ``tags`` in its published form: a single-element array of the category, never split on commas."""
    return normalize_text(df, ["category"]).withColumn("tags", array("category"))


def _to_text_sql(field: StructField) -> str:
    text_sql = f"CAST(`{field.name}` AS STRING)"
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        # Consumers expect the JDBC timestamp format, which always includes fractional seconds.
        text_sql = (
            f"if(contains({text_sql}, '.'), {text_sql}, concat({text_sql}, '.0'))"
        )
    return f"coalesce({text_sql}, '{NULL_TEXT}')"
