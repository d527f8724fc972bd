"""Select the engine-specific table size and column position fields for Hive and MySQL."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# Source fields for table size in bytes and column ordinal position, by engine.
SIZE_FIELDS = {"hive": "total_size", "mysql": "data_length"}
ORDINAL_FIELDS = {"hive": "column_index", "mysql": "ordinal_position"}


def engine_specific_field(field_by_engine: Mapping[str, str]) -> Column:
    """Select the field mapped to the row's ``db_engine``, or null if no engine name matches exactly."""
    branches = " ".join(
        f"WHEN '{engine}' THEN {field}" for engine, field in field_by_engine.items()
    )
    return expr(f"CASE db_engine {branches} END")


def ordinal() -> Column:
    """Return a column's ordinal position as reported by its engine."""
    return engine_specific_field(ORDINAL_FIELDS)


def reported_size() -> Column:
    """Return a table's size in bytes as reported by its engine, including the -1 sentinel for "not measured"."""
    return engine_specific_field(SIZE_FIELDS)


def known_size() -> Column:
    """Return a table's size in bytes, or null if it was not measured."""
    size = reported_size()
    return when(size >= 0, size)


def total_bytes(size_col: str) -> Column:
    """Sum sizes as an exact decimal, since the total can exceed 64 bits. Return null if all sizes are null."""
    return F.sum(col(size_col).cast("decimal(38,0)"))
