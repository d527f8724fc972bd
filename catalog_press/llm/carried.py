"""Pass input columns through an operator in a struct to avoid name collisions with its working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct


def wrap_passthrough_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``rows`` in the ``carried`` struct and add the working columns."""
    return rows.select(
        struct("*").alias("carried"),
        *(col.alias(name) for name, col in working_cols.items())
    )


def unwrap_passthrough_columns(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Restore the passthrough columns and add the outputs, replacing any passthrough column with the same name."""
    remaining_outputs = {name.lower(): F.col(name) for name in output_cols}
    passthrough_names = rows.schema["carried"].dataType.fieldNames()
    restored = [
        remaining_outputs.pop(name.lower(), F.col("carried")[name].alias(name))
        for name in passthrough_names
    ]
    return rows.select(*restored, *remaining_outputs.values())


def sanitized_text() -> Column:
    """Sanitize ``text`` for Arrow's string functions: replace invalid UTF-8 and convert null to an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))
