"""Detect schema drift between consecutive snapshot days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, expr, inline, struct, when

from catalog_press.functions.engines import ordinal
from catalog_press.operators.calendar import Calendar
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.snapshots import Source, open_snapshots

_COLUMN_KEY = ["table_gdid", "column_name"]

# Maps each change type to the property it compares, for columns present in both snapshots.
_PROPERTY_CHANGES = {
    "retyped": "column_type",
    "moved": "ordinal",
    "repartitioned": "flag",
}


def detect_column_changes(columns: DataFrame) -> DataFrame:
    """Return columns ``added``, ``dropped``, ``retyped``, ``moved`` or ``repartitioned``, with old and new values.

    Adding or dropping an entire table is not schema drift, so its columns are excluded for that day.
    """
    calendar = Calendar.of(columns)
    valid_columns = columns.dropna(subset=_COLUMN_KEY)
    table_presence_changes = calendar.turns(
        valid_columns.select("table_gdid", "p_day")
    ).drop("appeared")
    transitions = lookup_join(
        _find_column_transitions(valid_columns, calendar),
        table_presence_changes,
        ["table_gdid", "day_no"],
        "left_anti",
    )

    in_both_snapshots = "old IS NOT NULL AND new IS NOT NULL"
    candidates = array(
        _build_change_struct("added", "column_type", "old IS NULL"),
        _build_change_struct("dropped", "column_type", "new IS NULL"),
        *(
            _build_change_struct(
                change_type,
                field,
                f"{in_both_snapshots} AND old.{field} IS DISTINCT FROM new.{field}",
            )
            for change_type, field in _PROPERTY_CHANGES.items()
        ),
    )
    changes = transitions.select(
        calendar.day("day_no").alias("p_day"), *_COLUMN_KEY, inline(candidates)
    )
    return changes.filter("applies").drop("applies")


def detect_column_renames(columns: DataFrame) -> DataFrame:
    """Infer a rename when a table drops exactly one column and adds exactly one with the same position and type."""
    calendar = Calendar.of(columns)
    transitions = _find_column_transitions(columns.dropna(subset=_COLUMN_KEY), calendar)
    added_or_dropped = transitions.filter("old IS NULL OR new IS NULL").selectExpr(
        "table_gdid",
        "day_no",
        "coalesce(old, new).ordinal AS ordinal",
        "coalesce(old, new).column_type AS column_type",
        "if(new IS NULL, column_name, NULL) AS old_name",
        "if(old IS NULL, column_name, NULL) AS new_name",
    )
    rename_candidates = (
        added_or_dropped.dropna(subset=["ordinal", "column_type"])
        .groupBy("table_gdid", "day_no", "ordinal", "column_type")
        .agg(
            F.min("old_name").alias("old_name"),
            F.min("new_name").alias("new_name"),
            expr("count(old_name) = 1 AND count(new_name) = 1 AS is_unambiguous"),
        )
    )
    return rename_candidates.filter("is_unambiguous").select(
        calendar.day("day_no").alias("p_day"),
        "table_gdid",
        "old_name",
        "new_name",
        "ordinal",
        "column_type",
    )


def schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return every column added, dropped, retyped, moved or repartitioned between consecutive snapshots."""
    return detect_column_changes(open_snapshots(spark, source).columns)


def renamed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return column renames, inferred by matching dropped and added columns on position and type."""
    return detect_column_renames(open_snapshots(spark, source).columns)


def _find_column_transitions(columns: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``old`` and ``new`` properties per changed column and day, with null where the column is absent."""
    partition_flag = expr("if(is_partition_column = 1, 1, 0) AS flag")
    rows = columns.select(
        *_COLUMN_KEY, "column_type", ordinal().alias("ordinal"), partition_flag, "p_day"
    )

    def aggregate_properties(side: str) -> Column:
        is_present = col(side)
        return when(
            bool_or(is_present),
            struct(
                F.min(when(is_present, col("column_type"))).alias("column_type"),
                F.min(when(is_present, col("ordinal"))).alias("ordinal"),
                F.max(when(is_present, col("flag"))).alias("flag"),
            ),
        )

    grouped_diffs = calendar.differences(rows, _COLUMN_KEY).groupBy(
        *_COLUMN_KEY, "day_no"
    )
    return grouped_diffs.agg(
        aggregate_properties("before").alias("old"),
        aggregate_properties("after").alias("new"),
    )


def _build_change_struct(change_type: str, field: str, condition: str) -> Column:
    return expr(
        f"struct('{change_type}' AS change_type, string(old.{field}) AS old_value,"
        f" string(new.{field}) AS new_value, {condition} AS applies)"
    )
