"""Compare actual counts with declared counts and with the previous day's volumes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lead,
    lit,
    when,
    zeroifnull,
)

from catalog_press.operators.calendar import Calendar
from catalog_press.sources.schemas import COLUMN, TABLE
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots


def audit_column_counts(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the tables that fail a column count check, per day.

    The verdict is ``no_columns``, ``undeclared``, ``mismatch`` if the declared count differs from the
    number of distinct names, or ``extra_rows`` if there are more column rows than names.
    """
    tables_with_id = tables.filter("gdid IS NOT NULL")
    declared = tables_with_id.groupBy("p_day", "gdid").agg(
        F.max("table_cols").alias("declared_count")
    )
    actual = columns.groupBy("p_day", col("table_gdid").alias("gdid")).agg(
        count_distinct("column_name").alias("actual_count"),
        count("*").alias("column_rows"),
    )
    verdict = (
        when(col("column_rows") == 0, "no_columns")
        .when(isnull("declared_count"), "undeclared")
        .when(col("declared_count") != col("actual_count"), "mismatch")
        .when(col("column_rows") > col("actual_count"), "extra_rows")
    )
    comparison = declared.join(actual, ["p_day", "gdid"], "left").fillna(
        0, ["actual_count", "column_rows"]
    )
    return comparison.withColumn("verdict", verdict).filter("verdict IS NOT NULL")


def audit_table_counts(databases: DataFrame, tables: DataFrame) -> DataFrame:
    """Compare declared and actual table counts per day for every database in either input.

    The verdict is ``unlisted``, ``undeclared``, ``mismatch`` or ``match``.
    """
    group_keys = ["p_day", "db_engine", "db_name"]
    declared = databases.select(
        *group_keys, "table_number", lit(True).alias("is_listed")
    )
    actual = tables.groupBy(*group_keys).agg(count_distinct("gdid").alias("tables"))
    comparison = (
        declared.unionByName(actual, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("table_number").alias("declared_count"),
            zeroifnull(F.max("tables")).alias("actual_count"),
            count("is_listed").alias("listings"),
        )
    )
    verdict = (
        when(col("listings") == 0, "unlisted")
        .when(isnull("declared_count"), "undeclared")
        .when(col("declared_count") != col("actual_count"), "mismatch")
        .otherwise("match")
    )
    return comparison.select(
        *group_keys, "declared_count", "actual_count", verdict.alias("verdict")
    )


def detect_volume_anomalies(snapshots: Snapshots) -> DataFrame:
    """Flag day-over-day row count anomalies per source table and database.

    The alert is ``missing`` (no rows), ``drop`` (under half the previous count) or ``surge`` (at least double).
    """
    group_keys = ["source_table", "db_engine", "db_name"]
    source_rows = snapshots.pooled(
        lambda kind, df: df.withColumn("source_table", lit(kind.source_table)).select(
            *group_keys, "p_day"
        ),
        kinds=(TABLE, COLUMN),
    )
    calendar = Calendar.of(source_rows)
    counts = calendar.numbered(
        source_rows.groupBy(*group_keys, "p_day").agg(
            count("*").alias("previous_count")
        )
    )

    # Use lead rather than lag so that days with no rows are also detected.
    day_window = Window.partitionBy(*group_keys).orderBy("day_no")
    next_day_no = col("day_no") + 1
    next_count = when(
        lead("day_no").over(day_window) == next_day_no,
        lead("previous_count").over(day_window),
    )
    comparison = counts.withColumns(
        {"p_day": calendar.day(next_day_no), "row_count": next_count.otherwise(0)}
    )
    alert = (
        when(col("row_count") == 0, "missing")
        .when(col("row_count") * 2 < col("previous_count"), "drop")
        .when(col("row_count") >= col("previous_count") * 2, "surge")
    )
    return comparison.select(
        "source_table",
        "p_day",
        "db_engine",
        "db_name",
        "previous_count",
        "row_count",
        alert.alias("alert"),
    ).dropna(subset=["p_day", "alert"])


def column_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report tables whose declared column count is inconsistent with their column rows."""
    snapshots = open_snapshots(spark, source)
    return audit_column_counts(snapshots.tables, snapshots.columns)


def table_count_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each database's declared and actual table counts."""
    snapshots = open_snapshots(spark, source)
    return audit_table_counts(snapshots.databases, snapshots.tables)


def delivery_volume_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Report databases whose table or column rows are missing, fell below half or at least doubled day over day."""
    return detect_volume_anomalies(open_snapshots(spark, source))
