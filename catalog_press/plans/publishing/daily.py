"""Daily job that publishes one day's databases, tables and columns as a partition of the resource table."""

from pyspark.sql import DataFrame, SparkSession

from catalog_press.functions.days import resolve_day
from catalog_press.operators.documents import (
    catalog_rows,
    build_column_rows,
    build_database_rows,
    table_rows,
)
from catalog_press.operators.nesting import collect_columns, build_column_descriptors
from catalog_press.settings import REPORT_DAY
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import releasing_intermediates


@releasing_intermediates()
def publish_day(
    snapshots: Snapshots, target: DayTable, day: str | None = None
) -> DataFrame:
    """Publish one day, today by default, and return its rows as read back from the table.

    The day and the input fields are validated before anything is written. Only this day's partition is
    overwritten, in full, so rerun the job to recover from an interruption or to pick up late-arriving rows.
    """
    day = resolve_day(target.spark, day)
    target.publish(catalog_rows(snapshots.on(day)), day)
    return target.read([day])


def daily_catalog(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    target: DayTable | None = None,
) -> DataFrame:
    """Publish a resource row with a JSON document for every database, table and column of a day."""
    return publish_day(
        open_snapshots(spark, source), target or DayTable.trial(spark, "resources"), day
    )


def database_documents(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Build the resource rows for a day's databases."""
    return build_database_rows(open_snapshots(spark, source).on(day).databases)


def table_documents(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Build the resource rows for a day's tables, with columns and partition columns nested in each document."""
    snapshots = open_snapshots(spark, source).on(day)
    return table_rows(snapshots.tables, snapshots.columns)


def column_documents(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Build the resource rows for a day's columns."""
    return build_column_rows(open_snapshots(spark, source).on(day).columns)


def table_column_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return arrays of columns and partition columns per table and day, for querying in SQL."""
    column_lists = collect_columns(
        build_column_descriptors(open_snapshots(spark, source).columns)
    )
    return column_lists.selectExpr(
        "p_day", "table_gdid", "columns AS column_list", "partitions AS partition_list"
    )
