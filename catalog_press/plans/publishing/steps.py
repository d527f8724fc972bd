"""Expose the intermediate result of each step of the daily job, for debugging published documents."""

from pyspark.sql import DataFrame, SparkSession

from catalog_press.operators import attributes, documents, nesting
from catalog_press.settings import REPORT_DAY
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.schemas import COLUMN, DATABASE, TABLE
from catalog_press.sources.snapshots import (
    Snapshots,
    Source,
    filter_day,
    open_snapshots,
    with_run_day,
)


def scan_databases(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the day's raw database rows."""
    return (
        open_snapshots(spark, source).on(day).databases.select(*DATABASE.schema.names)
    )


def scan_tables(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the day's raw table rows."""
    return open_snapshots(spark, source).on(day).tables.select(*TABLE.schema.names)


def scan_columns(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the day's raw column rows."""
    return open_snapshots(spark, source).on(day).columns.select(*COLUMN.schema.names)


def resources_of_day(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the type, ID and name of every input row for the day's run."""
    return filter_day(_select_resource_identifiers(open_snapshots(spark, source)), day)


def stamped_resources(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return all days' rows with their ``source_day`` and with ``p_day`` set to the run day, as in carry-forward."""
    return with_run_day(
        _select_resource_identifiers(open_snapshots(spark, source)).withColumnRenamed(
            "p_day", "source_day"
        ),
        day,
    )


def columns_as_text(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the day's column rows with every field normalized to its published string form."""
    return attributes.normalize_text(scan_columns(spark, source, day), COLUMN.fields)


def tables_as_text(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the day's table rows with every field normalized to its published string form."""
    return attributes.select_table_attributes(scan_tables(spark, source, day))


def column_positions(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each column's published ordinal and the two source fields it is selected from."""
    columns = attributes.with_column_ordinal(scan_columns(spark, source, day))
    return columns.select(
        "gdid", "db_engine", "column_index", "ordinal_position", "col_index"
    )


def table_spaces(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each table's published size and the two source fields it is selected from."""
    tables = attributes.with_space_used(tables_as_text(spark, source, day))
    return tables.select("gdid", "db_engine", "total_size", "data_length", "space_used")


def resource_tags(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each resource's tag list for the day."""
    snapshots = open_snapshots(spark, source).on(day)
    return snapshots.pooled(
        lambda _, df: attributes.with_category_tags(df).select(
            "gdid", "category", "tags"
        )
    )


def described_columns(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Convert each column row to the descriptor used in its table's column and partition lists."""
    return nesting.build_column_descriptors(
        open_snapshots(spark, source).on(day).columns
    )


def column_lists(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each table's ordered array of columns."""
    return nesting.collect_columns(described_columns(spark, source, day)).select(
        "table_gdid", "columns"
    )


def partition_lists(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each table's ordered array of partition columns, empty if it has none."""
    return nesting.collect_columns(described_columns(spark, source, day)).select(
        "table_gdid", "partitions"
    )


def lists_as_json(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each table's column and partition lists as JSON strings."""
    return nesting.collect_columns_json(described_columns(spark, source, day))


def tables_with_lists(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Join each table row to its column and partition lists, which are null if it has no columns."""
    joined = nesting.attach_columns(
        tables_as_text(spark, source, day), lists_as_json(spark, source, day)
    )
    return joined.select("gdid", "table_name", *nesting.LIST_FIELDS)


def tables_with_default_lists(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return each table row with its column and partition lists as published, defaulting to empty lists."""
    return nesting.fill_missing_lists(tables_with_lists(spark, source, day))


def resource_headers(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the columns common to all of the day's resource rows, excluding the JSON document."""
    return unpublished_day(spark, source, day).drop("json_detail")


def unpublished_day(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the union of database, table and column rows that a run would publish, without writing it."""
    return documents.catalog_rows(open_snapshots(spark, source).on(day))


def written_day(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Write the day's partition directory of a trial table and read it back by path, without registering it."""
    return _create_trial_table_with_folder(spark, source, day).read_folder(day)


def registered_day(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Write and register the day's partition, then count the rows visible in the trial table by resource type."""
    table = _create_trial_table_with_folder(spark, source, day)
    table.register_days([day])
    return (
        table.read()
        .groupBy("p_day", "resource_type")
        .count()
        .withColumnRenamed("count", "row_count")
    )


def _select_resource_identifiers(snapshots: Snapshots) -> DataFrame:
    return snapshots.pooled(
        lambda kind, df: df.selectExpr("gdid", f"{kind.name_field} AS name", "p_day")
    )


def _create_trial_table_with_folder(
    spark: SparkSession, source: Source, day: str
) -> DayTable:
    table = DayTable.trial(spark, "resources")
    table.overwrite_day(unpublished_day(spark, source, day), day)
    return table
