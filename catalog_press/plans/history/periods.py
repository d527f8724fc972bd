"""Build SCD Type 2 table history and detect gaps in resource snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from catalog_press.operators.calendar import Calendar
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import create_work_folder

TRACKED_FIELDS = ("owner_name", "status", "category", "table_comment")


def build_validity_periods(tables: DataFrame) -> DataFrame:
    """Return one row per table and period of consecutive snapshot days with unchanged ``TRACKED_FIELDS``.

    A snapshot without the table closes the period. ``valid_to`` is the first snapshot day after the period, or
    null if it is still open. Conflicting rows for a table and day are deduplicated by taking the max state.
    """
    calendar = Calendar.of(tables)
    daily_states = (
        calendar.numbered(tables.filter("gdid IS NOT NULL"))
        .groupBy("gdid", "day_no")
        .agg(F.max(struct(*TRACKED_FIELDS)).alias("state"))
    )
    history_window = Window.partitionBy("gdid").orderBy("day_no")
    is_same_period = (lag("day_no").over(history_window) == col("day_no") - 1) & (
        lag("state").over(history_window) == col("state")
    )
    periods = (
        daily_states.withColumn("starts", when(is_same_period, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(history_window).cast("int"))
        .groupBy("gdid", "version_no", "state")
        .agg(
            calendar.day(F.min("day_no")).alias("valid_from"),
            calendar.day(F.max("day_no") + 1).alias("valid_to"),
        )
    )
    return periods.select("gdid", "valid_from", "valid_to", "version_no", "state.*")


def find_gaps(snapshots: Snapshots) -> DataFrame:
    """Return one row each time a resource reappears after being absent from one or more snapshots."""
    resource_days = snapshots.pooled(lambda _, rows: rows.select("gdid", "p_day"))
    calendar = Calendar.of(resource_days)
    # Appearances and disappearances alternate, so the event before a reappearance marks the start of the gap.
    gap_start_day_no = lag("day_no").over(
        Window.partitionBy("gdid", "resource_type").orderBy("day_no")
    )
    presence_changes = calendar.turns(
        resource_days.filter("gdid IS NOT NULL")
    ).withColumn("vanished_no", gap_start_day_no)
    return presence_changes.filter("appeared AND vanished_no IS NOT NULL").select(
        "resource_type",
        "gdid",
        calendar.day(col("vanished_no") - 1).alias("last_seen"),
        calendar.day("day_no").alias("seen_again"),
        expr("day_no - vanished_no AS missing_days"),
    )


def table_history(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write the validity periods of each table's owner, status, category and description."""
    periods = build_validity_periods(open_snapshots(spark, source).tables)
    history = VersionedTable(
        spark,
        location or create_work_folder(spark, "table_history").path,
        periods.schema,
    )
    history.replace(periods)
    return history.read()


def snapshot_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return resources that disappear and reappear, which suggests a collection failure rather than a real drop."""
    return find_gaps(open_snapshots(spark, source))
