"""Reports on usage by owner and stale tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    zeroifnull,
)

from catalog_press.functions.days import parse_timestamp_date
from catalog_press.functions.engines import known_size, total_bytes
from catalog_press.functions.text import null_if_empty
from catalog_press.operators.skew import lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots


def find_stale_tables(tables: DataFrame, day: str, max_idle_days: int) -> DataFrame:
    """Return tables whose latest parseable create or update time is more than ``max_idle_days`` before ``day``."""
    modified_date = greatest(
        parse_timestamp_date("create_time"), parse_timestamp_date("update_time")
    )
    table_stats = (
        tables.filter("gdid IS NOT NULL")
        .groupBy("gdid")
        .agg(
            F.max(modified_date).alias("last_touched"),
            F.max(known_size()).alias("size_bytes"),
        )
    )
    idle_days = datediff(lit(day).cast("date"), "last_touched").alias("idle_days")
    return table_stats.select("gdid", "last_touched", idle_days, "size_bytes").filter(
        col("idle_days") > max_idle_days
    )


def summarize_usage_by_owner(snapshots: Snapshots) -> DataFrame:
    """Aggregate tables, columns and bytes by owner for a single day's snapshots, counting each table once.

    Tables without an owner inherit the database owner. Tables with neither are reported under a null owner.
    """
    database_keys = ["db_engine", "db_name"]
    owner = F.min(null_if_empty("owner_name"))
    database_owners = snapshots.databases.groupBy(*database_keys).agg(
        owner.alias("database_owner")
    )
    tables = (
        lookup_join(
            snapshots.tables.filter("gdid IS NOT NULL"),
            database_owners,
            database_keys,
            "left",
        )
        .groupBy("gdid")
        .agg(
            owner.alias("own"),
            F.min("database_owner").alias("inherited"),
            F.max(known_size()).alias("size_bytes"),
        )
    )
    column_counts = snapshots.columns.groupBy("table_gdid").agg(
        count_distinct("column_name").alias("width")
    )
    return (
        tables.join(
            column_counts, tables["gdid"] == column_counts["table_gdid"], "left"
        )
        .groupBy(coalesce("own", "inherited").alias("owner_name"))
        .agg(
            count("*").alias("table_count"),
            expr("count_if(own IS NULL AND inherited IS NOT NULL) AS inherited_tables"),
            zeroifnull(F.sum("width")).alias("column_count"),
            zeroifnull(total_bytes("size_bytes")).alias("total_bytes"),
        )
    )


def stale_tables(
    spark: SparkSession, source: Source, day: str = REPORT_DAY, max_idle_days: int = 90
) -> DataFrame:
    """Report stale tables and the storage that archiving them would reclaim."""
    return find_stale_tables(
        open_snapshots(spark, source).on(day).tables, day, max_idle_days
    )


def owner_portfolio(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report the table count, column count and storage attributed to each owner."""
    return summarize_usage_by_owner(open_snapshots(spark, source).on(day))
