"""Table size totals and distributions. Tables with multiple rows are deduplicated, keeping the maximum size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from catalog_press.functions.engines import known_size, total_bytes
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots

PERCENTILES = (50, 90, 99)

# A KLL sketch of this size has a rank error of about 0.04% and only returns values present in the input.
_KLL_SIZE = 8192


def get_table_sizes(tables: DataFrame, *group_keys: str) -> DataFrame:
    """Return the maximum ``size_bytes`` per table and ``group_keys``, or null if no row has a known size."""
    return (
        tables.filter("gdid IS NOT NULL")
        .groupBy("gdid", *group_keys)
        .agg(F.max(known_size()).alias("size_bytes"))
    )


def get_known_table_sizes(tables: DataFrame, *group_keys: str) -> DataFrame:
    """Like ``get_table_sizes``, but exclude tables of unknown size."""
    return get_table_sizes(tables.filter(isnotnull(known_size())), *group_keys)


def roll_up_storage(tables: DataFrame) -> DataFrame:
    """Roll up daily table counts and bytes at the ``database``, ``engine`` and ``all`` scopes."""
    levels = ["p_day", "db_engine", "db_name"]
    scope = (
        when(grouping("db_engine") == 1, "all")
        .when(grouping("db_name") == 1, "engine")
        .otherwise("database")
    )
    measures = {
        "table_count": count("*"),
        "sized_tables": count("size_bytes"),
        "total_bytes": total_bytes("size_bytes"),
        "largest_bytes": F.max("size_bytes"),
    }
    groups = get_table_sizes(tables, *levels).groupingSets(
        [levels, levels[:2], levels[:1]], *levels
    )
    totals = groups.agg(
        scope.alias("scope"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return totals.select("p_day", "scope", "db_engine", "db_name", *measures)


def rank_tables_by_size(tables: DataFrame, top: int) -> DataFrame:
    """Return each database's ``top`` largest tables and their share of its bytes for a single day's snapshot."""
    sizes = get_known_table_sizes(tables, "db_engine", "db_name").withColumn(
        "database", struct("db_engine", "db_name")
    )
    totals = sizes.groupBy("database").agg(
        total_bytes("size_bytes").cast("double").alias("database_bytes")
    )
    # Spark also applies the rank filter before the shuffle, so each task emits at most ``top`` rows per database.
    size_rank = row_number().over(
        Window.partitionBy("database").orderBy(desc("size_bytes"), "gdid")
    )
    top_tables = sizes.withColumn("size_rank", size_rank).filter(
        col("size_rank") <= top
    )
    db_share = try_divide("size_bytes", "database_bytes").alias("db_share")
    return top_tables.join(totals, "database").select(
        "db_engine", "db_name", "size_rank", "gdid", "size_bytes", db_share
    )


def estimate_size_percentiles(tables: DataFrame) -> DataFrame:
    """Estimate the size ``PERCENTILES`` per day and engine, with an exact count of tables of known size."""
    sketches = (
        get_known_table_sizes(tables, "p_day", "db_engine")
        .groupBy("p_day", "db_engine")
        .agg(
            count("*").alias("table_count"),
            kll_sketch_agg_bigint("size_bytes", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{rank}_bytes": kll_sketch_get_quantile_bigint("sketch", lit(rank / 100))
        for rank in PERCENTILES
    }
    return sketches.withColumns(estimates).drop("sketch")


def storage_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily storage usage per database, per engine and overall."""
    return roll_up_storage(open_snapshots(spark, source).tables)


def largest_tables(
    spark: SparkSession, source: Source, day: str = REPORT_DAY, top: int = 10
) -> DataFrame:
    """Report the largest tables in each database and their share of its storage."""
    return rank_tables_by_size(open_snapshots(spark, source).on(day).tables, top)


def approx_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Report the approximate median and upper percentiles of table size per engine and day."""
    return estimate_size_percentiles(open_snapshots(spark, source).tables)
