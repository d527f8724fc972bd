"""Usage and type statistics for column names."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, inline, struct, trim

from catalog_press.functions.text import ascii_lower, null_if_empty
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots


def build_column_dictionary(columns: DataFrame) -> DataFrame:
    """Compute table, database and type counts and the most common type per engine and column name.

    Expects a single day's snapshot. Names and types are trimmed and ASCII-lowercased before comparison.
    """
    normalized = columns.select(
        struct("db_engine", _normalize_field("column_name").alias("column_name")).alias(
            "entry"
        ),
        _normalize_field("column_type").alias("column_type"),
        "table_gdid",
        "db_name",
    ).filter("table_gdid IS NOT NULL AND entry.column_name IS NOT NULL")
    usage_counts = normalized.groupBy("entry").agg(
        count_distinct("table_gdid").alias("table_count"),
        count_distinct("db_name").alias("db_count"),
    )
    type_stats = (
        normalized.filter("column_type IS NOT NULL")
        .groupBy("entry", "column_type")
        .agg(count_distinct("table_gdid").alias("tables"))
        .groupBy("entry")
        .agg(
            count("*").alias("type_count"),
            expr("min_by(column_type, struct(-tables, column_type)) AS usual_type"),
            F.max("tables").alias("usual_type_tables"),
        )
    )
    entries = usage_counts.join(type_stats, "entry", "left").fillna(
        0, ["type_count", "usual_type_tables"]
    )
    return entries.select(
        "entry.*",
        "table_count",
        "db_count",
        "type_count",
        "usual_type",
        "usual_type_tables",
    )


def estimate_common_names(columns: DataFrame, min_share: float) -> DataFrame:
    """Return all names in at least ``min_share`` of each day's named rows, and none below 90% of that threshold.

    A fixed-size frequent-items sketch avoids shuffling all the rare names. With m counters it
    overestimates by at most 3.5 / m of the rows and never underestimates.
    """
    num_counters = math.ceil(3.5 / (min_share / 10))
    top_k = math.ceil(1 / (0.9 * min_share))
    daily_top_names = (
        columns.filter("column_name IS NOT NULL")
        .groupBy("p_day")
        .agg(
            count("*").alias("day_rows"),
            expr(f"approx_top_k(column_name, {top_k}, {num_counters}) AS leaders"),
        )
    )
    names = daily_top_names.select(
        "p_day", inline("leaders").alias("column_name", "estimated_rows"), "day_rows"
    )
    return names.filter(col("estimated_rows") / col("day_rows") >= min_share)


def column_dictionary(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Build a dictionary of column names per engine to help identify inconsistent types."""
    return build_column_dictionary(open_snapshots(spark, source).on(day).columns)


def approx_common_column_names(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Report each day's most frequent column names as candidates for naming standards and stop words."""
    return estimate_common_names(open_snapshots(spark, source).columns, min_share)


def _normalize_field(field: str) -> Column:
    return ascii_lower(null_if_empty(trim(field)))
