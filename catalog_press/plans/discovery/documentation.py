"""Documentation coverage metrics and suggestions for missing column comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_distinct, expr

from catalog_press.functions.text import is_description
from catalog_press.operators.skew import HotKeys
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.schemas import COLUMN, TABLE
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots


def measure_coverage(snapshots: Snapshots) -> DataFrame:
    """Count distinct tables and columns per day and database, with the number and share documented in any row."""
    group_keys = ["p_day", "db_engine", "db_name"]
    resources = snapshots.pooled(
        lambda kind, df: df.select(
            *group_keys, "gdid", is_description(kind.comment_field).alias("described")
        ),
        kinds=(TABLE, COLUMN),
    )
    return (
        resources.filter("gdid IS NOT NULL")
        .groupBy("gdid", "resource_type", *group_keys)
        .agg(bool_or("described").alias("described"))
        .groupBy(*group_keys)
        .agg(
            expr("count_if(resource_type = 'table') AS table_count"),
            expr("count_if(resource_type = 'table' AND described) AS described_tables"),
            expr("count_if(resource_type = 'column') AS column_count"),
            expr(
                "count_if(resource_type = 'column' AND described) AS described_columns"
            ),
            expr("count_if(described) / count(*) AS coverage"),
        )
    )


def suggest_comments(columns: DataFrame) -> DataFrame:
    """For each undocumented column in a single day's snapshot, suggest the most common comment for its name.

    ``support`` is the number of tables using that comment. With no match, it is 0 and ``suggestion`` is null.
    """
    column_keys = ["table_gdid", "column_name"]
    valid_columns = columns.dropna(subset=column_keys).withColumn(
        "described", is_description("column_comment")
    )
    undocumented = (
        valid_columns.groupBy(*column_keys)
        .agg(bool_or("described").alias("described"))
        .filter("NOT described")
    )
    top_comments = (
        valid_columns.filter("described")
        .groupBy("column_name", "column_comment")
        .agg(count_distinct("table_gdid").alias("tables"))
        .groupBy("column_name")
        .agg(
            expr("min(struct(-tables, column_comment)).column_comment AS suggestion"),
            F.max("tables").alias("support"),
        )
    )
    suggestions = HotKeys.find(valid_columns, ["column_name"]).join(
        undocumented, top_comments, "left"
    )
    return suggestions.select(*column_keys, "suggestion", "support").fillna(
        {"support": 0}
    )


def documentation_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report table and column documentation coverage per database and day."""
    return measure_coverage(open_snapshots(spark, source))


def suggest_column_comments(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Suggest a comment for each undocumented column based on other columns with the same name."""
    return suggest_comments(open_snapshots(spark, source).on(day).columns)
