"""Check referential integrity and consistency between columns and their parent tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    isnull,
    struct,
)

from catalog_press.operators.skew import lookup_join
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

DENORMALIZED_FIELDS = ["db_engine", "db_name", "table_name"]


def find_orphans(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each day's unmatched ``table_gdid`` values, with the previous and next day the table exists."""
    table_days_df = tables_df.groupBy(col("gdid").alias("table_gdid")).agg(
        collect_set("p_day").alias("listed_days")
    )
    counts_df = columns_df.groupBy("p_day", "table_gdid").agg(
        count("*").alias("column_rows")
    )
    day = col("p_day")
    orphans_df = counts_df.join(table_days_df, "table_gdid", "left").filter(
        "array_contains(listed_days, p_day) IS NOT TRUE"
    )
    return orphans_df.select(
        "p_day",
        "table_gdid",
        "column_rows",
        array_max(F.filter("listed_days", lambda table_day: table_day < day)).alias(
            "last_listed"
        ),
        array_min(F.filter("listed_days", lambda table_day: table_day > day)).alias(
            "next_listed"
        ),
    )


def find_parent_conflicts(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return column values of ``DENORMALIZED_FIELDS`` that match no parent row, per day and existing table."""
    table_key = ["p_day", "table_gdid"]
    field_key = [*table_key, "field_name"]
    parents_df = tables_df.withColumnRenamed("gdid", "table_gdid").select(
        *table_key, *DENORMALIZED_FIELDS
    )
    # Nearly all columns match a parent row on every field, so unpivot only the unmatched ones.
    join_key = struct(*table_key, *DENORMALIZED_FIELDS).alias("claim")
    counts_df = columns_df.groupBy(join_key).agg(count("*").alias("column_rows"))
    unmatched_df = counts_df.join(
        parents_df.select(join_key).distinct(), "claim", "left_anti"
    )
    candidates_df = store(unmatched_df.select("claim.*", "column_rows")).rows
    parents_df = lookup_join(
        parents_df, candidates_df.select(*table_key).distinct(), table_key, "left_semi"
    )

    table_values_df = parents_df.unpivot(
        table_key, DENORMALIZED_FIELDS, "field_name", "value"
    )
    column_values_df = candidates_df.unpivot(
        [*table_key, "column_rows"], DENORMALIZED_FIELDS, "field_name", "value"
    )
    conflicts_df = (
        column_values_df.unionByName(table_values_df, allowMissingColumns=True)
        .groupBy(*field_key, col("value").alias("column_value"))
        .agg(
            F.sum("column_rows").alias("column_rows"),
            bool_or(isnull("column_rows")).alias("table_has_it"),
        )
        .filter("NOT table_has_it")
    )
    min_values_df = (
        parents_df.groupBy(*table_key)
        .agg(*(F.min(name).alias(name) for name in DENORMALIZED_FIELDS))
        .unpivot(table_key, DENORMALIZED_FIELDS, "field_name", "table_value")
    )
    return lookup_join(conflicts_df, min_values_df, field_key).select(
        *field_key, "column_value", "table_value", "column_rows"
    )


def orphan_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report columns whose parent table is missing from the same day's snapshot."""
    snapshots = open_snapshots(spark, source)
    return find_orphans(snapshots.tables, snapshots.columns)


def parent_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report columns whose engine, database or table name conflicts with their parent table."""
    snapshots = open_snapshots(spark, source)
    return find_parent_conflicts(snapshots.tables, snapshots.columns)
