"""Reports on table partition layouts and shard groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    count_distinct,
    regexp_extract,
    zeroifnull,
)

from catalog_press.functions.engines import ordinal, total_bytes
from catalog_press.functions.fingerprints import set_fingerprint
from catalog_press.operators.ordered import collect_in_order
from catalog_press.operators.skew import lookup_join
from catalog_press.plans.capacity.sizes import get_table_sizes
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots

_SHARD_NAME_PATTERN = r"(?s)\A(.+)_[0-9]+\z"


def summarize_layouts(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Aggregate table count and total bytes by partition layout for a single day's snapshot.

    A layout is a table's partition column names, ordered by ordinal position and joined with ``/``.
    Unpartitioned tables have an empty string as their layout.
    """
    partition_keys = (
        columns.filter(
            "is_partition_column = 1 AND table_gdid IS NOT NULL AND column_name IS NOT NULL"
        )
        .groupBy("table_gdid", "column_name")
        .agg(F.min(ordinal()).alias("ordinal"))
        .selectExpr(
            "table_gdid AS gdid",
            "ordinal IS NULL AS comes_last",
            "ordinal",
            "column_name",
        )
    )
    layouts = collect_in_order(
        partition_keys,
        ["gdid"],
        {"layout": lambda entries: concat_ws("/", entries["column_name"])},
        splice=lambda chunks: concat_ws("/", chunks),
    )
    return (
        get_table_sizes(tables)
        .join(layouts, "gdid", "left")
        .fillna({"layout": ""})
        .groupBy("layout")
        .agg(
            count("*").alias("table_count"),
            zeroifnull(total_bytes("size_bytes")).alias("total_bytes"),
        )
    )


def summarize_shard_groups(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Summarize groups of two or more ``<stem>_<digits>`` tables by database and stem for a single day's snapshot.

    A ``schema_count`` above 1 indicates schema drift: the shards differ in their column names or types.
    """
    group_keys = ["db_engine", "db_name", "stem"]
    shard_rows = tables.withColumn(
        "stem", regexp_extract("table_name", _SHARD_NAME_PATTERN, 1)
    ).filter("stem != ''")
    column_types = columns.selectExpr(
        "table_gdid AS gdid", "column_name", "column_type"
    )
    schemas = (
        lookup_join(
            column_types, shard_rows.select("gdid").distinct(), ["gdid"], "left_semi"
        )
        .distinct()
        .groupBy("gdid")
        .agg(set_fingerprint("column_name", "column_type").alias("schema"))
    )
    return (
        get_table_sizes(shard_rows, *group_keys)
        .join(schemas, "gdid", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("shard_count"),
            count_distinct("schema").alias("schema_count"),
            zeroifnull(total_bytes("size_bytes")).alias("total_bytes"),
        )
        .filter("shard_count >= 2")
    )


def partition_layouts(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report the table count and total size for each partition layout in use."""
    snapshots = open_snapshots(spark, source).on(day)
    return summarize_layouts(snapshots.tables, snapshots.columns)


def shard_groups(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Group numbered shards into logical tables and report their total size and distinct schema count."""
    snapshots = open_snapshots(spark, source).on(day)
    return summarize_shard_groups(snapshots.tables, snapshots.columns)
