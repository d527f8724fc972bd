"""Compare MySQL tables with their Hive mirrors, matched by database and table name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from catalog_press.functions.text import ascii_lower
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.snapshots import Source, open_snapshots

_MIRROR_KEY = ["p_day", "db_name", "table_name"]


def compare_mirrors(columns_df: DataFrame) -> DataFrame:
    """Return columns present in only one engine, per day and mirrored table, ignoring ASCII case in names.

    Hive-only partition columns are expected and are excluded.
    """
    valid_df = columns_df.filter("db_engine IN ('mysql', 'hive')").dropna(
        subset=[*_MIRROR_KEY, "column_name"]
    )
    in_hive, in_mysql = (
        bool_or(col("db_engine") == engine).alias(f"in_{engine}")
        for engine in ("hive", "mysql")
    )
    mirror_keys_df = (
        valid_df.groupBy(*_MIRROR_KEY)
        .agg(in_hive, in_mysql)
        .filter("in_hive AND in_mysql")
        .select(*_MIRROR_KEY)
    )
    comparison_df = (
        lookup_join(valid_df, mirror_keys_df, _MIRROR_KEY, "left_semi")
        .groupBy(*_MIRROR_KEY, ascii_lower("column_name").alias("column_name"))
        .agg(
            in_hive,
            in_mysql,
            expr(
                "bool_or(db_engine = 'hive' AND is_partition_column <=> 1) AS is_expected"
            ),
            F.min("column_type").alias("column_type"),
        )
    )
    return comparison_df.filter("in_hive != in_mysql AND NOT is_expected").selectExpr(
        *_MIRROR_KEY,
        "column_name",
        "if(in_hive, 'hive', 'mysql') AS only_in",
        "column_type",
    )


def mirror_schema_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report columns present in a MySQL table or its Hive mirror, but not both."""
    return compare_mirrors(open_snapshots(spark, source).columns)
