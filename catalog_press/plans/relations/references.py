"""Infer a foreign key graph: a column named ``<table>_id`` references that table in the same database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    regexp_extract,
    when,
)

from catalog_press.functions.text import ascii_lower
from catalog_press.operators.graph import nearest_targets, page_rank
from catalog_press.operators.skew import HotKeys
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

_FOREIGN_KEY_SUFFIX = "_id"

# Groups of Hive and MySQL types that join without a cast, matched on the leading letters of the type name.
_KEY_TYPE_FAMILIES = {
    "integer": ("tinyint", "smallint", "mediumint", "int", "integer", "bigint"),
    "text": ("char", "varchar", "string", "text"),
}


def infer_reference_edges(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return distinct ``(src, column_name, dst)`` edges between tables in a daily snapshot, excluding self-loops."""
    join_keys = ["db_engine", "db_name", "column_name"]
    valid_tables_df = tables_df.filter("gdid IS NOT NULL")
    targets_df = valid_tables_df.withColumn(
        "column_name", concat("table_name", lit(_FOREIGN_KEY_SUFFIX))
    ).selectExpr("gdid AS dst", *join_keys)
    foreign_keys_df = columns_df.filter(
        col("column_name").endswith(_FOREIGN_KEY_SUFFIX)
    ).selectExpr("table_gdid AS src", *join_keys)

    hot_sources = HotKeys.find(foreign_keys_df, ["src"])
    hot_join_keys = HotKeys.find(foreign_keys_df, join_keys)
    valid_keys_df = hot_sources.join(
        foreign_keys_df.distinct(),
        valid_tables_df.selectExpr("gdid AS src").distinct(),
        "left_semi",
    )
    edges_df = hot_join_keys.join(valid_keys_df, targets_df.distinct()).filter(
        "src != dst"
    )
    return store(edges_df.select("src", "column_name", "dst").distinct()).rows


def describe_references(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return each reference with the number of tables referencing its target and whether a reverse edge exists."""
    edges_df = infer_reference_edges(tables_df, columns_df)
    reverse_edges_df = edges_df.selectExpr(
        "dst AS src", "src AS dst", "true AS is_mutual"
    ).distinct()
    flagged_df = edges_df.join(reverse_edges_df, ["src", "dst"], "left").fillna(
        {"is_mutual": False}
    )
    with_counts_df = HotKeys.find(edges_df, ["dst"]).join(
        flagged_df, _count_referrers(edges_df)
    )
    return with_counts_df.selectExpr(
        "src AS from_gdid",
        "column_name",
        "dst AS to_gdid",
        "referrer_count",
        "is_mutual",
    )


def rank_by_references(
    tables_df: DataFrame,
    columns_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each table's PageRank ``score`` in the reference graph and the number of tables referencing it."""
    edges_df = infer_reference_edges(tables_df, columns_df)
    nodes_df = tables_df.selectExpr("gdid AS node").dropna().distinct()
    with_counts_df = nodes_df.join(
        _count_referrers(edges_df).withColumnRenamed("dst", "node"), "node", "left"
    )
    ranked_df = page_rank(
        with_counts_df, edges_df.select("src", "dst").distinct(), iterations, damping
    )
    return ranked_df.selectExpr(
        "node AS gdid", "score", "coalesce(referrer_count, 0) AS referrer_count"
    )


def trace_offline_dependents(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return non-offline tables that transitively reference an offline table, with the nearest one and its ``hops``."""
    offline_df = (
        tables_df.filter("status = 'offline'")
        .selectExpr("gdid AS node")
        .dropna()
        .distinct()
    )
    nearest_df = nearest_targets(
        infer_reference_edges(tables_df, columns_df), offline_df
    )
    return nearest_df.filter("hops > 0").selectExpr(
        "node AS gdid", "target AS offline_gdid", "hops"
    )


def find_key_type_mismatches(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return foreign keys whose type family differs from that of the target table's ``id`` column.

    Such joins cast every value, which prevents index use and can cause false matches on large numbers.
    Columns with multiple types use the lexicographically smallest; columns with no type are excluded.
    """
    keys_df = columns_df.filter(
        (col("column_name") == "id") | col("column_name").endswith(_FOREIGN_KEY_SUFFIX)
    )
    key_types_df = keys_df.groupBy("table_gdid", "column_name").agg(
        F.min("column_type").alias("type")
    )
    foreign_keys_df = key_types_df.selectExpr(
        "table_gdid AS src", "column_name", "type AS column_type"
    )
    primary_keys_df = key_types_df.filter("column_name = 'id'").selectExpr(
        "table_gdid AS dst", "type AS id_type"
    )

    edges_df = infer_reference_edges(tables_df, columns_df)
    typed_edges_df = HotKeys.find(edges_df, ["dst"]).join(
        edges_df.join(foreign_keys_df, ["src", "column_name"]), primary_keys_df
    )
    return typed_edges_df.filter(
        _type_family("column_type") != _type_family("id_type")
    ).selectExpr(
        "src AS from_gdid", "column_name", "dst AS to_gdid", "column_type", "id_type"
    )


def inferred_references(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report inferred foreign key references between tables in the same database."""
    snapshots = open_snapshots(spark, source).on(day)
    return describe_references(snapshots.tables, snapshots.columns)


def table_reference_rank(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report each table's centrality so that search can rank core tables first."""
    snapshots = open_snapshots(spark, source).on(day)
    return rank_by_references(snapshots.tables, snapshots.columns)


def offline_impact(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report tables that depend directly or transitively on an offline table."""
    snapshots = open_snapshots(spark, source).on(day)
    return trace_offline_dependents(snapshots.tables, snapshots.columns)


def key_type_mismatches(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report inferred references with incompatible join key types, such as string and integer."""
    snapshots = open_snapshots(spark, source).on(day)
    return find_key_type_mismatches(snapshots.tables, snapshots.columns)


def _type_family(type_col: str) -> Column:
    base_type = regexp_extract(ascii_lower(type_col), "[a-z]+", 0)
    return coalesce(
        *(
            when(base_type.isin(*names), family)
            for family, names in _KEY_TYPE_FAMILIES.items()
        ),
        base_type
    )


def _count_referrers(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("dst").agg(count_distinct("src").alias("referrer_count"))
