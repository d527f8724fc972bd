"""Audit the engine-specific table size and column ordinal fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, when

from catalog_press.functions.engines import (
    ORDINAL_FIELDS,
    SIZE_FIELDS,
    ordinal,
    engine_specific_field,
)
from catalog_press.sources.schemas import COLUMN, TABLE, ResourceKind
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots

_ENGINE_FIELDS = {TABLE: SIZE_FIELDS, COLUMN: ORDINAL_FIELDS}


def audit_ordinals(columns: DataFrame) -> DataFrame:
    """Return the Hive and MySQL tables with invalid column ordinals, per day.

    Distinct (name, ordinal) pairs are checked for null ordinals (``unnumbered``), duplicate ordinals
    (``clashes``) and gaps (``holes``). The sequence may start at any value.
    """
    group_keys = ["p_day", "table_gdid"]
    column_ordinals = (
        columns.filter(isnotnull("table_gdid") & col("db_engine").isin(*ORDINAL_FIELDS))
        .select(*group_keys, "column_name", ordinal().cast("bigint").alias("ordinal"))
        .distinct()
    )
    ordinal_stats = (
        column_ordinals.groupBy(*group_keys, "ordinal")
        .agg(count("*").alias("holders"))
        .groupBy(*group_keys)
        .agg(
            expr("sum(holders) AS pair_count"),
            expr("sum(if(ordinal IS NULL, holders, 0)) AS unnumbered"),
            expr("count_if(ordinal IS NOT NULL AND holders > 1) AS clashes"),
            expr(
                "coalesce(max(ordinal) - min(ordinal) + 1 - count(ordinal), 0) AS holes"
            ),
        )
    )
    return ordinal_stats.filter("unnumbered > 0 OR clashes > 0 OR holes > 0")


def count_engine_fields(snapshots: Snapshots) -> DataFrame:
    """Count rows per day and engine by whether the size or ordinal is ``filled``, or why it is published as NULL.

    The reasons are ``unknown_engine``, ``other_field_only`` (the value is in the other engine's field)
    and ``missing``.
    """

    def classify_rows(kind: ResourceKind, df: DataFrame) -> DataFrame:
        fields = _ENGINE_FIELDS[kind]
        known_engine_outcome = (
            when(isnotnull(engine_specific_field(fields)), "filled")
            .when(isnotnull(coalesce(*fields.values())), "other_field_only")
            .otherwise("missing")
        )
        outcome = when(col("db_engine").isin(*fields), known_engine_outcome).otherwise(
            "unknown_engine"
        )
        return df.select("p_day", "db_engine", outcome.alias("outcome"))

    outcomes = snapshots.pooled(classify_rows, kinds=_ENGINE_FIELDS)
    return outcomes.groupBy("p_day", "resource_type", "db_engine", "outcome").agg(
        count("*").alias("row_count")
    )


def ordinal_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report tables whose published column order is unreliable."""
    return audit_ordinals(open_snapshots(spark, source).columns)


def engine_field_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report size and column ordinal coverage per engine, with the reasons values are published as NULL."""
    return count_engine_fields(open_snapshots(spark, source))
