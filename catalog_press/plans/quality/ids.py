"""Check that each ID identifies a single resource and maps to a single hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    lit,
    sort_array,
)

from catalog_press.functions.fingerprints import row_hash
from catalog_press.operators.calendar import Calendar
from catalog_press.operators.skew import Lookup, lookup_join
from catalog_press.sources.schemas import ResourceKind
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import store

_RESOURCE_DAY_KEY = ["p_day", "resource_type", "gdid"]


def find_duplicate_ids(snapshots: Snapshots) -> DataFrame:
    """Return IDs duplicated within a day, with their row count, distinct row count and differing fields.

    The only large shuffle contains just IDs and row hashes. Full rows are read only for IDs with
    conflicting hashes, which are rare compared with exact duplicates.
    """
    hashed_df = snapshots.pooled(
        lambda _, df: df.select("p_day", "gdid", row_hash(*df.columns).alias("hash"))
    )
    duplicates_df = store(
        hashed_df.filter("gdid IS NOT NULL")
        .groupBy(*_RESOURCE_DAY_KEY)
        .agg(count("*").alias("row_count"), expr("min(hash) != max(hash) AS conflicts"))
        .filter("row_count > 1")
    ).rows
    conflict_lookup = Lookup(
        duplicates_df.filter("conflicts").select(*_RESOURCE_DAY_KEY, "row_count"),
        _RESOURCE_DAY_KEY,
    )
    exact_duplicates_df = duplicates_df.filter("NOT conflicts").selectExpr(
        *_RESOURCE_DAY_KEY, "row_count", "1L AS variant_count", "'' AS differing_fields"
    )
    return exact_duplicates_df.unionByName(
        _describe_conflicts(snapshots, conflict_lookup)
    )


def audit_id_hashes(snapshots: Snapshots) -> DataFrame:
    """Return (ID, hash) pairs that violate a one-to-one mapping across all resource kinds and days."""
    id_hashes_df = snapshots.pooled(
        lambda _, df: df.select("gdid", "gdid_md5", "p_day")
    )
    calendar = Calendar.of(id_hashes_df)
    pairs_df = store(
        calendar.numbered(id_hashes_df.dropna())
        .groupBy("gdid", "gdid_md5")
        .agg(
            calendar.day(F.min("day_no")).alias("first_day"),
            calendar.day(F.max("day_no")).alias("last_day"),
        )
    ).rows

    audit_df = pairs_df
    count_keys = {"hashes_of_id": "gdid", "ids_of_hash": "gdid_md5"}
    for count_col, key in count_keys.items():
        duplicate_keys_df = (
            pairs_df.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        audit_df = lookup_join(audit_df, duplicate_keys_df, [key], "left")
    violations_df = audit_df.dropna(how="all", subset=list(count_keys)).fillna(
        1, list(count_keys)
    )
    return violations_df.select(
        "gdid", "gdid_md5", *count_keys, "first_day", "last_day"
    )


def duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Report IDs that would be published more than once on a day, as exact duplicates or conflicting rows."""
    return find_duplicate_ids(open_snapshots(spark, source))


def id_hash_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report IDs and source-provided hashes that do not map one-to-one."""
    return audit_id_hashes(open_snapshots(spark, source))


def _describe_conflicts(snapshots: Snapshots, conflict_lookup: Lookup) -> DataFrame:
    group_cols = [*_RESOURCE_DAY_KEY, "row_count"]

    def pack_field_values(kind: ResourceKind, df: DataFrame) -> DataFrame:
        field_values = array(
            *(
                expr(f"struct('{name}' AS field, string(`{name}`) AS value)")
                for name in df.columns
            )
        )
        matched_df = conflict_lookup.join(
            df.withColumn("resource_type", lit(kind.resource_type))
        )
        return matched_df.select(
            "p_day", "gdid", "row_count", field_values.alias("cells")
        )

    # Use inline_outer: inline would push a non-empty check below the join, building the array for every input row.
    field_stats_df = (
        snapshots.pooled(pack_field_values)
        .distinct()
        .select(*group_cols, inline_outer("cells"))
        .groupBy(*group_cols, "field")
        .agg(
            count("*").alias("variant_count"),
            expr("min(struct(value)) != max(struct(value)) AS differs"),
        )
    )
    field_names = array_join(sort_array(collect_list("field")), ",")
    return (
        field_stats_df.filter("differs")
        .groupBy(*group_cols, "variant_count")
        .agg(field_names.alias("differing_fields"))
    )
