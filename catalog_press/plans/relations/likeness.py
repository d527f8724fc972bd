"""Find tables with identical or similar schemas, such as copies, versions, shards and mirrors."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from catalog_press.functions.fingerprints import set_fingerprint
from catalog_press.functions.text import ascii_lower
from catalog_press.operators.set_similarity import SetSimilarityIndex
from catalog_press.operators.skew import lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

# Minimum Jaccard similarity of column name sets for two tables to count as similar.
MIN_SIMILARITY = Fraction(4, 5)
# Tables with fewer columns have mostly generic names such as id and created_at and would all match.
MIN_NAMES = 5


def group_identical_schemas(columns_df: DataFrame) -> DataFrame:
    """Return tables in a daily snapshot that share their exact set of column names and types with another."""
    schemas_df = store(
        columns_df.filter("table_gdid IS NOT NULL")
        .select("table_gdid", "column_name", "column_type")
        .distinct()
        .groupBy("table_gdid")
        .agg(
            set_fingerprint("column_name", "column_type").alias("schema"),
            count("*").alias("column_count"),
        )
    ).rows
    groups_df = schemas_df.groupBy("schema").agg(
        F.min("table_gdid").alias("group_gdid"), count("*").alias("group_size")
    )
    matched_df = lookup_join(schemas_df, groups_df.filter("group_size > 1"), ["schema"])
    return matched_df.select("table_gdid", "group_gdid", "group_size", "column_count")


def find_similar_table_pairs(
    columns_df: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Return all table pairs in a daily snapshot with similar column name sets, ignoring ASCII case."""
    pairs_df = _build_column_name_sets(columns_df, min_similarity).pairs()
    return pairs_df.toDF("left_gdid", "right_gdid", "shared_names", "similarity")


def cluster_similar_tables(
    columns_df: DataFrame, min_similarity: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Assign each table in a daily snapshot to a family: its connected component in the similarity graph.

    A family is identified by its minimum table ID. Tables with too few columns or no matches are singletons.
    """
    members_df = store(
        _build_column_name_sets(columns_df, min_similarity)
        .families()
        .withColumnRenamed("set_id", "table_gdid")
    ).rows
    families_df = members_df.groupBy("family").agg(
        F.min("table_gdid").alias("family_gdid"), count("*").alias("family_size")
    )
    clustered_df = lookup_join(
        members_df, families_df.filter("family_size > 1"), ["family"]
    )
    tables_df = columns_df.select("table_gdid").dropna().distinct()
    return tables_df.join(clustered_df, "table_gdid", "left").selectExpr(
        "table_gdid",
        "coalesce(family_gdid, table_gdid) AS family_gdid",
        "coalesce(family_size, 1) AS family_size",
    )


def identical_schemas(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report groups of tables with identical column names and types, which may be redundant copies."""
    return group_identical_schemas(open_snapshots(spark, source).on(day).columns)


def similar_tables(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report pairs of tables with nearly identical columns across the whole catalog."""
    return find_similar_table_pairs(open_snapshots(spark, source).on(day).columns)


def schema_families(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Report families of tables clustered by schema similarity."""
    return cluster_similar_tables(open_snapshots(spark, source).on(day).columns)


def _build_column_name_sets(
    columns_df: DataFrame, min_similarity: Fraction
) -> SetSimilarityIndex:
    valid_df = columns_df.dropna(subset=["table_gdid", "column_name"])
    elements_df = valid_df.select(
        col("table_gdid").alias("set_id"), ascii_lower("column_name").alias("element")
    )
    return SetSimilarityIndex(elements_df, min_similarity, MIN_NAMES)
