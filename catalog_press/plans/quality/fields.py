"""Profile raw source field values and check them for delimiter collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from catalog_press.functions.text import NULL_TEXT
from catalog_press.sources.frames import union_all
from catalog_press.sources.schemas import (
    COLUMN,
    DATABASE,
    RESOURCE_KINDS,
    TABLE,
    TEXT,
    ResourceKind,
)
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots

# Fields that a delimiter-based publisher concatenates with "#".
_HASH_DELIMITED_FIELDS = {
    DATABASE: [],
    TABLE: [name for name in TABLE.fields if TABLE.schema[name].dataType == TEXT],
    COLUMN: ["column_name", "column_comment", "column_type"],
}


def find_separator_hazards(snapshots: Snapshots) -> DataFrame:
    """Count the rows that would break a delimiter-based publisher, per day, resource and field.

    A ``tab`` shifts the output columns. A ``hash_sign`` or a table's ``empty_id`` shifts the delimited
    fields or fails the job. This library preserves all of these values; the report identifies rows
    written by a delimiter-based publisher that need to be rebuilt.
    """

    def detect_hazards(kind: ResourceKind, df: DataFrame) -> DataFrame:
        tab_delimited_fields = ["gdid", "gdid_md5", "category", kind.name_field]
        checks = [
            (name, "tab", f"contains({name}, chr(9))") for name in tab_delimited_fields
        ]
        checks += [
            (name, "hash_sign", f"contains({name}, '#')")
            for name in _HASH_DELIMITED_FIELDS[kind]
        ]
        if kind is TABLE:
            checks.append(("gdid", "empty_id", "gdid = ''"))
        structs_sql = ", ".join(
            f"struct('{name}', '{hazard}', {predicate})"
            for name, hazard, predicate in checks
        )
        affected = df.filter(" OR ".join(predicate for _, _, predicate in checks))
        return affected.selectExpr(
            "p_day",
            "gdid",
            f"inline(array({structs_sql})) AS (field_name, hazard, applies)",
        )

    hazards = snapshots.pooled(detect_hazards).filter("applies")
    return hazards.groupBy(
        "p_day", "resource_type", "gdid", "field_name", "hazard"
    ).agg(count("*").alias("row_count"))


def profile_fields(df: DataFrame) -> DataFrame:
    """Compute exact counts of rows, nulls, empty strings, ``NULL`` strings and distinct values per day and field."""
    fields = [name for name in df.columns if name != "p_day"]
    as_strings = df.selectExpr(
        "p_day", *(f"string(`{name}`) AS `{name}`" for name in fields)
    )
    value_counts = (
        as_strings.unpivot("p_day", fields, "field_name", "value")
        .groupBy("p_day", "field_name", "value")
        .count()
    )
    return value_counts.groupBy("p_day", "field_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("sum(if(value = '', count, 0)) AS empty_count"),
        expr(f"sum(if(value = '{NULL_TEXT}', count, 0)) AS null_word_count"),
        expr("count(value) AS distinct_count"),
        expr("max(length(value)) AS max_length"),
    )


def separator_hazards(spark: SparkSession, source: Source) -> DataFrame:
    """Report values that a publisher using ``#`` and tab delimiters would fail on or corrupt."""
    return find_separator_hazards(open_snapshots(spark, source))


def field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every input field per day, distinguishing nulls from the ``NULL`` string they are published as."""
    snapshots = open_snapshots(spark, source)
    return union_all(
        profile_fields(snapshots[kind]).select(
            lit(kind.source_table).alias("source_table"), "*"
        )
        for kind in RESOURCE_KINDS
    )
