"""Detect renamed tables by their unchanged schema and resolve each to its final id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode, expr, lit

from catalog_press.functions.fingerprints import set_fingerprint
from catalog_press.operators.calendar import Calendar
from catalog_press.operators.skew import lookup_join
from catalog_press.sources.snapshots import Source, open_snapshots
from catalog_press.sources.workspace import store

_SIGNATURE_FIELDS = ("db_engine", "db_name", "column_name", "column_type")


def detect_table_renames(columns: DataFrame) -> DataFrame:
    """Return one row per rename, with the final id in its rename chain and the number of ``hops`` to reach it.

    A rename is inferred when exactly one table with a given signature disappears and exactly one with that
    signature appears on the same day. The signature covers the table's database and set of column names and types.
    """
    calendar = Calendar.of(columns)
    chains = _resolve_rename_chains(
        _find_unambiguous_renames(columns.filter("table_gdid IS NOT NULL"), calendar)
    )
    return chains.select(
        calendar.day("day_no").alias("p_day"),
        "old_gdid",
        "new_gdid",
        "final_gdid",
        "hops",
    )


def renamed_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return table renames, each with the table's final id."""
    return detect_table_renames(open_snapshots(spark, source).columns)


def _find_unambiguous_renames(columns: DataFrame, calendar: Calendar) -> DataFrame:
    # Only the few added or dropped tables need a signature, computed from the snapshot in which they exist.
    presence_changes = calendar.turns(columns.select("table_gdid", "p_day"))
    presence_changes = presence_changes.withColumn(
        "p_day", calendar.day(expr("if(appeared, day_no, day_no - 1)"))
    )
    change_key = ["table_gdid", "day_no", "appeared"]
    signatures = (
        lookup_join(columns, presence_changes, ["table_gdid", "p_day"])
        .select(*change_key, *_SIGNATURE_FIELDS)
        .distinct()
        .groupBy(*change_key)
        .agg(set_fingerprint(*_SIGNATURE_FIELDS).alias("signature"))
    )
    rename_candidates = signatures.groupBy("day_no", "signature").agg(
        expr("min(table_gdid) FILTER (WHERE NOT appeared) AS old_gdid"),
        expr("min(table_gdid) FILTER (WHERE appeared) AS new_gdid"),
        expr("count_if(appeared) = 1 AND count_if(NOT appeared) = 1 AS is_unambiguous"),
    )
    return rename_candidates.filter("is_unambiguous").select(
        "day_no", "old_gdid", "new_gdid"
    )


def _resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Add ``final_gdid`` and ``hops`` by pointer jumping, doubling the resolved chain length on each iteration."""
    unresolved_count = count("next_day_no")
    chains = store(_with_next_rename(renames), unfinished=unresolved_count)
    while chains.measures["unfinished"]:
        successors = chains.rows.selectExpr(
            "old_gdid AS final_gdid",
            "day_no AS next_day_no",
            "struct(final_gdid, hops, next_day_no) AS onward",
        )
        extended_chains = chains.rows.join(
            successors, ["final_gdid", "next_day_no"], "left"
        ).selectExpr(
            *renames.columns,
            "coalesce(onward.final_gdid, final_gdid) AS final_gdid",
            "hops + coalesce(onward.hops, 0) AS hops",
            "onward.next_day_no",
        )
        previous_chains = chains
        chains = store(extended_chains, unfinished=unresolved_count)
        previous_chains.release()
    return chains.rows


def _with_next_rename(renames: DataFrame) -> DataFrame:
    """Initialize each rename as a one-hop chain, with the day on which its new id is next renamed."""
    endpoints = renames.withColumn("final_gdid", explode(array("old_gdid", "new_gdid")))
    on_or_after_window = Window.partitionBy("final_gdid").orderBy(desc("day_no"))
    next_rename_day_no = F.min(expr("if(final_gdid = old_gdid, day_no, NULL)")).over(
        on_or_after_window
    )
    return endpoints.withColumns(
        {"next_day_no": next_rename_day_no, "hops": lit(1)}
    ).filter("final_gdid = new_gdid")
