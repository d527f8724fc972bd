"""Approximate distinct column counts using mergeable daily HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.schemas import TEXT, schema_of
from catalog_press.sources.snapshots import Source, count_rows_by_day, open_snapshots
from catalog_press.sources.workspace import (
    releasing_intermediates,
    store,
    create_work_folder,
)

# Maps each sketch name to the field whose distinct values it counts.
_SKETCH_FIELDS = {"columns": "gdid", "names": "column_name"}

# 2**15 registers take 16 KiB and give a standard error of 0.6%.
_HLL_LOG_SIZE = 15

SKETCH_SCHEMA = schema_of(
    p_day=TEXT, db_engine=TEXT, **dict.fromkeys(_SKETCH_FIELDS, BinaryType())
)


@releasing_intermediates()
def update_sketches(sketches: VersionedTable, columns: DataFrame) -> None:
    """Rebuild the sketches for the days in ``columns`` in a single pass, leaving other days unchanged."""
    sketch_aggs = (
        _build_hll_sketch(field).alias(name) for name, field in _SKETCH_FIELDS.items()
    )
    new_sketches = store(columns.groupBy("p_day", "db_engine").agg(*sketch_aggs)).rows
    if days := list(count_rows_by_day(new_sketches)):
        unchanged = sketches.read().filter(~col("p_day").isin(days))
        sketches.replace(
            unchanged.unionByName(new_sketches),
            progress=sorted({*days, *(sketches.progress or [])}),
        )


def estimate_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of column IDs and names per engine."""
    cumulative_window = Window.partitionBy("db_engine").orderBy("p_day")
    return sketches.select(
        "p_day",
        "db_engine",
        *(
            _estimate_cardinality(col(name)).alias(f"day_{name}")
            for name in _SKETCH_FIELDS
        ),
        *(
            _estimate_cardinality(hll_union_agg(name).over(cumulative_window)).alias(
                f"ever_{name}"
            )
            for name in _SKETCH_FIELDS
        ),
    )


def approx_distinct_columns(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report approximate daily and cumulative distinct counts of columns and column names per engine.

    Only days without a sketch are read. To include late-arriving rows, pass a date range to reprocess.
    """
    sketches = VersionedTable(
        spark,
        location or create_work_folder(spark, "column_sketches").path,
        SKETCH_SCHEMA,
    )
    update_sketches(
        sketches,
        open_snapshots(spark, source)
        .due(sketches.progress or [], first_day, last_day)
        .columns,
    )
    return estimate_from_sketches(sketches.read())


def _build_hll_sketch(field: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(field), xxhash64(field)), _HLL_LOG_SIZE)


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself so the estimate depends only on the registers, not on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
