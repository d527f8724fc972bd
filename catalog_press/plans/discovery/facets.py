"""Facet counts for catalog browser filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, zeroifnull

from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.calendar import Calendar
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots

_ATTRIBUTES = ["db_engine", "category"]
_SUBSETS = (_ATTRIBUTES, ["db_engine"], ["category"], [])


def compute_facet_counts(snapshots: Snapshots) -> DataFrame:
    """Count rows and distinct resources per day for each combination of type, engine and category.

    A null facet means "all". A missing engine or category is counted under its published value, the string ``NULL``.

    A resource can appear under multiple engines or categories, so distinct counts are not additive across
    those dimensions and must be computed per grouping set. Using day bitmasks for this avoids
    expanding the raw rows. Counts are additive across resource types.
    """
    rows = snapshots.pooled(
        lambda _, df: df.select("gdid", *_ATTRIBUTES, "p_day")
    ).fillna(NULL_TEXT, _ATTRIBUTES)
    calendar = Calendar.of(rows)
    facet_cols = ["resource_type", *_ATTRIBUTES]

    resource_keys = ["resource_type", "gdid", "span"]
    day_masks = (
        calendar.masks(rows.filter("gdid IS NOT NULL"))
        .groupingSets(
            [resource_keys + subset for subset in _SUBSETS],
            *resource_keys,
            *_ATTRIBUTES
        )
        .agg(bit_or("seen").alias("seen"))
    )
    resource_counts = calendar.unmask(
        day_masks.groupBy(*facet_cols, "span", "seen").agg(
            count("*").alias("resource_count")
        )
    )

    day_type_keys = ["p_day", "resource_type"]
    row_counts = (
        rows.groupBy("p_day", *facet_cols)
        .count()
        .groupingSets(
            [day_type_keys + subset for subset in _SUBSETS], "p_day", *facet_cols
        )
        .agg(F.sum("count").alias("row_count"))
    )
    return (
        row_counts.unionByName(resource_counts, allowMissingColumns=True)
        .groupingSets(
            [["p_day", *facet_cols], ["p_day", *_ATTRIBUTES]], "p_day", *facet_cols
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            zeroifnull(F.sum("resource_count")).alias("resource_count"),
        )
    )


def facet_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily resource counts for every combination of the type, engine and category facets."""
    return compute_facet_counts(open_snapshots(spark, source))
