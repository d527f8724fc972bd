"""Aggregate each group's rows in sorted order, without sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from catalog_press.operators.skew import HotKeys
from catalog_press.sources.workspace import store

Renderer = Callable[[Column], Column]


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    renderers: Mapping[str, Renderer],
    splice: Renderer,
) -> DataFrame:
    """Return one row per key, with each output column rendered from the group's sorted array of entries.

    Each entry is a struct of the non-key columns of ``df`` and sorts by those columns from left to right.

    Regular groups are collected in a single shuffle. Hot-key groups are range-partitioned into chunks
    that are sorted and rendered in parallel. ``splice`` combines the array of rendered chunks into the
    final value, so the final task only has to copy bytes.
    """
    value_cols = [name for name in df.columns if name not in keys]
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys.task_count:
        return _render_groups(df, keys, value_cols, renderers)

    regular_df, hot_df = hot_keys.split(df)
    # Materialize, as range partitioning reads its input twice. The row ID lets duplicates span partitions.
    with_row_ids = store(
        hot_df.withColumn("_row_no", monotonically_increasing_id())
    ).rows
    ranges = with_row_ids.repartitionByRange(
        hot_keys.task_count, *keys, *value_cols, "_row_no"
    )
    chunks = _render_groups(
        ranges.withColumn("_piece", spark_partition_id()),
        [*keys, "_piece"],
        value_cols,
        renderers,
    )
    combined = _collect_sorted_groups(chunks, keys, ["_piece", *renderers]).select(
        *keys, *(splice(col(f"_entries.{name}")).alias(name) for name in renderers)
    )
    return _render_groups(regular_df, keys, value_cols, renderers).unionByName(combined)


def _render_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    renderers: Mapping[str, Renderer],
) -> DataFrame:
    entries = col("_entries")
    output_cols = (render(entries).alias(name) for name, render in renderers.items())
    return _collect_sorted_groups(df, keys, value_cols).select(*keys, *output_cols)


def _collect_sorted_groups(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        sort_array(collect_list(struct(*value_cols))).alias("_entries")
    )
