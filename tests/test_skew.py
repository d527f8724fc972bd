"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    flatten,
    repeat,
    size,
    sort_array,
    spark_partition_id,
)

from catalog_press import settings
from catalog_press.operators import skew
from catalog_press.operators.ordered import collect_in_order
from catalog_press.operators.skew import HotKeys, Lookup
from tests.support import get_physical_plan, session_settings, to_sorted_tuples

NO_BROADCAST_CONF = {
    settings.HOT_KEY_ROWS: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame where a third of the rows share one key and a sixth have a null key."""
    with session_settings(spark, NO_BROADCAST_CONF):
        key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 500) END AS key"
        yield spark.range(0, 3000, numPartitions=10).selectExpr(key_expr, "id")


@pytest.fixture
def values(rows):
    keys_df = rows.filter("key NOT LIKE '1%' OR key IS NULL").select("key").distinct()
    return keys_df.withColumn("value", repeat("key", 40))


def test_join_distributes_hot_key_across_tasks(rows, values):
    hot_keys = HotKeys.find(rows, ["key"])
    assert sorted(hot_keys.tasks_by_hash.values()) == [5, 10]

    duplicates_df = rows.drop("id")
    counts_per_task = (
        hot_keys.join(duplicates_df, values)
        .groupBy("key", spark_partition_id())
        .count()
        .collect()
    )
    assert max(count for _, _, count in counts_per_task) <= 300


def test_join_splits_hot_key_from_single_partition(rows, values):
    coalesced_df = rows.coalesce(1)
    counts_per_task = (
        HotKeys.find(coalesced_df, ["key"])
        .join(coalesced_df, values)
        .groupBy("key", spark_partition_id())
        .count()
    )
    assert counts_per_task.agg(F.max("count")).first()[0] <= 350


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [(10**6, False), (10**4, True), (0, True)]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, rows, values, how, limit, is_shuffled
):
    with session_settings(spark, {settings.BROADCAST_BYTES: str(limit)}):
        joined_df = Lookup(values, ["key"]).join(rows, how)
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            rows.join(values, "key", how)
        )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled


@pytest.mark.parametrize(
    ("limit", "most_rows"), [(10**6, 1200), (4000, 2000), (0, 20_000)]
)
def test_lookup_prefilter_keeps_all_matches_at_any_broadcast_limit(
    spark, limit, most_rows
):
    lookup = Lookup(spark.range(0, 20_000, 20).toDF("key"), ["key"])
    with session_settings(spark, {settings.BROADCAST_BYTES: str(limit)}):
        filtered_ids = [
            row_id
            for (row_id,) in lookup.narrow(spark.range(20_000), on=["id"]).collect()
        ]
    assert (
        set(filtered_ids) >= set(range(0, 20_000, 20))
        and len(set(filtered_ids)) == len(filtered_ids) <= most_rows
    )


@pytest.mark.parametrize("max_hot_keys", [skew.MAX_HOT_KEYS, 1])
def test_collect_in_order_returns_complete_sorted_groups(
    rows, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    collected_df = collect_in_order(
        rows, ["key"], {"ids": lambda entries: entries["id"]}, splice=flatten
    )
    assert to_sorted_tuples(collected_df) == to_sorted_tuples(
        rows.groupBy("key").agg(sort_array(collect_list("id")))
    )


@pytest.mark.parametrize("entry", ["id", "'always the same'"])
def test_collect_in_order_splits_hot_key_into_small_chunks(rows, entry):
    chunk_size_agg = {"sizes": lambda entries: array(size(entries))}
    collected_df = collect_in_order(
        rows.selectExpr("key", f"{entry} AS entry"),
        ["key"],
        chunk_size_agg,
        splice=flatten,
    )
    chunk_sizes = dict(collected_df.collect())["hot"]
    assert sum(chunk_sizes) == 1000 and max(chunk_sizes) <= 200
