"""Check sketch-based jobs against exact counts, using inputs large enough for the sketches to approximate."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from catalog_press import Snapshots
from catalog_press.plans.capacity.census import (
    SKETCH_SCHEMA,
    estimate_from_sketches,
    update_sketches,
)
from catalog_press.plans.capacity.sizes import PERCENTILES, estimate_size_percentiles
from catalog_press.plans.discovery.dictionary import estimate_common_names
from catalog_press.sinks.versioned_table import VersionedTable
from tests.support import to_sorted_tuples


@pytest.fixture
def columns(spark, catalogs):
    synthetic_df = spark.range(300_000).selectExpr(
        "concat('2025-01-0', 1 + id % 3) AS p_day",
        "'hive' AS db_engine",
        "string(id DIV 2) AS gdid",
        "string(bigint(pow(300000, pmod(xxhash64(id), 1000000) / 1000000))) AS column_name",
    )
    nulls_df = spark.sql("SELECT '2025-01-01', 'nameless', string(NULL), string(NULL)")
    return (
        Snapshots.from_folder(spark, catalogs["messy"])
        .columns.select(*synthetic_df.columns)
        .union(synthetic_df)
        .union(nulls_df)
    )


def compute_estimates(spark, folder, *batches):
    sketch_table = VersionedTable(spark, folder, SKETCH_SCHEMA)
    for batch_df in batches:
        update_sketches(sketch_table, batch_df)
    return estimate_from_sketches(sketch_table.read())


def test_distinct_counts_are_within_tolerance(spark, columns, tmp_path):
    distinct_values = defaultdict(set)
    for day, engine, gdid, name in columns.collect():
        distinct_values[day, engine, "columns"] |= {gdid} - {None}
        distinct_values[day, engine, "names"] |= {name} - {None}

    rows = compute_estimates(spark, tmp_path, columns).collect()
    assert sorted(((row.p_day, row.db_engine) for row in rows), key=repr) == sorted(
        {key[:2] for key in distinct_values}, key=repr
    )
    for row in rows:
        for metric in ("columns", "names"):
            sets_to_date = [
                distinct_values[key]
                for key in distinct_values
                if key[0] <= row.p_day and key[1:] == (row.db_engine, metric)
            ]
            assert row[f"day_{metric}"] == pytest.approx(
                len(distinct_values[row.p_day, row.db_engine, metric]), rel=0.03
            )
            assert row[f"ever_{metric}"] == pytest.approx(
                len(set().union(*sets_to_date)), rel=0.03
            )


def test_incremental_distinct_counts_match_full_load_despite_duplicates_and_order(
    spark, columns, tmp_path
):
    full_load_df = compute_estimates(spark, tmp_path / "at_once", columns.coalesce(1))
    duplicated_df = columns.union(columns).repartition(5)
    is_last_day = col("p_day") == "2025-01-03"
    last_day_df = duplicated_df.filter(is_last_day)
    batches = (
        duplicated_df.filter(~is_last_day),
        last_day_df.filter(col("gdid").endswith("0")),
        last_day_df,
    )
    assert to_sorted_tuples(
        compute_estimates(spark, tmp_path / "by_day", *batches)
    ) == to_sorted_tuples(full_load_df)


def test_finds_all_common_names_with_bounded_overcount(columns):
    exact_counts = Counter(
        (day, name) for day, _, _, name in columns.collect() if name is not None
    )
    daily_totals = Counter(day for day, _ in exact_counts.elements())

    estimates = {
        (row.p_day, row.column_name): row
        for row in estimate_common_names(columns, 0.005).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if 200 * count >= daily_totals[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.day_rows == daily_totals[row.p_day]
        assert 0 <= row.estimated_rows - exact_counts[key] <= 0.0005 * row.day_rows
        assert exact_counts[key] >= 0.0045 * row.day_rows


def test_percentiles_are_observed_sizes_within_rank_tolerance(spark, catalogs):
    synthetic_df = spark.range(150_000).selectExpr(
        "'2025-01-01' AS p_day",
        "'hive' AS db_engine",
        "string(id % 120000) AS gdid",
        "xxhash64(id) AS total_size",
        "0L AS data_length",
    )
    tables_df = (
        Snapshots.from_folder(spark, catalogs["messy"])
        .tables.select(*synthetic_df.columns)
        .union(synthetic_df)
    )
    max_sizes = defaultdict(dict)
    for day, engine, gdid, total_size, data_length in tables_df.collect():
        size = {"hive": total_size, "mysql": data_length}.get(engine)
        if gdid is not None and size is not None and size >= 0:
            max_sizes[day, engine][gdid] = max(
                size, max_sizes[day, engine].get(gdid, 0)
            )

    rows = estimate_size_percentiles(tables_df).collect()
    assert len(rows) == len(max_sizes)
    for row in rows:
        sizes = sorted(max_sizes[row.p_day, row.db_engine].values())
        assert row.table_count == len(sizes)
        for percentile in PERCENTILES:
            min_rank = math.floor((percentile / 100 - 0.002) * len(sizes))
            max_rank = math.ceil((percentile / 100 + 0.002) * len(sizes))
            assert row[f"p{percentile}_bytes"] in sizes[max(min_rank, 1) - 1 : max_rank]
