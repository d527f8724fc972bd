"""Check day bitmasks against Python sets, including date ranges that span multiple masks."""

import random

import pyarrow as pa
import pytest

from catalog_press.operators.calendar import Calendar
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("day_count", [1, 63, 64, 125, 140])
def test_bitmask_round_trip_transitions_and_diffs(spark, day_count):
    rng = random.Random(day_count)
    days = [f"day{i:03d}" for i in range(day_count)]
    probabilities = {
        ("steady", "x"): 1,
        ("often", "x"): 0.9,
        ("often", None): 0.1,
        ("rare", "y"): 0.05,
    }
    days_by_row = {
        row: {i for i in range(day_count) if rng.random() < probability}
        for row, probability in probabilities.items()
    }
    snapshot_rows = [(*row, days[i]) for row in days_by_row for i in days_by_row[row]]
    df = spark.createDataFrame(
        pa.table(list(zip(*snapshot_rows * 2)), names=["key", "value", "p_day"])
    )
    calendar = Calendar.of(df)

    def get_presence_flags(row, i):
        return i - 1 in days_by_row[row], i in days_by_row[row]

    row_day_pairs = [(row, i) for row in days_by_row for i in range(1, day_count)]
    expected_transitions = [
        (*row, i, i in days_by_row[row])
        for row, i in row_day_pairs
        if len(set(get_presence_flags(row, i))) == 2
    ]
    changed_key_days = {(key, i) for key, _, i, _ in expected_transitions}
    expected_diffs = [
        (*row, i, *get_presence_flags(row, i))
        for row, i in row_day_pairs
        if (row[0], i) in changed_key_days and any(get_presence_flags(row, i))
    ]

    assert calendar.days == days
    assert to_sorted_tuples(calendar.unmask(calendar.masks(df))) == sorted(
        snapshot_rows, key=repr
    )
    assert to_sorted_tuples(calendar.turns(df)) == sorted(
        expected_transitions, key=repr
    )
    assert to_sorted_tuples(calendar.differences(df, ["key"])) == sorted(
        expected_diffs, key=repr
    )
