"""Diff consecutive snapshots in a single shuffle, regardless of the number of days.

Most rows are unchanged between snapshots, so each distinct row is reduced to a bitmask of the days
on which it is present, and only rows whose presence changes are processed further. Each mask covers
a span of 63 days. Spans overlap by one day, so both days of every comparison fall in the same mask.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, explode, expr, get, lit

from catalog_press.operators.skew import lookup_join
from catalog_press.sources.frames import create_small_dataframe, union_all
from catalog_press.sources.schemas import INT, TEXT
from catalog_press.sources.snapshots import count_rows_by_day
from catalog_press.sources.workspace import store

_STEPS_PER_SPAN = 62


class Calendar:
    """Snapshot days, sorted lexicographically and indexed from 0. Days need not be consecutive dates."""

    def __init__(self, days: Sequence[str]):
        self.days = sorted(days)

    @classmethod
    def of(cls, *dfs: DataFrame) -> Calendar:
        """Build a calendar from the distinct ``p_day`` values across the given DataFrames."""
        return cls(list(count_rows_by_day(union_all(df.select("p_day") for df in dfs))))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the day index ``day_no``, dropping rows whose day is not in the calendar."""
        day_lookup = create_small_dataframe(
            df.sparkSession, enumerate(self.days), day_no=INT, p_day=TEXT
        )
        return df.join(broadcast(day_lookup), "p_day")

    def day(self, day_no: Column | str) -> Column:
        """Return the day at index ``day_no``, or null if the index is out of range."""
        return get(lit(self.days).cast("array<string>"), day_no)

    def masks(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows within each ``span`` of days, replacing ``p_day`` with the presence bitmask ``seen``."""
        indexed = self.numbered(df)
        if len(self.days) <= _STEPS_PER_SPAN + 1:
            with_spans = indexed.withColumn("span", lit(0))
        else:
            spans_sql = f"sequence(int((day_no - 1) DIV {_STEPS_PER_SPAN}), int(day_no DIV {_STEPS_PER_SPAN}))"
            with_spans = indexed.withColumn("span", explode(expr(spans_sql)))
        presence_mask = expr(
            f"bit_or(shiftleft(1L, day_no - span * {_STEPS_PER_SPAN})) AS seen"
        )
        return with_spans.groupBy(*_non_day_columns(df), "span").agg(presence_mask)

    def unmask(self, masks: DataFrame) -> DataFrame:
        """Expand each ``seen`` bitmask into one row per ``p_day``. This is the inverse of ``masks``."""
        exploded = self._per_bit(masks, "if(span = 0, seen, seen & ~1L)")
        return exploded.withColumn("p_day", self.day("day_no")).drop(
            "span", "seen", "bit", "day_no"
        )

    def turns(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows added or removed between consecutive snapshots.

        The output has all input fields except ``p_day``, the later snapshot's ``day_no`` and an ``appeared`` flag.
        """
        changes = self._per_bit(self.masks(df), self._flips)
        return changes.select(
            *_non_day_columns(df), "day_no", expr("getbit(seen, bit) = 1 AS appeared")
        )

    def differences(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the before and after rows of each key whose distinct rows change between consecutive snapshots.

        The output has the key's rows from both snapshots, with the later ``day_no`` in place of ``p_day``,
        and the presence flags ``before`` and ``after``. Keys must not be null.
        """
        masks = store(self.masks(df)).rows
        changed_rows = masks.withColumn("flips", expr(self._flips)).filter("flips != 0")
        changed_keys = changed_rows.groupBy(*keys, "span").agg(
            bit_or("flips").alias("changes")
        )
        diff = self._per_bit(
            lookup_join(masks, changed_keys, [*keys, "span"]),
            "changes & (seen | shiftleft(seen, 1))",
        )
        presence_flags = expr("getbit(seen, bit - 1) = 1 AS before"), expr(
            "getbit(seen, bit) = 1 AS after"
        )
        return diff.select(*_non_day_columns(df), "day_no", *presence_flags)

    @property
    def _flips(self) -> str:
        """SQL for the bitmask of days where ``seen`` differs from the previous day, excluding a span's first day."""
        step_count_sql = (
            f"least({len(self.days) - 1} - span * {_STEPS_PER_SPAN}, {_STEPS_PER_SPAN})"
        )
        return f"((seen ^ shiftleft(seen, 1)) & shiftleft(shiftleft(1L, {step_count_sql}) - 1, 1))"

    def _per_bit(self, masks: DataFrame, mask_sql: str) -> DataFrame:
        """Explode the bitmask ``mask_sql`` into one row per set ``bit``, with the corresponding ``day_no``."""
        last_bit = min(max(len(self.days) - 1, 0), _STEPS_PER_SPAN)
        return (
            masks.filter(f"({mask_sql}) != 0")
            .withColumn("bit", expr(f"explode(sequence(0, {last_bit}))"))
            .filter(f"getbit({mask_sql}, bit) = 1")
            .withColumn("day_no", expr(f"span * {_STEPS_PER_SPAN} + bit"))
        )


def _non_day_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "p_day"]
