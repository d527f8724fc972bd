"""Skew-aware joins for data where a few keys account for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    floor,
    lit,
    log2,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from catalog_press import settings
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import BIGINT, INT
from catalog_press.sources.workspace import MaterializedRows, store

# Cap the number of hot keys to bound how much data is collected and broadcast.
# Any key beyond the cap has less than 0.01% of the rows and is treated as a regular key.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 200
_BYTES_PER_VALUE = 16
# A 64-bit Bloom filter slot has a 0.5% false positive rate with 4 keys; with 32, most non-matching keys pass.
_KEYS_PER_SLOT, _MOST_KEYS_PER_SLOT = 4, 32
_MARKS_PER_KEY = 4


@dataclass(frozen=True)
class HotKeys:
    """Key values with more rows than a single task should process.

    Hot keys only affect how rows are distributed across tasks, never the result.
    """

    keys: Sequence[str]
    tasks_by_hash: dict[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling, in a single pass that reads only the key columns."""
        rows_per_task = rows_per_task or settings.get_hot_key_rows(rows.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_task)
        samples_per_task = fraction * rows_per_task
        sample_counts = (
            rows.select(_key_hash(keys))
            .sample(fraction, seed=0)
            .groupBy("_key_hash")
            .count()
        )
        top_keys = (
            sample_counts.filter(f"count > {samples_per_task}")
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            keys,
            {
                key_hash: math.ceil(count / samples_per_task)
                for key_hash, count in top_keys
            },
        )

    @property
    def task_count(self) -> int:
        """Total number of tasks needed for the hot keys, or 0 if there are none."""
        return sum(self.tasks_by_hash.values())

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into regular-key rows and hot-key rows."""
        with_task_counts = self._with_tasks(rows)
        return with_task_counts.filter("_tasks = 1").drop(
            "_tasks"
        ), with_task_counts.filter("_tasks > 1").drop("_tasks")

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        salt: str | None = None,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, salting each hot key in ``rows`` across multiple tasks.

        The default salt hashes the row's atomic columns and source partition ID, so even exact duplicates
        can be spread out. A retried task sends its rows to the same shuffle partitions.
        """
        if not self.tasks_by_hash:
            return rows.join(other, list(self.keys), how)
        atomic_cols = (
            _quote_identifier(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
        salt = salt or f"xxhash64({', '.join([*atomic_cols, 'spark_partition_id()'])})"
        salted = self._with_tasks(rows).withColumn(
            "_salt", expr(f"if(_tasks = 1, 0, int(pmod({salt}, _tasks)))")
        )
        replicated = self._with_tasks(other).withColumn(
            "_salt", expr("explode(sequence(0, _tasks - 1))")
        )
        return (
            salted.drop("_tasks")
            .join(replicated.drop("_tasks"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _with_tasks(self, rows: DataFrame) -> DataFrame:
        hot_keys = create_small_dataframe(
            rows.sparkSession, self.tasks_by_hash.items(), _key_hash=BIGINT, _tasks=INT
        )
        joined = rows.select("*", _key_hash(self.keys)).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.drop("_key_hash").fillna({"_tasks": 1})


class Lookup:
    """A materialized lookup table with size statistics and few rows per key, for joining to larger tables."""

    def __init__(self, rows: DataFrame | MaterializedRows, keys: Sequence[str]):
        self._stored = (
            rows
            if isinstance(rows, MaterializedRows)
            else store(rows, size=zeroifnull(F.sum(_estimate_row_bytes(rows))))
        )
        self.keys = list(keys)
        self.rows = self._stored.rows
        self.count = self._stored.count

    @classmethod
    def several(
        cls, rows: DataFrame, keys: Sequence[str], *conditions: Column
    ) -> list[Lookup]:
        """Build one lookup per filter condition, materializing and sizing them all in a single pass."""
        sizes = (
            zeroifnull(F.sum(when(condition, _estimate_row_bytes(rows))))
            for condition in conditions
        )
        stored = store(
            rows, sizes=array(*sizes), counts=array(*map(count_if, conditions))
        )
        return [
            cls(
                MaterializedRows(
                    stored.rows.filter(condition), count, {"size": size}, stored.folder
                ),
                keys,
            )
            for condition, count, size in zip(
                conditions, stored.measures["counts"], stored.measures["sizes"]
            )
        ]

    def split(self, priority_col: str) -> tuple[Lookup, Lookup]:
        """Split into the top rows that fit in a broadcast and the rest, by ``priority_col`` (must be positive)."""
        bucket = floor(log2(priority_col))
        bucket_stats = (
            self.rows.groupBy(bucket)
            .agg(F.count("*"), F.sum(_estimate_row_bytes(self.rows)))
            .collect()
        )
        limit, count, size, in_broadcast = (
            settings.get_broadcast_bytes(self.rows.sparkSession),
            0,
            0,
            lit(False),
        )
        for bucket_id, bucket_rows, bucket_bytes in sorted(bucket_stats, reverse=True):
            if size + bucket_bytes > limit:
                break
            count, size, in_broadcast = (
                count + bucket_rows,
                size + bucket_bytes,
                bucket >= bucket_id,
            )

        def build_subset(condition: Column, count: int, size: int) -> Lookup:
            return Lookup(
                MaterializedRows(
                    self.rows.filter(condition),
                    count,
                    {"size": size},
                    self._stored.folder,
                ),
                self.keys,
            )

        return build_subset(in_broadcast, count, size), build_subset(
            ~in_broadcast, self.count - count, self._stored.measures["size"] - size
        )

    def narrow(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Prefilter ``rows`` by the lookup's keys without shuffling them. May keep false positives.

        The keys are broadcast as a Bloom filter. Its size is capped at the broadcast limit, at the cost of precision.
        """
        return self._sift(rows, on or self.keys)[0]

    def annotate(self, rows: DataFrame) -> DataFrame:
        """Left join ``rows`` to the lookup, shuffling only candidate matches. May scan ``rows`` twice."""
        if self._stored.measures["size"] <= settings.get_broadcast_bytes(
            rows.sparkSession
        ):
            return self.join(rows, "left")
        candidates, unmatched = self._sift(rows, self.keys)
        joined = HotKeys.find(rows, self.keys).join(
            candidates, self.rows.hint("merge"), "left"
        )
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def join(
        self, rows: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``rows`` (the left side) to the lookup. Use ``on`` if the left join keys have different names.

        A small lookup is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled and
        hot keys are salted; inner and semi joins also filter out most unmatched rows before the shuffle.
        """
        keys = list(on or self.keys)
        lookup = self.rows.withColumnsRenamed(dict(zip(self.keys, keys)))
        limit = settings.get_broadcast_bytes(rows.sparkSession)
        if self._stored.measures["size"] <= limit:
            return rows.join(broadcast(lookup), keys, how)

        hot_keys = HotKeys.find(rows, keys)
        if how in ("inner", "left_semi"):
            rows = self.narrow(rows, keys)
        return hot_keys.join(rows, lookup.hint("merge"), how)

    def _sift(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and definite non-matches using a Bloom filter of the lookup's keys."""
        max_slots = settings.get_broadcast_bytes(rows.sparkSession) // (
            2 * _BYTES_PER_VALUE
        )
        if self.count >= max_slots * _MOST_KEYS_PER_SLOT:
            return rows, rows.limit(0)
        num_slots = min(self.count // _KEYS_PER_SLOT + 1, max_slots)
        slot = expr(
            f"shiftrightunsigned(_key_hash, {6 * _MARKS_PER_KEY}) % {num_slots}"
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))"
            for n in range(_MARKS_PER_KEY)
        )
        hashes = self.rows.select(_key_hash(self.keys))
        bloom_filter = hashes.groupBy(slot.alias("_slot")).agg(
            expr(f"bit_or({bitmask}) AS _marks")
        )
        probed = rows.select("*", _key_hash(keys)).join(
            broadcast(bloom_filter), slot == col("_slot"), "left"
        )
        may_match = expr(f"(({bitmask}) & ~coalesce(_marks, 0L)) = 0")
        temp_cols = ("_key_hash", "_slot", "_marks")
        return probed.filter(may_match).drop(*temp_cols), probed.filter(
            ~may_match
        ).drop(*temp_cols)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a single-use ``Lookup``."""
    return Lookup(lookup, keys).join(rows, how)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("_key_hash")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_exprs = [f"{_BYTES_PER_VALUE * len(rows.schema)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({_quote_identifier(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({_quote_identifier(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))
