"""Keyed state table for streaming jobs. Each micro-batch reads and writes only the buckets containing its keys."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from catalog_press import settings
from catalog_press.sinks.versioned_table import VersionLog
from catalog_press.sources.folders import NewFolder
from catalog_press.sources.frames import create_small_dataframe
from catalog_press.sources.schemas import INT, TEXT
from catalog_press.sources.snapshots import MAX_DAYS

_SINGLE_BUCKET_MAX_ROWS = 1024


@dataclass(frozen=True)
class AffectedBuckets:
    """The buckets an upsert wrote to (``buckets``) and those involved in rebucketing a section (``divided``)."""

    buckets: set[str]
    divided: set[str]


class UpsertTable:
    """A table hash-bucketed on ``keys``. With ``by_day``, each day is a separate section with its own buckets.

    An upsert appends a part to each bucket that receives rows and compacts any bucket that would exceed
    ``max_parts``. ``combine`` reduces rows to one per key and must give the same result regardless of earlier
    partial aggregation; by default all rows are kept. A section's bucket count doubles whenever its row count
    quadruples, so both the rows scanned for a single key and the buckets opened by a large batch grow only
    with the square root of the section size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | os.PathLike,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        by_day: bool = False,
        max_parts: int = 16,
        key_hash: Callable[..., Column] = xxhash64,
    ):
        self.spark, self.schema = spark, schema
        self._log = VersionLog(spark, location)
        self._keys = keys
        self._combine = combine
        self._by_day = by_day
        self._max_parts = max_parts
        self._key_hash = key_hash

    @property
    def progress(self) -> object:
        return self._log.current()["progress"]

    def upsert(self, df: DataFrame, progress: object) -> AffectedBuckets:
        """Upsert rows and return the affected buckets.

        Replays are idempotent: if ``progress`` matches the last commit, skip the write and return that commit's buckets.
        """
        if self.progress != progress:
            self._write(df.select(*self.schema.names).to(self.schema), progress)
        version = self._log.current()
        return AffectedBuckets(set(version["touched"]), set(version["divided"]))

    def read(self) -> DataFrame:
        """Read the table, reduced to one row per key by ``combine``."""
        return self._combine(self.read_uncombined())

    def read_uncombined(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without applying ``combine``."""
        parts_by_bucket = self._log.current().get("buckets", {})
        selected_buckets = (
            parts_by_bucket if buckets is None else parts_by_bucket.keys() & buckets
        )
        paths = (
            f"{self._log.root.path}/{part}/bucket={bucket}"
            for bucket in selected_buckets
            for part in parts_by_bucket[bucket]
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_newest(self, buckets: Collection[str]) -> DataFrame:
        """Read each bucket's latest part: the last upserted rows, or all rows if that upsert compacted the bucket."""
        parts_by_bucket = self._log.current()["buckets"]
        paths = (
            f"{self._log.root.path}/{parts_by_bucket[bucket][-1]}/bucket={bucket}"
            for bucket in buckets
        )
        return self.spark.read.schema(self.schema).parquet(*paths)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column formatted as ``<section>-<number>``."""
        return self._with_bucket(df, self._log.current().get("sizes", {}))

    def _write(self, df: DataFrame, progress: object) -> None:
        version = self._log.current()
        parts_by_bucket = version.get("buckets", {})
        old_sizes = Counter(version.get("sizes", {}))
        incoming_counts = dict(self.with_bucket(df).groupBy("bucket").count().collect())
        new_sizes = old_sizes.copy()
        for bucket, count in incoming_counts.items():
            new_sizes[_get_bucket_section(bucket)] += count

        sections_to_rebucket = {
            section
            for section in new_sizes
            if _bucket_count(new_sizes[section]) > _bucket_count(old_sizes[section])
        }
        buckets_to_compact = {
            bucket
            for bucket in parts_by_bucket
            if _get_bucket_section(bucket) in sections_to_rebucket
        }
        buckets_to_compact |= {
            bucket
            for bucket in incoming_counts
            if len(parts_by_bucket.get(bucket, ())) >= self._max_parts
        }
        output_df = self.read_uncombined(buckets_to_compact).union(df)
        output_df = self._with_bucket(
            self._combine(output_df) if buckets_to_compact else output_df, new_sizes
        )
        part = NewFolder(self._log.root, "part")
        writer = (
            output_df.hint("rebalance", "bucket")
            .write.mode("append")
            .partitionBy("bucket")
        )
        writer.parquet(
            part.path, compression=settings.get_compression_codec(self.spark)
        )

        written_buckets = [
            name.removeprefix("bucket=")
            for name in part.names()
            if name.startswith("bucket=")
        ]
        new_parts_by_bucket = {
            bucket: parts
            for bucket, parts in parts_by_bucket.items()
            if bucket not in buckets_to_compact
        }
        new_parts_by_bucket |= {
            bucket: [*new_parts_by_bucket.get(bucket, ()), part.name]
            for bucket in written_buckets
        }
        self._log.commit(
            part,
            parts=sorted(
                {name for parts in new_parts_by_bucket.values() for name in parts}
            ),
            progress=progress,
            buckets=new_parts_by_bucket,
            sizes=new_sizes,
            touched=written_buckets,
            divided=[
                bucket
                for bucket in {*written_buckets, *buckets_to_compact}
                if _get_bucket_section(bucket) in sections_to_rebucket
            ],
        )

    def _with_bucket(self, df: DataFrame, section_sizes: dict[str, int]) -> DataFrame:
        bucket_counts = (
            (section, _bucket_count(size)) for section, size in section_sizes.items()
        )
        bucket_counts_df = broadcast(
            create_small_dataframe(
                self.spark, bucket_counts, _section=TEXT, _buckets=INT
            )
        )
        bucket_number = pmod(self._key_hash(*self._keys), coalesce("_buckets", lit(1)))
        joined_df = df.withColumn("_section", self._section()).join(
            bucket_counts_df, "_section", "left"
        )
        return joined_df.select(
            *df.columns, concat_ws("-", "_section", bucket_number).alias("bucket")
        )

    def _section(self) -> Column:
        # Name the section by a hash because p_day can be an arbitrary string.
        return (
            pmod(xxhash64("p_day"), lit(MAX_DAYS)).cast("string")
            if self._by_day
            else lit("all")
        )


def _get_bucket_section(bucket: str) -> str:
    return bucket.partition("-")[0]


def _bucket_count(row_count: int) -> int:
    return 2 ** math.ceil(math.log2(max(row_count / _SINGLE_BUCKET_MAX_ROWS, 1)) / 2)
