"""Read the daily snapshots of databases, tables and columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from catalog_press.functions.days import (
    EARLIEST_DAY,
    LATEST_DAY,
    check_day,
    is_day,
    resolve_day,
    shift_day,
)
from catalog_press.sources.frames import union_all
from catalog_press.sources.parquet import read_with_small_splits
from catalog_press.sources.schemas import (
    COLUMN,
    DATABASE,
    RESOURCE_KINDS,
    RESOURCE_SCHEMA,
    TABLE,
    TEXT,
    ResourceKind,
)

# Upper bound on plausible distinct snapshot days, which makes a list of days safe to collect to the driver.
MAX_DAYS = 100_000

_LOOK_BACK_DAYS = (1, 7, 60)


class Snapshots:
    """The three snapshot tables, loaded lazily so a job reads only the ones it needs."""

    def __init__(self, loader: Callable[[ResourceKind], DataFrame]):
        self._load = cache(loader)

    @classmethod
    def of(
        cls, databases: DataFrame, tables: DataFrame, columns: DataFrame
    ) -> Snapshots:
        """Wrap three batch or streaming DataFrames."""
        dfs_by_kind = dict(zip(RESOURCE_KINDS, (databases, tables, columns)))
        return cls(lambda kind: _with_text_day(kind, dfs_by_kind[kind]))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Snapshots:
        """Read ``meta_db.parquet``, ``meta_table.parquet`` and ``meta_column.parquet`` from a folder."""
        paths = {
            kind: f"{folder}/{kind.source_table}.parquet" for kind in RESOURCE_KINDS
        }
        return cls(
            lambda kind: _with_text_day(
                kind, read_with_small_splits(spark, paths[kind])
            )
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, databases: str, tables: str, columns: str
    ) -> Snapshots:
        """Read three tables or views from the session catalog, regardless of storage format."""
        table_names = dict(zip(RESOURCE_KINDS, (databases, tables, columns)))
        return cls(lambda kind: _with_text_day(kind, spark.table(table_names[kind])))

    def __getitem__(self, kind: ResourceKind) -> DataFrame:
        return self._load(kind)

    @property
    def databases(self) -> DataFrame:
        return self[DATABASE]

    @property
    def tables(self) -> DataFrame:
        return self[TABLE]

    @property
    def columns(self) -> DataFrame:
        return self[COLUMN]

    def map(
        self, transform: Callable[[ResourceKind, DataFrame], DataFrame]
    ) -> Snapshots:
        """Apply a transformation to each of the three tables."""
        return Snapshots(lambda kind: transform(kind, self[kind]))

    def on(self, day: str) -> Snapshots:
        """Filter the snapshots to a single day."""
        check_day(day)
        return self.map(lambda _, df: filter_day(df, day))

    def between(self, first_day: str, last_day: str) -> Snapshots:
        """Filter the snapshots to an inclusive date range."""
        in_range = col("p_day").between(check_day(first_day), check_day(last_day))
        return self.map(lambda _, df: df.filter(in_range))

    def due(
        self,
        processed_days: Sequence[str],
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> Snapshots:
        """Select the input for an incremental run: all unprocessed days, or a date range if either bound is given."""
        if first_day or last_day:
            return self.between(first_day or EARLIEST_DAY, last_day or LATEST_DAY)
        return self.map(lambda _, df: df.filter(~col("p_day").isin(*processed_days)))

    def day_before(self, day: str) -> str | None:
        """Return the latest day before ``day`` that has data, or None.

        The lookback window widens progressively, so usually only one day is scanned.
        """
        for lookback in (*_LOOK_BACK_DAYS, None):
            if day == EARLIEST_DAY:
                return None
            first_day = (
                shift_day(day, -lookback)
                if lookback and day > shift_day(EARLIEST_DAY, lookback)
                else EARLIEST_DAY
            )
            if counts := self.between(first_day, shift_day(day, -1)).rows_per_day():
                return max(counts)
            day = first_day
        return None

    def pooled(
        self,
        transform: Callable[[ResourceKind, DataFrame], DataFrame],
        kinds: Iterable[ResourceKind] = RESOURCE_KINDS,
    ) -> DataFrame:
        """Transform the tables to a common schema and union them, with ``resource_type`` as the first column."""
        return union_all(
            transform(kind, self[kind]).select(
                lit(kind.resource_type).alias("resource_type"), "*"
            )
            for kind in kinds
        )

    def rows_per_day(self) -> dict[str, int]:
        """Return the input row count for each valid day, in date order."""
        counts = count_rows_by_day(self.pooled(lambda _, df: df.select("p_day")))
        return {day: count for day, count in counts.items() if is_day(day)}


Source = Snapshots | str | os.PathLike


def open_snapshots(spark: SparkSession, source: Source) -> Snapshots:
    """Open a folder of Parquet snapshots, or return ``source`` unchanged if it is already a ``Snapshots``."""
    return (
        source
        if isinstance(source, Snapshots)
        else Snapshots.from_folder(spark, source)
    )


def read_published(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read ``published_resource.parquet``, the externally written resource table in the snapshot folder."""
    return spark.read.schema(RESOURCE_SCHEMA).parquet(
        f"{folder}/published_resource.parquet"
    )


def filter_day(df: DataFrame, day: str) -> DataFrame:
    """Filter to a single day, using a literal predicate to enable partition and row group pruning."""
    return df.filter(f"p_day = '{check_day(day)}'")


def with_run_day(df: DataFrame, day: str | None = None) -> DataFrame:
    """Set ``p_day`` to the run day, which defaults to today."""
    return df.withColumn("p_day", lit(resolve_day(df.sparkSession, day)))


def count_rows_by_day(df: DataFrame) -> dict[str, int]:
    """The number of rows for each value of ``p_day``, in text order."""
    counts = (
        df.filter("p_day IS NOT NULL")
        .groupBy("p_day")
        .count()
        .orderBy("p_day")
        .take(MAX_DAYS + 1)
    )
    if len(counts) > MAX_DAYS:
        raise ValueError(
            f"p_day has more than {MAX_DAYS} different values, so it is no snapshot day"
        )
    return dict(counts)


def _with_text_day(kind: ResourceKind, df: DataFrame) -> DataFrame:
    if "p_day" not in df.columns:
        raise ValueError(f"{kind.source_table} lacks required fields: p_day")
    # Partition discovery infers a date type from p_day=... folder names.
    if df.schema["p_day"].dataType != TEXT:
        return df.withColumn("p_day", col("p_day").cast("string"))
    return df
