"""A Parquet table with one directory and one registered partition per day."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from catalog_press import settings
from catalog_press.functions.days import EARLIEST_DAY, check_day, is_day
from catalog_press.sources.folders import Folder
from catalog_press.sources.schemas import RESOURCE_SCHEMA
from catalog_press.sources.workspace import create_work_folder

_PARTITION_PREFIX = "p_day="
_SUCCESS_MARKER = "_SUCCESS"
_RETENTION_MARKER = "_kept_from"


class DayTable:
    """An external table with daily partitions at ``<location>/p_day=<day>``, created if it doesn't exist.

    Each partition is written directly to its directory. A full table overwrite would drop the other
    partitions, and a dynamic partition overwrite would leave stale rows in one that has become empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | os.PathLike,
        schema: StructType = RESOURCE_SCHEMA,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.root = Folder(spark, location)
        self._levels: list[str] | None = None

    @classmethod
    def trial(
        cls, spark: SparkSession, label: str, schema: StructType = RESOURCE_SCHEMA
    ) -> DayTable:
        """Return a scratch table in a work directory, for running a job without modifying production tables."""
        work_dir = create_work_folder(spark, label)
        return cls(spark, work_dir.name, work_dir.path, schema)

    def create(self) -> None:
        """Create the table if it is missing; otherwise validate its location and daily partitioning.

        Other methods call this as needed.
        """
        if self._levels:
            return
        if self.spark.catalog.tableExists(self.name):
            self._levels = self._existing_levels()
        else:
            self.root.make()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
                "USING parquet PARTITIONED BY (p_day) LOCATION :location",
                {"name": self.name, "location": self.root.path},
            )
            self._levels = ["p_day"]

    def check_writable(self) -> None:
        """Raise ``ValueError`` unless the table is partitioned only by ``p_day`` and has the expected schema."""
        self.create()
        if self._levels != ["p_day"]:
            raise ValueError(
                f"{self.name} is partitioned by {', '.join(self._levels)}, not by p_day alone"
            )
        actual_types = {
            field.name: field.dataType for field in self.spark.table(self.name).schema
        }
        if actual_types != {field.name: field.dataType for field in self.schema}:
            raise ValueError(
                f"{self.name} has other columns than {self.schema.toDDL()}"
            )

    def folder_of(self, day: str) -> str:
        return f"{self.root.path}/{_PARTITION_PREFIX}{check_day(day)}"

    def publish(self, df: DataFrame, day: str) -> None:
        """Overwrite the day's partition with ``df`` and register it."""
        self.overwrite_day(df, day)
        self.register_days([day])

    def publish_together(self, df: DataFrame, days: Sequence[str]) -> None:
        """Overwrite multiple partitions in one pass. ``p_day`` is stored only in the directory names."""
        self.check_writable()
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, collect_set("p_day").alias("days")
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("p_day").parquet(
            self.root.path, compression=settings.get_compression_codec(self.spark)
        )
        for day in days:
            if day in observation.get["days"]:
                Folder(self.spark, self.folder_of(day)).write_text(_SUCCESS_MARKER, "")
            else:
                self.overwrite_day(
                    self.spark.createDataFrame([], self.schema).limit(0), day
                )
        self.register_days(days)

    def overwrite_day(self, df: DataFrame, day: str) -> None:
        """Overwrite the partition directory. ``p_day`` is also stored in the files for path-based readers."""
        partition_path = self.folder_of(day)
        self.check_writable()
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            partition_path, compression=settings.get_compression_codec(self.spark)
        )

    def register_days(self, days: Iterable[str]) -> list[str]:
        """Register missing partitions and return their days. Existing partitions keep their location."""
        new_days = sorted(set(days) - set(self.registered_days()))
        for day in new_days:
            self._sql(
                "ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION (p_day = :day) LOCATION :folder",
                day=day,
                folder=self.folder_of(day),
            )
        self.spark.catalog.refreshTable(self.name)
        return new_days

    def unregister_days(self, days: Iterable[str]) -> None:
        """Drop the given days' partitions from the catalog without deleting their files."""
        self.check_external()
        days = set(days)
        for partition in self._partitions():
            if partition["p_day"] in days:
                self._on_partition(
                    "ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS", partition
                )

    def check_external(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType == "MANAGED"
        ):
            raise ValueError(
                f"{self.name} is a managed table, so unregistering a day would delete its files"
            )

    def point_day(self, day: str, folder: str) -> None:
        """Set a registered partition's location to ``folder``."""
        self._sql(
            "ALTER TABLE IDENTIFIER(:name) PARTITION (p_day = :day) SET LOCATION :folder",
            day=day,
            folder=folder,
        )
        self.spark.catalog.refreshTable(self.name)

    def registered_days(self) -> list[str]:
        """Return the days that have a partition registered in the catalog."""
        return sorted(
            filter(is_day, {partition["p_day"] for partition in self._partitions()})
        )

    def registered_folders(self, day: str | None = None) -> list[str]:
        """Return partition locations for one day or all days. They may have been set to any path externally."""
        partitions = (
            partition
            for partition in self._partitions()
            if day in (None, partition["p_day"])
        )
        return [
            self._location(
                self._on_partition("DESCRIBE EXTENDED IDENTIFIER(:name)", spec)
            )
            for spec in partitions
        ]

    def kept_from(self) -> str:
        """Return the retention cutoff. Earlier days are expired even if their directories still exist."""
        return max(
            filter(is_day, (self.root / _RETENTION_MARKER).names()),
            default=EARLIEST_DAY,
        )

    def keep_from(self, day: str) -> None:
        """Mark all days before ``day`` as expired. The retention cutoff only moves forward."""
        if check_day(day) > self.kept_from():
            (self.root / _RETENTION_MARKER).write_text(day, "")

    def written_days(self) -> list[str]:
        """Return the days that have a partition directory, including incomplete ones."""
        values = (
            name.removeprefix(_PARTITION_PREFIX)
            for name in self.root.names()
            if name.startswith(_PARTITION_PREFIX)
        )
        return sorted(filter(is_day, values))

    def is_complete(self, day: str) -> bool:
        """Return whether the partition's last write completed, based on its ``_SUCCESS`` marker."""
        return self.root.has(f"{_PARTITION_PREFIX}{check_day(day)}/{_SUCCESS_MARKER}")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the table through the catalog, optionally filtered to the given days."""
        self.create()
        df = self.spark.table(self.name).select(*self.schema.names)
        return df if days is None else df.filter(col("p_day").isin(*days))

    def read_folder(self, day: str) -> DataFrame:
        """Read a partition directory by path, whether or not it is registered."""
        return self.spark.read.schema(self.schema).parquet(self.folder_of(day))

    def _sql(self, statement: str, **params: str) -> DataFrame:
        self.create()
        return self.spark.sql(statement, {"name": self.name, **params})

    def _on_partition(self, statement: str, partition: dict[str, str]) -> DataFrame:
        params = {
            f"value_{index}": value for index, value in enumerate(partition.values())
        }
        spec = ", ".join(
            f"`{column}` = :{param}" for column, param in zip(partition, params)
        )
        return self._sql(f"{statement} PARTITION ({spec})", **params)

    def _partitions(self) -> list[dict[str, str]]:
        paths = (
            row[0].split("/")
            for row in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        )
        return [
            dict(map(unquote, segment.split("=", 1)) for segment in path)
            for path in paths
        ]

    def _existing_levels(self) -> list[str]:
        partition_cols = [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        if partition_cols[:1] != ["p_day"]:
            raise ValueError(f"{self.name} is not partitioned by p_day first")
        location = self._location(
            self.spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name})
        )
        if location != self.root.path:
            raise ValueError(f"{self.name} lies in {location}, not in {self.root.path}")
        return partition_cols

    def _location(self, describe_df: DataFrame) -> str:
        location = next(
            value for label, value, _ in describe_df.collect() if label == "Location"
        )
        return Folder(self.spark, location).path
