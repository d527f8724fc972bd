"""Base class and landing zone reader shared by all streaming jobs."""

import os
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from catalog_press.sources.schemas import ResourceKind
from catalog_press.sources.snapshots import Snapshots


def read_landing_streams(
    spark: SparkSession,
    landing_dir: str | os.PathLike,
    files_per_batch: int | None = None,
) -> Snapshots:
    """Stream the Parquet files that arrive in ``<landing_dir>/meta_db``, ``meta_table`` and ``meta_column``."""

    def read_stream(kind: ResourceKind) -> DataFrame:
        reader = spark.readStream.schema(kind.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing_dir}/{kind.source_table}")

    return Snapshots(read_stream)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one location and resumes from it on restart."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.location = os.fspath(location)

    def start(self, snapshots: Snapshots, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``. Without one, process available data and stop."""
        writer = self._writer(snapshots).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, snapshots: Snapshots) -> DataFrame:
        """Process all available data and return the output."""
        self.start(snapshots).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored output as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""
