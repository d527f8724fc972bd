"""Track the latest known state of every table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from catalog_press.functions.engines import reported_size
from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sources.schemas import BIGINT, TEXT, schema_of
from catalog_press.sources.snapshots import Snapshots
from catalog_press.streaming.job import StreamJob

# Order matters: states are compared field by field to select the latest.
_STATE_FIELDS = {
    "last_day": TEXT,
    "update_time": TEXT,
    "table_name": TEXT,
    "db_name": TEXT,
    "status": TEXT,
    "owner_name": TEXT,
    "space_used": BIGINT,
}


class CurrentTableStream(StreamJob):
    """Maintain one row per table with its first-seen day and latest state. Late rows never overwrite newer state."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        super().__init__(spark, location)
        schema = schema_of(gdid=TEXT, first_day=TEXT, **_STATE_FIELDS)
        self._tables = UpsertTable(
            spark, f"{location}/tables", schema, ["gdid"], _merge_latest_states
        )

    def read(self) -> DataFrame:
        return self._tables.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tables.upsert(_merge_latest_states(batch_df), progress=batch_id)

    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        day = col("p_day")
        states_df = snapshots.tables.withColumns(
            {"first_day": day, "last_day": day, "space_used": reported_size()}
        )
        valid_df = states_df.filter("gdid IS NOT NULL").select(
            "gdid", "first_day", *_STATE_FIELDS
        )
        return valid_df.writeStream.foreachBatch(self.apply)


def _merge_latest_states(states: DataFrame) -> DataFrame:
    merged_df = states.groupBy("gdid").agg(
        F.min("first_day").alias("first_day"),
        F.max(struct(*_STATE_FIELDS)).alias("state"),
    )
    return merged_df.select("gdid", "first_day", "state.*")
