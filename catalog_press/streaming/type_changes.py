"""Alerts for columns whose data type changes."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from catalog_press.operators.skew import Lookup, lookup_join
from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sources.schemas import BIGINT, TEXT, schema_of
from catalog_press.sources.snapshots import Snapshots
from catalog_press.sources.workspace import releasing_intermediates, store
from catalog_press.streaming.job import StreamJob

_OBSERVATION_SCHEMA = schema_of(gdid=TEXT, column_type=TEXT, days=ArrayType(TEXT))
_ALERT_STRUCT = schema_of(p_day=TEXT, previous_day=TEXT, old_type=TEXT, new_type=TEXT)
_ALERTS_SCHEMA = schema_of(gdid=TEXT, batch_id=BIGINT, alerts=ArrayType(_ALERT_STRUCT))


class TypeChangeStream(StreamJob):
    """Maintain an alert for each day on which a column's type differs from its previously observed day.

    The job tracks the days on which each column was observed with each type. Late data can add, move or
    retract an alert, so each batch recomputes all alerts for those of its columns that have ever had more
    than one type. If a column has several types on one day, the lexicographic minimum is used. Observations
    and alerts are both bucketed by ID, and a batch reads and writes only the buckets containing its columns.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        super().__init__(spark, location)
        self._sightings = UpsertTable(
            spark,
            f"{location}/sightings",
            _OBSERVATION_SCHEMA,
            ["gdid"],
            _merge_observation_days,
        )
        self._alerts = UpsertTable(
            spark, f"{location}/alerts", _ALERTS_SCHEMA, ["gdid"], _get_latest_alerts
        )

    def read(self) -> DataFrame:
        return self._alerts.read().select("gdid", inline("alerts"))

    @releasing_intermediates()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = store(
            batch_df.groupBy("gdid", "column_type").agg(
                collect_set("p_day").alias("days")
            )
        ).rows
        upsert_result = self._sightings.upsert(updates_df, progress=batch_id)

        # Match columns on a hash of their ID. A collision only causes some alerts to be recomputed unnecessarily.
        id_hash = xxhash64("gdid").alias("id_hash")
        observations_df = self._sightings.read_uncombined(upsert_result.buckets).select(
            "*", id_hash
        )
        history_df = lookup_join(
            observations_df,
            updates_df.select(id_hash).distinct(),
            ["id_hash"],
            "left_semi",
        )
        has_multiple_types = expr(
            "min(xxhash64(column_type)) != max(xxhash64(column_type)) AS varies"
        )
        changed_columns = Lookup(
            history_df.groupBy("id_hash").agg(has_multiple_types).filter("varies"),
            ["id_hash"],
        )
        if changed_columns.count:
            alerts = _derive_alerts(
                changed_columns.join(observations_df, "left_semi")
            ).withColumn("batch_id", lit(batch_id))
            self._alerts.upsert(store(alerts).rows, progress=batch_id)

    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        return (
            snapshots.columns.select("gdid", "column_type", "p_day")
            .dropna()
            .writeStream.foreachBatch(self.apply)
        )


def _explode_days(sightings: DataFrame) -> DataFrame:
    return sightings.withColumn("p_day", explode("days"))


def _merge_observation_days(sightings: DataFrame) -> DataFrame:
    return (
        _explode_days(sightings)
        .groupBy("gdid", "column_type")
        .agg(collect_set("p_day").alias("days"))
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("gdid").agg(
        expr("max(batch_id) AS batch_id"), expr("max_by(alerts, batch_id) AS alerts")
    )


def _derive_alerts(sightings: DataFrame) -> DataFrame:
    """Compute all ``alerts`` for each column, at most one per day. An empty list retracts earlier alerts."""
    daily_types_df = (
        _explode_days(sightings)
        .groupBy("gdid", "p_day")
        .agg(F.min("column_type").alias("new_type"))
    )
    day_window = Window.partitionBy("gdid").orderBy("p_day")
    lag_columns = {
        "previous_day": lag("p_day").over(day_window),
        "old_type": lag("new_type").over(day_window),
    }
    alert = when(expr("old_type != new_type"), struct(*_ALERT_STRUCT.names))
    return (
        daily_types_df.withColumns(lag_columns)
        .groupBy("gdid")
        .agg(collect_list(alert).alias("alerts"))
    )
