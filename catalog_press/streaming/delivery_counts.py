"""Maintain running counts of the column metadata delivered for each database."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from catalog_press.functions.fingerprints import row_hash
from catalog_press.operators.skew import Lookup
from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sources.schemas import BIGINT, COLUMN, TEXT, schema_of
from catalog_press.sources.snapshots import Snapshots
from catalog_press.sources.workspace import releasing_intermediates, store
from catalog_press.streaming.job import StreamJob

_DELIVERY_KEY_FIELDS = dict.fromkeys(("p_day", "db_engine", "db_name"), TEXT)
_DISTINCT_COUNT_KEYS = {"distinct_rows": COLUMN.fields, "table_count": ["table_gdid"]}
_COUNT_FIELDS = dict.fromkeys(("row_count", *_DISTINCT_COUNT_KEYS), BIGINT)
_DEDUP_KEY_FIELDS = {
    "p_day": TEXT,
    "delivery": BIGINT,
    "counted": TEXT,
    "high": BIGINT,
    "low": BIGINT,
}


class DeliveryCountStream(StreamJob):
    """Count each database's column rows, distinct rows and distinct tables per day.

    The ``receipts`` table stores a 128-bit hash of each distinct row and table as a deduplication key, so
    duplicates are detected no matter how late they arrive. The keys are bucketed by day and database, and
    each micro-batch scans only its affected buckets, once.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        super().__init__(spark, location)
        dedup_schema = schema_of(**_DEDUP_KEY_FIELDS, batch_id=BIGINT)
        counts_schema = schema_of(**_DELIVERY_KEY_FIELDS, **_COUNT_FIELDS)
        self._receipts = UpsertTable(
            spark,
            f"{location}/receipts",
            dedup_schema,
            ["delivery"],
            _keep_earliest_batch,
            by_day=True,
        )
        self._counts = UpsertTable(
            spark,
            f"{location}/counts",
            counts_schema,
            list(_DELIVERY_KEY_FIELDS),
            _sum_counts,
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    @releasing_intermediates()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dedup_keys_df = (
            batch_df.select("p_day", "delivery", inline("receipts"))
            .dropna(subset=["counted"])
            .distinct()
        )
        affected = self._receipts.upsert(
            dedup_keys_df.withColumn("batch_id", lit(batch_id)), progress=batch_id
        )

        row_count_lookup = Lookup(
            batch_df.groupBy("delivery", *_DELIVERY_KEY_FIELDS).agg(
                count("*").alias("row_count")
            ),
            ["delivery"],
        )
        stored_keys_df = row_count_lookup.join(
            self._receipts.read_uncombined(affected.buckets), "left_semi"
        )
        new_keys_by_delivery = (
            _keep_earliest_batch(stored_keys_df)
            .filter(col("batch_id") == batch_id)
            .groupBy("delivery")
        )
        new_key_counts_df = new_keys_by_delivery.agg(
            *(
                count_if(col("counted") == name).alias(name)
                for name in _DISTINCT_COUNT_KEYS
            )
        )
        self._counts.upsert(
            store(
                row_count_lookup.rows.join(
                    new_key_counts_df, "delivery", "left"
                ).fillna(0)
            ).rows,
            progress=batch_id,
        )

    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        dedup_keys = array(
            _build_dedup_key("distinct_rows"),
            when(isnotnull("table_gdid"), _build_dedup_key("table_count")),
        )
        keyed_df = snapshots.columns.select(
            *_DELIVERY_KEY_FIELDS,
            row_hash(*_DELIVERY_KEY_FIELDS).alias("delivery"),
            dedup_keys.alias("receipts"),
        )
        return keyed_df.writeStream.foreachBatch(self.apply)


def _build_dedup_key(metric_name: str) -> Column:
    high, low = (
        row_hash(*_DISTINCT_COUNT_KEYS[metric_name], seed=seed) for seed in (1, 2)
    )
    return struct(
        lit(metric_name).alias("counted"), high.alias("high"), low.alias("low")
    )


def _keep_earliest_batch(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*_DEDUP_KEY_FIELDS).agg(F.min("batch_id").alias("batch_id"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DELIVERY_KEY_FIELDS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_FIELDS)
    )
