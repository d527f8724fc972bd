"""Streaming jobs that publish resource rows incrementally as snapshots arrive."""

import os
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from catalog_press import settings
from catalog_press.functions.days import parse_day
from catalog_press.functions.text import fill_null_text
from catalog_press.operators.documents import (
    build_column_rows,
    build_database_rows,
    table_rows,
)
from catalog_press.operators.skew import Lookup
from catalog_press.sinks.day_table import DayTable
from catalog_press.sinks.upsert_table import UpsertTable
from catalog_press.sources.folders import Folder
from catalog_press.sources.schemas import (
    COLUMN,
    DATABASE,
    RESOURCE_KINDS,
    RESOURCE_SCHEMA,
    TABLE,
    TEXT,
    ResourceKind,
    schema_of,
)
from catalog_press.sources.snapshots import Snapshots
from catalog_press.sources.workspace import releasing_intermediates, store
from catalog_press.streaming.job import StreamJob

_ALL_FIELD_TYPES = {
    field.name: field.dataType for kind in RESOURCE_KINDS for field in kind.schema
}
_JOURNAL_SCHEMA = schema_of(resource_type=TEXT, table_id=TEXT, **_ALL_FIELD_TYPES)
_JOURNAL_LAYOUT = "entries", ["table_id", "p_day"], F.hash
_LEGACY_JOURNAL_LAYOUT = "journal", ["table_id"], xxhash64
# Fields omitted from a column's entry in a table document. ``table_id`` identifies the parent table.
_NON_ENTRY_FIELDS = (
    "gdid",
    "gdid_md5",
    "table_gdid",
    "category",
    "db_name",
    "table_name",
)
_OPEN_FILES_PER_TASK = 16
_FILES_PER_SEGMENT = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class ColumnDocumentStream(StreamJob):
    """Append a resource row for each column as it is collected, with exactly-once semantics.

    Readers must use Spark's metadata log in the output directory, which lists the files of committed batches.
    """

    def read(self) -> DataFrame:
        return self.spark.read.schema(RESOURCE_SCHEMA).parquet(
            f"{self.location}/resources"
        )

    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        rows = build_column_rows(snapshots.columns.filter(isnotnull(parse_day())))
        return (
            rows.writeStream.format("parquet")
            .partitionBy("p_day")
            .option("path", f"{self.location}/resources")
        )


class CatalogStream(StreamJob):
    """Incrementally maintain a resource table, handling out-of-order and late-arriving columns.

    ``table`` is a view exposing the seven published columns of ``segments``, which is partitioned by day and
    segment. Database and column documents are immutable, so each batch writes them to its own segment. Table
    and column rows are also upserted into a journal bucketed by day and table, and each bucket maps to a segment
    of table documents. A batch renders only the tables that it has rows for or whose bucket it compacts, and
    rewrites only their segments. Every write overwrites whole segments, so replays are idempotent.

    Retention applies to ``segments``. Rows for days that have expired there are ignored.
    """

    def __init__(self, spark: SparkSession, location: str | os.PathLike, table: str):
        super().__init__(spark, location)
        self.table = table
        self.segments = DayTable(
            spark,
            re.sub(r"(`?)$", r"_segments\1", table, count=1),
            f"{location}/resources",
        )
        # Bucket by the hash Spark uses to join tables to their column lists, unless the location has a legacy journal.
        self._follows_join = not Folder(spark, location).has("journal")
        name, keys, key_hash = (
            _JOURNAL_LAYOUT if self._follows_join else _LEGACY_JOURNAL_LAYOUT
        )
        self._journal = UpsertTable(
            spark,
            f"{location}/{name}",
            _JOURNAL_SCHEMA,
            keys,
            by_day=True,
            key_hash=key_hash,
        )
        if not spark.catalog.tableExists(self.segments.name):
            self.segments.root.make()
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:table) ({RESOURCE_SCHEMA.toDDL()}, segment STRING) USING parquet "
                "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (p_day, segment) LOCATION :location",
                {"table": self.segments.name, "location": self.segments.root.path},
            )
            spark.catalog.recoverPartitions(self.segments.name)
            retention_cutoff = self.segments.kept_from()
            self.segments.unregister_days(
                day for day in self.segments.written_days() if day < retention_cutoff
            )
        published_columns = ", ".join(RESOURCE_SCHEMA.names)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {published_columns} FROM {self.segments.name}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    @releasing_intermediates()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._unexpired(batch_df)
        is_replay = self._journal.progress == batch_id
        upsert_result = self._journal.upsert(_as_entries(batch_df), progress=batch_id)
        # An interrupted overwrite may have left a segment incomplete, so a replay rebuilds every affected bucket.
        rebuild_buckets = upsert_result.divided | (
            upsert_result.buckets if is_replay else set()
        )
        journal_df = self._journal.read_uncombined(rebuild_buckets)

        rows = _database_and_column_rows(batch_df).withColumn(
            "segment", lit(f"batch-{batch_id}")
        )
        if incremental_buckets := upsert_result.buckets - rebuild_buckets:
            # Matching on hashes is safe: a collision only causes an unchanged table to be rendered again.
            delta_df = self._journal.read_newest(incremental_buckets)
            changed_tables = Lookup(
                delta_df.select(_table_hash("table_id")).distinct(), ["table_hash"]
            )
            entries_df = self._journal.read_uncombined(incremental_buckets).select(
                "*", _table_hash("table_id")
            )
            journal_df = journal_df.unionByName(
                store(
                    changed_tables.join(entries_df, "left_semi").drop("table_hash")
                ).rows
            )
            rows = rows.unionByName(self._standing(incremental_buckets, changed_tables))

        journal_df = self._journal.with_bucket(
            self._unexpired(journal_df)
        ).withColumnRenamed("bucket", "segment")
        # Table rows are a small fraction of the journal and are read several times, so materialize them once.
        tables = store(
            _filter_by_kind(journal_df, TABLE), filled=collect_set(_day_and_segment())
        )
        columns_df = _filter_by_kind(journal_df, COLUMN).withColumn(
            "table_gdid", col("table_id")
        )
        self._replace_segments(
            rows,
            table_rows(tables.rows, columns_df, keep=["segment"]),
            upsert_result.buckets,
        )
        if upsert_result.divided:
            self._empty_vacated(upsert_result.divided, tables.measures["filled"])

    def _standing(self, buckets: set[str], changed_tables: Lookup) -> DataFrame:
        """Return the buckets' unchanged documents, shuffling only segments with many files to compact them."""
        documents_df = self._segments_of(buckets)
        file_counts = Counter(
            path.split("/")[-2].removeprefix("segment=")
            for path in documents_df.inputFiles()
        )
        fragmented_segments = [
            segment
            for segment, count in file_counts.items()
            if count >= _FILES_PER_SEGMENT
        ]
        unchanged_df = changed_tables.join(
            documents_df.select("*", _table_hash("gdid")), "left_anti"
        ).drop("table_hash")
        needs_compaction = col("segment").isin(*fragmented_segments)
        return unchanged_df.filter(~needs_compaction).union(
            unchanged_df.filter(needs_compaction).hint("rebalance", "segment")
        )

    def _replace_segments(
        self, rows: DataFrame, rendered_df: DataFrame, buckets: set[str]
    ) -> None:
        """Write the batch's rows and the buckets' new documents, avoiding a shuffle or sort where possible."""
        # With one shuffle partition per bucket number, the rendering join already colocates each segment in one task.
        num_partitions = (
            2
            ** max(
                (int(bucket.partition("-")[2]) for bucket in buckets), default=0
            ).bit_length()
        )
        is_colocated = (
            self._follows_join
            and num_partitions >= 2 * self.spark.sparkContext.defaultParallelism
        )
        # Micro-batches run in the stream's cloned session, so these settings don't affect other jobs.
        batch_conf = rows.sparkSession.conf
        batch_conf.set(
            _SHUFFLE_PARTITIONS,
            (
                num_partitions
                if is_colocated
                else self.spark.conf.get(_SHUFFLE_PARTITIONS)
            ),
        )
        batch_conf.set("spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK)
        batch_conf.set(
            "spark.sql.parquet.compression.codec",
            settings.get_compression_codec(self.spark),
        )
        rows = rows.unionByName(
            rendered_df if is_colocated else rendered_df.hint("rebalance", "segment")
        )
        rows.select(*RESOURCE_SCHEMA.names, "segment").write.insertInto(
            self.segments.name, overwrite=True
        )
        self.spark.catalog.refreshTable(self.segments.name)

    def _empty_vacated(self, buckets: set[str], filled: list[str]) -> None:
        """Truncate partitions emptied by a bucket split, since dynamic overwrite skips those with no new rows."""
        stale_df = self._segments_of(buckets).filter(~_day_and_segment().isin(*filled))
        empty_df = (
            self.spark.createDataFrame([], RESOURCE_SCHEMA).drop("p_day").limit(0)
        )
        for day, segment in stale_df.select("p_day", "segment").distinct().collect():
            empty_df.write.mode("overwrite").parquet(
                f"{self.segments.folder_of(day)}/segment={segment}"
            )
        self.spark.catalog.refreshTable(self.segments.name)

    def _segments_of(self, buckets: set[str]) -> DataFrame:
        return self.spark.table(self.segments.name).filter(
            col("segment").isin(*buckets)
        )

    def _unexpired(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("p_day") >= self.segments.kept_from())

    def _writer(self, snapshots: Snapshots) -> DataStreamWriter:
        return (
            snapshots.pooled(_as_batch_rows)
            .filter(isnotnull(parse_day()))
            .writeStream.foreachBatch(self.apply)
        )


def _as_batch_rows(kind: ResourceKind, rows: DataFrame) -> DataFrame:
    """Convert to journal rows, adding a pre-rendered ``db_document`` for databases.

    Filters aren't pushed down to a micro-batch's sources, so selecting its few databases later would rescan it all.
    """
    rows = _as_journal_rows(kind, rows)
    if kind is not DATABASE:
        return rows.withColumn("db_document", lit(None).cast(TEXT))
    rendered_df = build_database_rows(
        rows.withColumn("delivered", struct("*")), keep=["delivered"]
    )
    return rendered_df.selectExpr("delivered.*", "json_detail AS db_document")


def _database_and_column_rows(batch_df: DataFrame) -> DataFrame:
    """Build resource rows for a batch's databases and columns in a single pass."""
    rows = build_column_rows(
        batch_df.filter(col("resource_type") != TABLE.resource_type),
        keep=["db_name", "db_document"],
    )
    database_values = {
        "resource_name": col("db_name"),
        "resource_type": lit(DATABASE.resource_type),
        "json_detail": col("db_document"),
    }
    is_database = isnotnull("db_document")
    overrides = {
        name: when(is_database, value).otherwise(col(name))
        for name, value in database_values.items()
    }
    return rows.withColumns(overrides).select(*RESOURCE_SCHEMA.names)


def _as_journal_rows(kind: ResourceKind, rows: DataFrame) -> DataFrame:
    """Add other resource kinds' fields as nulls, plus the ``table_id`` of the table document each row belongs to."""
    missing_columns = {
        name: lit(None).cast(_ALL_FIELD_TYPES[name])
        for name in _ALL_FIELD_TYPES
        if name not in kind.schema.names
    }
    table_id = (
        lit(None).cast(TEXT)
        if kind is DATABASE
        else fill_null_text("gdid" if kind is TABLE else "table_gdid")
    )
    return rows.select(*kind.schema.names).withColumns(
        missing_columns | {"table_id": table_id}
    )


def _as_entries(batch_df: DataFrame) -> DataFrame:
    """Select table and column rows, nulling out the fields that table documents don't need."""
    is_table = col("resource_type") == TABLE.resource_type
    table_only_fields = {name: when(is_table, col(name)) for name in _NON_ENTRY_FIELDS}
    return batch_df.filter("table_id IS NOT NULL").withColumns(table_only_fields)


def _table_hash(gdid: str) -> Column:
    return xxhash64("p_day", gdid).alias("table_hash")


def _day_and_segment() -> Column:
    return concat_ws("/", "p_day", "segment")


def _filter_by_kind(journal_df: DataFrame, kind: ResourceKind) -> DataFrame:
    return journal_df.filter(col("resource_type") == kind.resource_type)
