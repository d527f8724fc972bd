"""Daily change feed of added, removed and changed resources, so consumers can update incrementally.

Snapshots are compared by fingerprints of the published fields, which avoids rendering JSON and sorting
column lists. Documents are rendered only for changed resources.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when, xxhash64

from catalog_press.functions.days import EARLIEST_DAY, LATEST_DAY
from catalog_press.functions.fingerprints import multiset_fingerprint
from catalog_press.functions.json_text import render_json
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.attributes import (
    normalize_text,
    select_table_attributes,
    with_space_used,
)
from catalog_press.operators.calendar import Calendar
from catalog_press.operators.documents import (
    DOCUMENT_TEMPLATES,
    build_column_rows,
    build_database_rows,
    published_fields,
    table_rows,
)
from catalog_press.operators.nesting import (
    LIST_FIELDS,
    attach_columns,
    build_column_descriptors,
)
from catalog_press.operators.skew import Lookup
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.frames import union_all
from catalog_press.sources.schemas import (
    COLUMN,
    DATABASE,
    RESOURCE_KINDS,
    TABLE,
    TEXT,
    ResourceKind,
    schema_of,
)
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import releasing_intermediates, store

CHANGE_FEED_SCHEMA = schema_of(
    p_day=TEXT, resource_type=TEXT, gdid=TEXT, change_type=TEXT, json_detail=TEXT
)


def detect_resource_changes(snapshots: Snapshots, calendar: Calendar) -> DataFrame:
    """Return one row per resource and day whose published content differs from the previous day in ``calendar``.

    Content is compared as the set of the resource's distinct hashes and documents. ``json_detail`` is its
    lexicographically greatest document on the later day, or null if it was removed. Rows without an id are skipped.
    """
    snapshots = snapshots.map(
        lambda _, rows: rows.filter(col("p_day").isin(calendar.days))
    )
    normalized = snapshots.map(_normalize_published_fields)
    resource_key = ["resource_type", "gdid"]
    change_type = (
        when(~bool_or("before"), "added")
        .when(~bool_or("after"), "removed")
        .otherwise("changed")
    )
    changes = (
        calendar.differences(
            _compute_fingerprints(normalized, snapshots.columns), resource_key
        )
        .groupBy(*resource_key, calendar.day("day_no").alias("p_day"))
        .agg(change_type.alias("change_type"))
    )
    is_removed = col("change_type") == "removed"
    kind_filters = (
        ~is_removed & (col("resource_type") == kind.resource_type)
        for kind in RESOURCE_KINDS
    )
    removals, *lookups = Lookup.several(
        changes, ["gdid", "p_day"], is_removed, *kind_filters
    )
    changes_by_kind = dict(zip(RESOURCE_KINDS, lookups))

    def join_changes(kind: ResourceKind) -> DataFrame:
        return changes_by_kind[kind].join(normalized[kind]).drop("resource_type")

    # An approximate filter is enough: false positives belong to unchanged tables and match no table row later.
    candidate_columns = changes_by_kind[TABLE].narrow(
        normalize_text(snapshots.columns, ["table_gdid"]), on=["table_gdid", "p_day"]
    )

    # Duplicate table rows share the same column lists, so deduplicate before joining the lists.
    tables = join_changes(TABLE)
    max_document_row = max_by(
        struct(*tables.columns), render_json(DOCUMENT_TEMPLATES[TABLE])
    )
    tables = store(
        tables.groupBy("gdid", "p_day")
        .agg(max_document_row.alias("row"))
        .select("row.*")
    ).rows
    feed_parts = [
        build_database_rows(join_changes(DATABASE), keep=["change_type"]),
        table_rows(tables, candidate_columns, keep=["change_type"]),
        build_column_rows(join_changes(COLUMN), keep=["change_type"]),
        removals.rows.withColumn("json_detail", lit(None)),
    ]
    databases, tables, columns, removed = (
        part.select(*CHANGE_FEED_SCHEMA.names) for part in feed_parts
    )
    dedup_groups = databases.union(columns).groupBy(
        "p_day", *resource_key, "change_type"
    )
    return union_all(
        [tables, dedup_groups.agg(F.max("json_detail").alias("json_detail")), removed]
    )


@releasing_intermediates()
def publish_changes(
    snapshots: Snapshots,
    feed: DayTable,
    first_day: str = EARLIEST_DAY,
    last_day: str = LATEST_DAY,
) -> DataFrame:
    """Overwrite the feed partitions in a date range, reading only those snapshots and the preceding one.

    Partitions in the range whose source snapshots no longer exist are emptied.
    """
    snapshot_days = list(snapshots.between(first_day, last_day).rows_per_day())
    previous_day = snapshots.day_before(first_day)
    changes = detect_resource_changes(
        snapshots,
        Calendar([previous_day, *snapshot_days] if previous_day else snapshot_days),
    )
    published_days = (
        day
        for day in feed.written_days()
        if max(first_day, feed.kept_from()) <= day <= last_day
    )
    feed.publish_together(changes, sorted({*snapshot_days, *published_days}))
    return feed.read(snapshot_days)


def catalog_change_feed(
    spark: SparkSession, source: Source, feed: DayTable | None = None
) -> DataFrame:
    """Write each day's added, removed and changed resources to a feed that is partitioned by day."""
    return publish_changes(
        open_snapshots(spark, source),
        feed or DayTable.trial(spark, "feed", CHANGE_FEED_SCHEMA),
    )


def _normalize_published_fields(kind: ResourceKind, rows: DataFrame) -> DataFrame:
    """Normalize the published fields. Column lists are left empty because all rows for a table share them."""
    if kind is TABLE:
        normalized = with_space_used(select_table_attributes(rows)).withColumns(
            dict.fromkeys(LIST_FIELDS, lit("[]"))
        )
    else:
        normalized = normalize_text(rows, published_fields(kind)).select(
            *published_fields(kind), "p_day"
        )
    return normalized.filter(col("gdid") != NULL_TEXT)


def _compute_fingerprints(normalized: Snapshots, columns: DataFrame) -> DataFrame:
    column_hashes = build_column_descriptors(columns).withColumn(
        "entry", xxhash64("descriptor", "is_partition")
    )
    list_fingerprints = column_hashes.groupBy("table_gdid", "p_day").agg(
        multiset_fingerprint("entry").alias("lists")
    )

    def fingerprint_rows(kind: ResourceKind, rows: DataFrame) -> DataFrame:
        row_hashes = rows.select(
            "gdid", "p_day", xxhash64(*published_fields(kind)).alias("fingerprint")
        )
        if kind is not TABLE:
            return row_hashes
        return (
            attach_columns(row_hashes, list_fingerprints)
            .withColumn("fingerprint", xxhash64("fingerprint", "lists"))
            .drop("lists")
        )

    return normalized.pooled(fingerprint_rows)
