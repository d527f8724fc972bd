"""Maintain a current-state table with the latest document of every resource ever published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, struct
from pyspark.sql.types import BooleanType

from catalog_press import settings
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.documents import catalog_rows
from catalog_press.operators.skew import Lookup
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.frames import union_all
from catalog_press.sources.schemas import TEXT, schema_of
from catalog_press.sources.snapshots import (
    Snapshots,
    Source,
    filter_day,
    open_snapshots,
)
from catalog_press.sources.workspace import (
    releasing_intermediates,
    store,
    create_work_folder,
)

CURRENT_CATALOG_SCHEMA = schema_of(
    resource_type=TEXT,
    gdid=TEXT,
    gdid_md5=TEXT,
    resource_name=TEXT,
    category=TEXT,
    json_detail=TEXT,
    first_day=TEXT,
    last_day=TEXT,
    is_present=BooleanType(),
)

_RESOURCE_KEY = ["gdid", "resource_type"]
# Listed in tie-break order for rows from the same day.
_CONTENT_FIELDS = ["json_detail", "gdid_md5", "resource_name", "category"]


def merge_day(current_table: VersionedTable, resources: DataFrame, day: str) -> None:
    """Upsert one day's resources and soft-delete those missing from the latest merged day.

    Each resource keeps its latest row, with ties broken by the greatest document and hash. Because this
    is a max, the merge is idempotent and order-independent. Rows without an id are skipped.

    Rows are selected by id and day alone; documents are compared only to break ties. A new day usually supersedes
    most active rows and restores few soft-deleted ones, so existing documents are filtered against a small lookup
    without a shuffle. A second lookup holds incoming rows that are stale, tied or first seen after the earliest
    merged day. All other incoming rows pass through, so neither they nor their ids need a shuffle or broadcast.
    """
    merged_days = sorted({day, *(current_table.progress or [])})
    valid_rows = filter_day(resources, day).filter(col("gdid") != NULL_TEXT)
    existing = current_table.read()
    incoming = store(
        valid_rows, compression=settings.get_compression_codec(current_table.spark)
    ).rows
    default_bounds = {"earliest": merged_days[0], "latest": day}
    uses_defaults = (
        (col("earliest") == default_bounds["earliest"])
        & (col("latest") == day)
        & ~col("is_tied")
    )
    is_incoming_override = expr("arrived > 0") & ~uses_defaults
    is_existing_override = expr(
        "(was_present AND stored_day = latest) OR (NOT was_present AND arrived > 0)"
    )
    is_existing_tie = expr("is_tied AND stored_day = latest")
    overrides = _compute_day_bounds(existing, incoming).filter(
        is_incoming_override | is_existing_override
    )
    incoming_lookup, existing_lookup, existing_ties = Lookup.several(
        overrides,
        _RESOURCE_KEY,
        is_incoming_override,
        is_existing_override,
        is_existing_tie,
    )

    upserts = _to_current_rows(
        incoming_lookup.annotate(incoming)
        .fillna(default_bounds)
        .filter(col("latest") == day)
    )
    retained_rows = existing_lookup.annotate(existing).filter(
        "coalesce(last_day = latest, NOT is_present)"
    )
    retained_bounds = {
        "earliest": coalesce("earliest", "first_day"),
        "latest": col("last_day"),
    }
    latest_rows = union_all(
        [upserts, _to_current_rows(retained_rows.withColumns(retained_bounds))]
    )
    # Existing rows can tie only when a day is reprocessed or arrives late. Otherwise, avoid rescanning them.
    tied_groups = (
        (latest_rows if existing_ties.count else upserts)
        .filter("is_tied")
        .groupBy(*_RESOURCE_KEY, "first_day", "last_day")
    )
    deduplicated = tied_groups.agg(F.max(struct(*_CONTENT_FIELDS)).alias("row")).select(
        *_RESOURCE_KEY, "row.*", "first_day", "last_day"
    )
    merged = (
        latest_rows.filter("is_tied IS NOT TRUE")
        .drop("is_tied")
        .unionByName(deduplicated)
    )
    current_table.replace(
        merged.withColumn("is_present", col("last_day") == merged_days[-1]),
        progress=merged_days,
    )


def merge_new_days(
    current_table: VersionedTable,
    snapshots: Snapshots,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Merge valid, unprocessed snapshot days one at a time and return the updated table.

    If either bound is given, merge that range instead, including processed days, to pick up late-arriving rows.
    """
    for day in snapshots.due(
        current_table.progress or [], first_day, last_day
    ).rows_per_day():
        with releasing_intermediates():
            merge_day(current_table, catalog_rows(snapshots.on(day)), day)
    return current_table.read()


def current_catalog_upsert(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Upsert new snapshot days, or a given date range, into the table of active and soft-deleted resources."""
    current_table = VersionedTable(
        spark,
        location or create_work_folder(spark, "current_catalog").path,
        CURRENT_CATALOG_SCHEMA,
    )
    return merge_new_days(
        current_table, open_snapshots(spark, source), first_day, last_day
    )


def _to_current_rows(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *_RESOURCE_KEY,
        *_CONTENT_FIELDS,
        "earliest AS first_day",
        "latest AS last_day",
        "is_tied"
    )


def _compute_day_bounds(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each resource's ``earliest`` and ``latest`` day, and whether multiple rows tie for the latest."""
    existing_bounds = existing.selectExpr(
        *_RESOURCE_KEY, "first_day", "last_day", "last_day AS stored_day", "is_present"
    )
    by_resource = existing_bounds.union(
        incoming.selectExpr(*_RESOURCE_KEY, "p_day", "p_day", "NULL", "NULL")
    ).groupBy(*_RESOURCE_KEY)
    return by_resource.agg(
        F.min("first_day").alias("earliest"),
        F.max("last_day").alias("latest"),
        F.max("stored_day").alias("stored_day"),
        F.max("is_present").alias("was_present"),
        count_if(isnull("stored_day")).alias("arrived"),
    ).withColumn("is_tied", expr("arrived + int(stored_day <=> latest) > 1"))
