"""Publish a complete daily partition by carrying forward data for databases whose collectors failed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    collect_list,
    flatten,
)
from pyspark.sql.types import ArrayType

from catalog_press.functions.days import resolve_day
from catalog_press.operators.documents import catalog_rows
from catalog_press.operators.skew import Lookup
from catalog_press.settings import REPORT_DAY
from catalog_press.sinks.day_table import DayTable
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.schemas import (
    COLUMN,
    RESOURCE_SCHEMA,
    TABLE,
    TEXT,
    ResourceKind,
    schema_of,
)
from catalog_press.sources.snapshots import (
    Snapshots,
    Source,
    count_rows_by_day,
    filter_day,
    open_snapshots,
    with_run_day,
)
from catalog_press.sources.workspace import releasing_intermediates, store

CARRIED_RESOURCE_SCHEMA = schema_of(
    **dict.fromkeys(RESOURCE_SCHEMA.names, TEXT), source_day=TEXT
)

_DATABASE_KEY = ["db_engine", "db_name"]
_DELIVERY_LOG_SCHEMA = schema_of(
    resource_type=TEXT, db_engine=TEXT, db_name=TEXT, days=ArrayType(TEXT)
)


def carry_forward(
    snapshots: Snapshots, day: str, delivery_log: VersionedTable
) -> Snapshots:
    """Return the day's rows, plus the latest earlier delivery for each listed database that delivered nothing.

    Tables and columns are carried forward separately, and partial deliveries are left as they are. All rows
    get ``day`` as their ``p_day`` and keep their original collection day in ``source_day``.

    ``delivery_log`` records the days on which each database delivered, so a run reads only its own day and
    the days it carries forward from. Late-arriving deliveries are recorded when their day is rerun.
    """
    databases = filter_day(snapshots.databases, day)
    latest_day = array_max(F.filter("days", lambda delivery_day: delivery_day <= day))
    stale = (
        _update_delivery_log(delivery_log, snapshots, day)
        .withColumn("p_day", latest_day)
        .filter(col("p_day") < day)
    )
    stale_databases = stale.join(
        databases.select(*_DATABASE_KEY).distinct(), _DATABASE_KEY, "left_semi"
    )

    def with_day_columns(df: DataFrame) -> DataFrame:
        return with_run_day(df.withColumn("source_day", col("p_day")), day)

    def fill_missing(kind: ResourceKind) -> DataFrame:
        carried_rows = _get_latest_deliveries(
            snapshots[kind],
            stale_databases.filter(col("resource_type") == kind.resource_type),
        )
        return with_day_columns(
            filter_day(snapshots[kind], day).unionByName(carried_rows)
        )

    return Snapshots.of(
        with_day_columns(databases), fill_missing(TABLE), fill_missing(COLUMN)
    )


@releasing_intermediates()
def publish_completed_day(
    snapshots: Snapshots, target: DayTable, day: str | None = None
) -> DataFrame:
    """Publish the day with carried-forward rows, which are identifiable only if the target has ``source_day``."""
    day = resolve_day(target.spark, day)
    target.check_writable()
    delivery_log = VersionedTable(
        target.spark, f"{target.root.path}/_deliveries", _DELIVERY_LOG_SCHEMA
    )
    target.publish(
        catalog_rows(carry_forward(snapshots, day, delivery_log), keep=["source_day"]),
        day,
    )
    return target.read([day])


def publish_with_carry_forward(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    target: DayTable | None = None,
) -> DataFrame:
    """Publish a day, falling back to the latest delivery for databases that delivered nothing."""
    target = target or DayTable.trial(spark, "resources", CARRIED_RESOURCE_SCHEMA)
    return publish_completed_day(open_snapshots(spark, source), target, day)


def _update_delivery_log(
    delivery_log: VersionedTable, snapshots: Snapshots, day: str
) -> DataFrame:
    """Update the delivery log incrementally, reading only ``day`` and any earlier unprocessed days."""
    processed_days = [
        logged_day for logged_day in delivery_log.progress or [] if logged_day != day
    ]
    deliveries = snapshots.due(processed_days).pooled(
        lambda _, df: df.select(*_DATABASE_KEY, "p_day"), [TABLE, COLUMN]
    )
    new_deliveries = store(deliveries.filter(col("p_day") <= day).distinct()).rows
    existing = delivery_log.read().withColumn("days", array_remove("days", day))
    entries = existing.union(
        new_deliveries.withColumn("p_day", array("p_day"))
    ).groupBy("resource_type", *_DATABASE_KEY)
    delivery_log.replace(
        entries.agg(flatten(collect_list("days")).alias("days")),
        sorted({*processed_days, *count_rows_by_day(new_deliveries)}),
    )
    return delivery_log.read()


def _get_latest_deliveries(df: DataFrame, stale_databases: DataFrame) -> DataFrame:
    delivery_keys = Lookup(
        stale_databases.select(*_DATABASE_KEY, "p_day"), [*_DATABASE_KEY, "p_day"]
    )
    pruned = df.filter(col("p_day").isin(list(count_rows_by_day(delivery_keys.rows))))
    return store(delivery_keys.join(pruned, "left_semi")).rows
