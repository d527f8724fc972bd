"""Publish a day's valid rows, and quarantine rows that consumers could not look up so they can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from catalog_press.functions.days import resolve_day
from catalog_press.functions.text import is_missing, fill_null_text
from catalog_press.operators.documents import catalog_rows, check_snapshots
from catalog_press.operators.skew import lookup_join
from catalog_press.settings import REPORT_DAY
from catalog_press.sinks.day_table import DayTable
from catalog_press.sources.schemas import RESOURCE_KINDS, TEXT, ResourceKind, schema_of
from catalog_press.sources.snapshots import Snapshots, Source, open_snapshots
from catalog_press.sources.workspace import releasing_intermediates

_RAW_FIELDS = list(
    dict.fromkeys(name for kind in RESOURCE_KINDS for name in kind.fields)
)

# Store raw values as strings, preserving nulls, so the schema supports sources of any primitive type.
QUARANTINE_SCHEMA = schema_of(
    resource_type=TEXT, reason=TEXT, **dict.fromkeys(_RAW_FIELDS, TEXT), p_day=TEXT
)


def validate_snapshots(snapshots: Snapshots) -> Snapshots:
    """Add a ``reason`` column with the first validation rule each row fails, or null if the row is valid.

    The rules are ``missing_id``, ``missing_name`` and, for a column whose table is not among the day's
    valid tables, ``missing_parent``.
    """
    validated = snapshots.map(
        lambda kind, rows: rows.withColumn("reason", _check_required_fields(kind))
    )
    join_keys = ["table_gdid", "p_day"]
    valid_tables = (
        validated.tables.filter("reason IS NULL")
        .selectExpr("gdid AS table_gdid", "p_day")
        .distinct()
    )
    # Join the columns to the missing parent keys, since there are far fewer of those than valid ones.
    missing_parents = (
        validated.columns.select(*join_keys)
        .distinct()
        .join(valid_tables, join_keys, "left_anti")
    )
    columns = lookup_join(
        validated.columns,
        missing_parents.withColumn("is_orphan", lit(True)),
        join_keys,
        "left",
    )
    reason = expr(
        "coalesce(reason, if(table_gdid IS NULL OR is_orphan, 'missing_parent', NULL))"
    )
    return Snapshots.of(
        validated.databases,
        validated.tables,
        columns.withColumn("reason", reason).drop("is_orphan"),
    )


@releasing_intermediates()
def publish_screened_day(
    snapshots: Snapshots, target: DayTable, quarantine: DayTable, day: str | None = None
) -> DataFrame:
    """Overwrite the day's partition in both tables, then read back and return the accepted and rejected rows.

    Rejected rows also use the resource schema, with a ``reason`` and a null document.
    """
    day = resolve_day(target.spark, day)
    snapshots = snapshots.on(day)
    check_snapshots(snapshots)
    validated = validate_snapshots(snapshots)
    quarantine.publish(
        validated.pooled(_select_raw_fields).filter("reason IS NOT NULL"), day
    )
    target.publish(
        catalog_rows(validated.map(lambda _, rows: rows.filter("reason IS NULL"))), day
    )

    result = target.read([day]).unionByName(
        _as_resource_rows(quarantine.read([day])), allowMissingColumns=True
    )
    output_count = result.count()
    input_count = snapshots.rows_per_day().get(day, 0)
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} rows were delivered for {day}, but {output_count} were accepted or rejected"
        )
    return result


def publish_with_quarantine(
    spark: SparkSession,
    source: Source,
    day: str = REPORT_DAY,
    target: DayTable | None = None,
    quarantine: DayTable | None = None,
) -> DataFrame:
    """Publish a day, quarantining rows without a valid ID, name or parent."""
    target = target or DayTable.trial(spark, "resources")
    quarantine = quarantine or DayTable.trial(spark, "quarantine", QUARANTINE_SCHEMA)
    return publish_screened_day(open_snapshots(spark, source), target, quarantine, day)


def _check_required_fields(kind: ResourceKind) -> Column:
    is_id_missing, is_name_missing = (
        is_missing(col(name).cast("string")) for name in ("gdid", kind.name_field)
    )
    return when(is_id_missing, "missing_id").when(is_name_missing, "missing_name")


def _select_raw_fields(_: ResourceKind, rows: DataFrame) -> DataFrame:
    cast_exprs = (
        f"CAST({name if name in rows.columns else 'NULL'} AS STRING) AS {name}"
        for name in _RAW_FIELDS
    )
    return rows.selectExpr("reason", *cast_exprs, "p_day")


def _as_resource_rows(rejected: DataFrame) -> DataFrame:
    name = coalesce(
        *(
            when(col("resource_type") == kind.resource_type, col(kind.name_field))
            for kind in RESOURCE_KINDS
        )
    )
    published_cols = {
        field: fill_null_text(field) for field in ("gdid", "gdid_md5", "category")
    }
    return rejected.withColumns(
        {**published_cols, "resource_name": fill_null_text(name)}
    ).select(*published_cols, "resource_name", "resource_type", "p_day", "reason")
