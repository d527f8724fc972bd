"""Import an externally written resource table without its source snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    isnotnull,
    isnull,
    lit,
    map_values,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from catalog_press.functions.days import parse_day, is_day
from catalog_press.functions.strict_json import is_string, unmarked
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.documents import DOCUMENT_TEMPLATES
from catalog_press.operators.foreign_documents import (
    has_exact_keys,
    parse_json_detail,
    get_data_value,
)
from catalog_press.operators.nesting import LIST_FIELDS
from catalog_press.operators.parallel import run_in_parallel
from catalog_press.sinks.day_table import DayTable
from catalog_press.sinks.versioned_table import VersionedTable
from catalog_press.sources.schemas import (
    RESOURCE_KINDS,
    RESOURCE_SCHEMA,
    TABLE,
    TEXT,
    ResourceKind,
    schema_of,
)
from catalog_press.sources.snapshots import read_published
from catalog_press.sources.workspace import create_work_folder

REJECTED_SCHEMA = schema_of(**dict.fromkeys(RESOURCE_SCHEMA.names, TEXT), reason=TEXT)

_REJECTED = "rejected"


def validate_published_rows(resources: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to invalid rows and normalize the JSON documents of valid rows.

    The first failed check sets the reason. ``bad_row``: a null field, invalid day or unknown type. ``bad_document``:
    the keys don't exactly match the type, or the values aren't strings and a tag list. ``bad_list``: a table's lists
    have malformed entries. ``conflict``: the document's id, name or tags differ from the row. No value is changed.
    """
    resource_types = [kind.resource_type for kind in RESOURCE_KINDS]
    has_nulls = exists(array(*RESOURCE_SCHEMA.names), isnull)
    is_table = col("resource_type") == TABLE.resource_type
    has_valid_lists = forall(
        concat(*LIST_FIELDS),
        lambda entry: (entry["col_index"] == NULL_TEXT) | _has_valid_position(entry),
    )
    document_fields = struct(
        unmarked(get_data_value("gdid")), unmarked(get_data_value("name")), "tags"
    )
    reason = (
        when(
            has_nulls
            | isnull(parse_day())
            | ~col("resource_type").isin(resource_types),
            "bad_row",
        )
        .when(~_dispatch_by_kind(_has_published_keys), "bad_document")
        .when(is_table & ~has_valid_lists.eqNullSafe(True), "bad_list")
        .when(
            document_fields != struct("gdid", "resource_name", array("category")),
            "conflict",
        )
    )
    validated = parse_json_detail(resources.select(*RESOURCE_SCHEMA.names)).withColumn(
        "reason", reason
    )
    document = when(isnull("reason"), _dispatch_by_kind(_normalize_document)).otherwise(
        col("json_detail")
    )
    return validated.withColumn("json_detail", document).select(*REJECTED_SCHEMA.names)


def import_resources(
    resources: DataFrame,
    target: DayTable,
    quarantine: VersionedTable,
    days_at_once: int = 3,
) -> DataFrame:
    """Publish valid rows by day and quarantine the rest; return both as written.

    The input is read once, regardless of the number of days. All writes overwrite, so an interrupted job can be rerun.
    """
    target.check_writable()
    spark = target.spark
    staging = create_work_folder(target.spark, "adoption")
    try:
        destination = when(isnull("reason"), col("p_day")).otherwise(_REJECTED)
        validated = validate_published_rows(resources).withColumn("to", destination)
        validated.write.mode("append").partitionBy("to").parquet(staging.path)
        staged_partitions = [name.removeprefix("to=") for name in staging.names()]

        def read_partition(partition: str) -> DataFrame:
            paths = (
                f"{staging.path}/to={name}"
                for name in staged_partitions
                if name == partition
            )
            return spark.read.schema(REJECTED_SCHEMA).parquet(*paths)

        days = list(filter(is_day, staged_partitions))
        quarantine.replace(read_partition(_REJECTED))
        run_in_parallel(
            spark,
            lambda day: target.overwrite_day(read_partition(day), day),
            days,
            days_at_once,
        )
        target.register_days(days)
    finally:
        staging.release()
    return target.read(days).unionByName(quarantine.read(), allowMissingColumns=True)


def adopt_published_history(spark: SparkSession, folder: str) -> DataFrame:
    """Import the folder's ``published_resource`` into trial tables."""
    quarantine = VersionedTable(
        spark, create_work_folder(spark, "rejected").path, REJECTED_SCHEMA
    )
    return import_resources(
        read_published(spark, folder), DayTable.trial(spark, "resources"), quarantine
    )


def _dispatch_by_kind(build_expr: Callable[[ResourceKind], Column]) -> Column:
    return coalesce(
        *(
            when(col("resource_type") == kind.resource_type, build_expr(kind))
            for kind in RESOURCE_KINDS
        )
    )


def _has_published_keys(kind: ResourceKind) -> Column:
    keys = DOCUMENT_TEMPLATES[kind]["data"]
    has_keys = has_exact_keys(col("document"), ["data"]) & has_exact_keys(
        col("data"), keys
    )
    return (
        has_keys
        & isnotnull("tags")
        & (size(F.filter(map_values("data"), is_string)) == len(keys) - 1)
    )


def _has_valid_position(entry: Column) -> Column:
    return (
        entry["col_index"]
        .try_cast("bigint")
        .cast("string")
        .eqNullSafe(entry["col_index"])
    )


def _normalize_document(kind: ResourceKind) -> Column:
    def normalize_field(key: str) -> Column:
        if key not in LIST_FIELDS:
            return col("tags") if key == "tags" else unmarked(get_data_value(key))
        return to_json(sort_array(transform(key, _with_sort_key))["entry"])

    return to_json(
        struct(
            struct(
                *(
                    normalize_field(key).alias(key)
                    for key in DOCUMENT_TEMPLATES[kind]["data"]
                )
            ).alias("data")
        )
    )


def _with_sort_key(entry: Column) -> Column:
    position = nullif(entry["col_index"], lit(NULL_TEXT)).try_cast("bigint")
    return struct(isnull(position), position, entry.alias("entry"))
