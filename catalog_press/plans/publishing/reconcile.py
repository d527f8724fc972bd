"""Compute a field-level diff of two sets of resource rows: two days, or two writers' output for the same day.

Both sides are exploded into *facts*: one for the row itself and one per column, document key, tag and list entry.
Snapshot facts are built directly from the source fields, without serializing JSON or sorting lists. A first pass
sums the fact hashes into a checksum per resource, and only resources whose checksums differ are compared in detail.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from catalog_press.functions.days import shift_day
from catalog_press.functions.fingerprints import row_hash
from catalog_press.functions.json_text import Field, JsonTemplate
from catalog_press.functions.strict_json import is_string, marked, unmarked
from catalog_press.operators.attributes import (
    normalize_text,
    select_table_attributes,
    with_space_used,
)
from catalog_press.operators.documents import DOCUMENT_TEMPLATES, published_fields
from catalog_press.operators.foreign_documents import parse_json_detail
from catalog_press.operators.nesting import LIST_FIELDS, build_column_descriptors
from catalog_press.operators.skew import Lookup
from catalog_press.settings import REPORT_DAY
from catalog_press.sources.frames import union_all
from catalog_press.sources.schemas import RESOURCE_KINDS, TABLE, ResourceKind
from catalog_press.sources.snapshots import (
    Snapshots,
    Source,
    filter_day,
    open_snapshots,
    read_published,
)
from catalog_press.sources.workspace import store

_ROW_FIELDS = ("gdid_md5", "resource_name", "category")
_ENTRY_DETAILS = ("col_index", "data_type", "description")
_FACT_FIELDS = ("field", "value", *_ENTRY_DETAILS)
_COLLECTIONS = ("tags", *LIST_FIELDS)

# Filters a DataFrame with a ``resource`` column before its rows are exploded into facts.
_RowFilter = Callable[[DataFrame], DataFrame]
# Returns the facts of the filtered resources, each with its occurrence count in ``times``.
_FactSource = Callable[[_RowFilter], DataFrame]


def reconcile_day(snapshots: Snapshots, published: DataFrame, day: str) -> DataFrame:
    """Return the facts whose counts differ between a day's snapshots and its published rows, from any writer.

    Key and entry order is ignored, so an empty result means both sides are equivalent for a consumer that parses
    the documents. A list entry's value is its name. A document or key that doesn't match the published format
    is reported as ``unreadable``. A resource missing from one side is reported only as ``row``.
    """
    fact_sources = _build_snapshot_fact_source(snapshots.on(day)), partial(
        _extract_published_facts, filter_day(published, day)
    )
    differences = _diff_facts(*fact_sources, details_of_lone_resources=False)
    return differences.withColumnsRenamed(
        {"old_count": "expected_count", "new_count": "published_count"}
    )


def reconcile_published_day(
    spark: SparkSession, folder: str, day: str = shift_day(REPORT_DAY, -1)
) -> DataFrame:
    """Reconcile one day of the folder's ``published_resource`` against its snapshots."""
    return reconcile_day(
        open_snapshots(spark, folder), read_published(spark, folder), day
    )


def document_differences(
    spark: SparkSession, source: Source, day: str = REPORT_DAY
) -> DataFrame:
    """Return the resource fields and list entries that differ between ``day`` and the previous calendar day."""
    snapshots = open_snapshots(spark, source)
    fact_sources = (
        _build_snapshot_fact_source(snapshots.on(snapshot_day))
        for snapshot_day in (shift_day(day, -1), day)
    )
    entry = struct("col_index", col("value").alias("name"), "data_type", "description")
    json_value = when(isnotnull("col_index"), to_json(entry))
    json_value = json_value.when(col("field") == "data.tags", to_json(array("value")))
    return (
        _diff_facts(*fact_sources, details_of_lone_resources=True)
        .filter("field != 'row'")
        .withColumns(
            {
                "field": substring_index("field", ".", -1),
                "value": coalesce(json_value, "value"),
            }
        )
        .drop(*_ENTRY_DETAILS)
    )


def _diff_facts(
    old: _FactSource, new: _FactSource, details_of_lone_resources: bool
) -> DataFrame:
    def union_facts(choose: _RowFilter) -> DataFrame:
        old_facts = old(choose).selectExpr(
            "resource", *_FACT_FIELDS, "times AS old_count", "0L AS new_count"
        )
        return old_facts.union(
            new(choose).selectExpr("resource", *_FACT_FIELDS, "0L", "times")
        )

    hashed = union_facts(lambda df: df).withColumn("hash", row_hash(*_FACT_FIELDS))
    mismatch_exprs = (
        f"sum((old_count - new_count) * shiftright({hash_expr}, 32)) != 0"
        for hash_expr in ("hash", "shiftleft(hash, 32)")
    )
    checksum_results = hashed.groupBy("resource").agg(
        expr(" OR ".join(mismatch_exprs)).alias("differs"),
        *(
            expr(f"sum(if(field = 'row', {count_col}, 0)) AS {count_col}")
            for count_col in ("old_count", "new_count")
        ),
    )
    changed_resources = store(checksum_results.filter("differs").drop("differs")).rows

    needs_detail = lit(details_of_lone_resources) | expr(
        "old_count > 0 AND new_count > 0"
    )
    detail_lookup = Lookup(
        changed_resources.filter(needs_detail).select("resource"), ["resource"]
    )
    counts = union_facts(lambda df: detail_lookup.join(df, "left_semi")).groupBy(
        "resource", *_FACT_FIELDS
    )
    counts = counts.agg(
        F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count")
    )
    unmatched = changed_resources.filter(~needs_detail).withColumn("field", lit("row"))
    differences = counts.filter("old_count != new_count").unionByName(
        unmatched, allowMissingColumns=True
    )
    return differences.select("resource.*", *_FACT_FIELDS, "old_count", "new_count")


def _build_snapshot_fact_source(snapshots: Snapshots) -> _FactSource:
    normalized = {
        kind: _with_resource_key(
            _normalize_published_fields(kind, snapshots[kind]), kind
        )
        for kind in RESOURCE_KINDS
    }
    table_row_counts = Lookup(
        normalized[TABLE].groupBy("resource").agg(count("*").alias("times")),
        ["resource"],
    )
    descriptors = _with_resource_key(
        build_column_descriptors(snapshots.columns).withColumnRenamed(
            "table_gdid", "gdid"
        ),
        TABLE,
    )
    column_fact, partition_fact = (
        _build_entry_fact(name, col("descriptor")) for name in LIST_FIELDS
    )
    entries = when(col("is_partition"), array(column_fact, partition_fact)).otherwise(
        array(column_fact)
    )

    def extract_facts(choose: _RowFilter) -> DataFrame:
        resource_facts = union_all(
            choose(normalized[kind]).select(
                "resource", inline(_build_resource_facts(kind))
            )
            for kind in RESOURCE_KINDS
        )
        entry_facts = table_row_counts.join(choose(descriptors)).select(
            "resource", inline(entries), "times"
        )
        return resource_facts.withColumn("times", lit(1)).union(entry_facts)

    return extract_facts


def _normalize_published_fields(kind: ResourceKind, df: DataFrame) -> DataFrame:
    return (
        with_space_used(select_table_attributes(df))
        if kind is TABLE
        else normalize_text(df, published_fields(kind))
    )


def _with_resource_key(df: DataFrame, kind: ResourceKind) -> DataFrame:
    return df.withColumn(
        "resource", struct(lit(kind.resource_type).alias("resource_type"), "gdid")
    )


def _build_resource_facts(kind: ResourceKind) -> Column:
    def resolve_value(template: JsonTemplate) -> Column:
        leaf = template[0] if isinstance(template, list) else template
        return col(leaf.name) if isinstance(leaf, Field) else lit(leaf)

    document_facts = (
        _build_fact(f"data.{key}", resolve_value(template))
        for key, template in DOCUMENT_TEMPLATES[kind]["data"].items()
        if key not in LIST_FIELDS
    )
    return array(*_build_row_facts(kind.name_field), *document_facts)


def _extract_published_facts(resources: DataFrame, choose: _RowFilter) -> DataFrame:
    def build_scalar_fact(member: Column) -> Column:
        field = concat(lit("data."), unmarked(member["key"]))
        valid_fact = _build_fact(field, unmarked(member["value"]))
        return when(is_string(member["value"]), valid_fact).otherwise(
            _build_fact("unreadable", field)
        )

    def build_collection_facts(name: str) -> Column:
        item_facts = transform(
            name,
            lambda item: (
                _build_fact("data.tags", item)
                if name == "tags"
                else _build_entry_fact(name, item)
            ),
        )
        unreadable = array(_build_fact("unreadable", lit(f"data.{name}")))
        return when(
            map_contains_key("data", marked(name)), coalesce(item_facts, unreadable)
        ).otherwise(array())

    scalar_members = F.filter(
        map_entries("data"),
        lambda member: ~member["key"].isin(*map(marked, _COLLECTIONS)),
    )
    document_facts = concat(
        transform(scalar_members, build_scalar_fact),
        *map(build_collection_facts, _COLLECTIONS),
    )
    document_facts = coalesce(
        document_facts, array(_build_fact("unreadable", lit("json_detail")))
    )
    parsed = parse_json_detail(
        choose(resources.withColumn("resource", struct("resource_type", "gdid")))
    )
    facts = inline(concat(array(*_build_row_facts("resource_name")), document_facts))
    return parsed.select("resource", facts, lit(1).alias("times"))


def _build_row_facts(name_field: str) -> list[Column]:
    source_fields = (
        name_field if field == "resource_name" else field for field in _ROW_FIELDS
    )
    return [
        _build_fact("row"),
        *(
            _build_fact(field, col(source))
            for field, source in zip(_ROW_FIELDS, source_fields)
        ),
    ]


def _build_entry_fact(list_name: str, entry: Column) -> Column:
    return _build_fact(
        f"data.{list_name}", entry["name"], *(entry[name] for name in _ENTRY_DETAILS)
    )


def _build_fact(field: str | Column, *values: Column) -> Column:
    padded_values = [
        lit(field),
        *values,
        *[lit(None).cast("string")] * len(_FACT_FIELDS),
    ]
    return struct(
        *(value.alias(name) for name, value in zip(_FACT_FIELDS, padded_values))
    )
