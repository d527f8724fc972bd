"""Convert snapshot rows to resource rows, each with a JSON document.

Each input row produces exactly one resource row for the same day. Hashes and declared counts are
copied from the source, never recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from catalog_press.functions.engines import ORDINAL_FIELDS
from catalog_press.functions.json_text import (
    Field,
    JsonTemplate,
    get_template_fields,
    render_json,
)
from catalog_press.functions.text import NULL_TEXT
from catalog_press.operators.attributes import (
    check_fields,
    with_column_ordinal,
    normalize_text,
    select_table_attributes,
    with_space_used,
)
from catalog_press.operators.nesting import (
    attach_columns,
    build_column_descriptors,
    collect_columns_json,
    fill_missing_lists,
)
from catalog_press.sources.frames import union_all
from catalog_press.sources.schemas import (
    COLUMN,
    DATABASE,
    RESOURCE_KINDS,
    TABLE,
    ResourceKind,
)
from catalog_press.sources.snapshots import Snapshots


def _build_document_template(
    kind: ResourceKind,
    type_name: str,
    place: dict[str, JsonTemplate],
    details: dict[str, JsonTemplate],
) -> JsonTemplate:
    """Build a template from the common keys and the kind-specific ``place`` and ``details``, in published order."""

    def field_or_null(field: str) -> JsonTemplate:
        return Field(field) if field in kind.fields else NULL_TEXT

    data = {
        "gdid": Field("gdid"),
        "name": Field(kind.name_field),
        "tags": [Field("category")],
        "type": type_name,
        "store_engine": Field("db_engine"),
        "database": Field("db_name"),
        **place,
        "online_status": field_or_null("status"),
        "level": field_or_null("db_level"),
        "description": Field(kind.comment_field),
        "creator_name": NULL_TEXT,
        "owner_name": field_or_null("owner_name"),
        "updater_name": NULL_TEXT,
        "create_time": field_or_null("create_time"),
        "update_time": field_or_null("update_time"),
        **details,
    }
    return {"data": data}


DOCUMENT_TEMPLATES = {
    DATABASE: _build_document_template(
        DATABASE,
        "database",
        place={},
        details={"space_used": NULL_TEXT, "table_count": Field("table_number")},
    ),
    TABLE: _build_document_template(
        TABLE,
        "table",
        place={},
        details={
            "space_used": Field("space_used"),
            "column_count": Field("table_cols"),
            # Consumers expect both lists as JSON-encoded strings, not arrays.
            "columns": Field("columns", escaped=True),
            "partitions": Field("partitions", escaped=True),
        },
    ),
    COLUMN: _build_document_template(
        COLUMN, "field", place={"table": Field("table_name")}, details={}
    ),
}


def published_fields(kind: ResourceKind) -> list[str]:
    """Return the names of the string fields needed to build a resource row of the given kind."""
    return [
        "gdid_md5",
        *(field.name for field in get_template_fields(DOCUMENT_TEMPLATES[kind])),
    ]


def check_snapshots(snapshots: Snapshots) -> None:
    """Validate that the snapshots have the fields required for publishing, across all days."""
    for kind in RESOURCE_KINDS:
        check_fields(
            snapshots[kind],
            [name for name in kind.fields if name not in ORDINAL_FIELDS.values()],
        )
    with_column_ordinal(snapshots.columns)


def to_resource_rows(
    df: DataFrame, kind: ResourceKind, keep: Sequence[str] = ()
) -> DataFrame:
    """Project ``df`` onto the common resource schema. The kind's ``published_fields`` must already be strings."""
    return df.select(
        "gdid",
        "gdid_md5",
        col(kind.name_field).alias("resource_name"),
        lit(kind.resource_type).alias("resource_type"),
        "category",
        render_json(DOCUMENT_TEMPLATES[kind]).alias("json_detail"),
        "p_day",
        *keep,
    )


def build_database_rows(databases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one resource row per database row."""
    return to_resource_rows(
        normalize_text(databases, published_fields(DATABASE)), DATABASE, keep
    )


def build_column_rows(columns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one resource row per column row, including orphan columns with no matching table."""
    return to_resource_rows(
        normalize_text(columns, published_fields(COLUMN)), COLUMN, keep
    )


def table_rows(
    tables: DataFrame, columns: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one resource row per table row, with the same day's columns nested in its document."""
    attributes = with_space_used(select_table_attributes(tables, keep))
    column_lists = collect_columns_json(build_column_descriptors(columns), escaped=True)
    return to_resource_rows(
        fill_missing_lists(attach_columns(attributes, column_lists)), TABLE, keep
    )


def catalog_rows(snapshots: Snapshots, keep: Sequence[str] = ()) -> DataFrame:
    """Union the database, table and column resource rows. ``keep`` lists input fields to pass through."""
    return union_all(
        [
            build_database_rows(snapshots.databases, keep),
            table_rows(snapshots.tables, snapshots.columns, keep),
            build_column_rows(snapshots.columns, keep),
        ]
    )
