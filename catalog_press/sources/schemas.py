"""Source schemas for the three kinds of catalog resource, and their common output schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class ResourceKind:
    """A kind of catalog resource: its type name, source table and the schema its collector delivers."""

    resource_type: str
    source_table: str
    name_field: str
    comment_field: str
    schema: StructType

    @property
    def fields(self) -> list[str]:
        """The source field names, excluding the snapshot day ``p_day``."""
        return [name for name in self.schema.names if name != "p_day"]


DATABASE = ResourceKind(
    resource_type="db",
    source_table="meta_db",
    name_field="db_name",
    comment_field="db_comment",
    schema=schema_of(
        gdid=TEXT,
        gdid_md5=TEXT,
        db_name=TEXT,
        category=TEXT,
        db_engine=TEXT,
        status=TEXT,
        db_level=INT,
        db_comment=TEXT,
        owner_name=TEXT,
        table_number=INT,
        p_day=TEXT,
    ),
)

TABLE = ResourceKind(
    resource_type="table",
    source_table="meta_table",
    name_field="table_name",
    comment_field="table_comment",
    schema=schema_of(
        gdid=TEXT,
        gdid_md5=TEXT,
        table_name=TEXT,
        category=TEXT,
        db_engine=TEXT,
        db_name=TEXT,
        total_size=BIGINT,
        data_length=BIGINT,
        status=TEXT,
        table_comment=TEXT,
        owner_name=TEXT,
        create_time=TEXT,
        update_time=TEXT,
        table_cols=INT,
        p_day=TEXT,
    ),
)

COLUMN = ResourceKind(
    resource_type="column",
    source_table="meta_column",
    name_field="column_name",
    comment_field="column_comment",
    schema=schema_of(
        gdid=TEXT,
        gdid_md5=TEXT,
        table_gdid=TEXT,
        column_name=TEXT,
        column_comment=TEXT,
        column_type=TEXT,
        is_partition_column=INT,
        column_index=INT,
        ordinal_position=INT,
        category=TEXT,
        db_engine=TEXT,
        db_name=TEXT,
        table_name=TEXT,
        p_day=TEXT,
    ),
)

RESOURCE_KINDS = (DATABASE, TABLE, COLUMN)

# Schema of the published resource table. Values are never null.
RESOURCE_SCHEMA = schema_of(
    gdid=TEXT,
    gdid_md5=TEXT,
    resource_name=TEXT,
    resource_type=TEXT,
    category=TEXT,
    json_detail=TEXT,
    p_day=TEXT,
)
