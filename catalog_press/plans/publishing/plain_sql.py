"""DuckDB reference queries for the publishing jobs, over ``meta_db``, ``meta_table`` and ``meta_column``."""

from catalog_press.functions.days import shift_day
from catalog_press.functions.plain_sql import (
    ON_REPORT_DAY,
    ON_VALID_DAY,
    ORDINAL,
    ALL_RESOURCES_SQL,
    REPORTED_SIZE,
)
from catalog_press.settings import REPORT_DAY


def _as_text_sql(relation: str) -> str:
    return f"(SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), 'NULL') FROM {relation})"


def _column_descriptors_sql(columns: str) -> str:
    return f"""
    SELECT p_day, table_gdid,
           {{'col_index': coalesce({ORDINAL}, 'NULL'), 'name': column_name, 'data_type': column_type,
             'description': column_comment}} AS descriptor,
           is_partition_column = '1' AS is_partition
    FROM {_as_text_sql(columns)}"""


def _column_lists_sql(columns: str) -> str:
    ordered_descriptors = "descriptor ORDER BY try_cast(descriptor.col_index AS BIGINT) NULLS LAST, descriptor"
    return f"""
    SELECT p_day, table_gdid, list({ordered_descriptors}) AS "columns",
           coalesce(list({ordered_descriptors}) FILTER (is_partition), []) AS "partitions"
    FROM ({_column_descriptors_sql(columns)}) GROUP BY p_day, table_gdid"""


def _lists_as_json_sql(columns: str) -> str:
    return f"""
    SELECT table_gdid, p_day, to_json("columns")::VARCHAR AS "columns", to_json("partitions")::VARCHAR AS "partitions"
    FROM ({_column_lists_sql(columns)})"""


def database_rows_sql(databases: str, keep: str = "") -> str:
    return f"""
    SELECT gdid, gdid_md5, db_name AS resource_name, 'db' AS resource_type, category,
           to_json({{'data': {{
               'gdid': gdid, 'name': db_name, 'tags': [category], 'type': 'database', 'store_engine': db_engine,
               'database': db_name, 'online_status': status, 'level': db_level, 'description': db_comment,
               'creator_name': 'NULL', 'owner_name': owner_name, 'updater_name': 'NULL', 'create_time': 'NULL',
               'update_time': 'NULL', 'space_used': 'NULL', 'table_count': table_number
           }}}})::VARCHAR AS json_detail, p_day {keep}
    FROM {_as_text_sql(databases)}"""


def table_rows_sql(tables: str, columns: str, keep: str = "") -> str:
    return f"""
    SELECT gdid, gdid_md5, table_name AS resource_name, 'table' AS resource_type, category,
           to_json({{'data': {{
               'gdid': gdid, 'name': table_name, 'tags': [category], 'type': 'table', 'store_engine': db_engine,
               'database': db_name, 'online_status': status, 'level': 'NULL', 'description': table_comment,
               'creator_name': 'NULL', 'owner_name': owner_name, 'updater_name': 'NULL', 'create_time': create_time,
               'update_time': update_time, 'space_used': coalesce({REPORTED_SIZE}, 'NULL'),
               'column_count': table_cols,
               'columns': coalesce(l."columns", '[]'), 'partitions': coalesce(l."partitions", '[]')
           }}}})::VARCHAR AS json_detail, t.p_day {keep}
    FROM {_as_text_sql(tables)} t
    LEFT JOIN ({_lists_as_json_sql(columns)}) l ON l.table_gdid = t.gdid AND l.p_day = t.p_day"""


def column_rows_sql(columns: str, keep: str = "") -> str:
    return f"""
    SELECT gdid, gdid_md5, column_name AS resource_name, 'column' AS resource_type, category,
           to_json({{'data': {{
               'gdid': gdid, 'name': column_name, 'tags': [category], 'type': 'field', 'store_engine': db_engine,
               'database': db_name, 'table': table_name, 'online_status': 'NULL', 'level': 'NULL',
               'description': column_comment, 'creator_name': 'NULL', 'owner_name': 'NULL', 'updater_name': 'NULL',
               'create_time': 'NULL', 'update_time': 'NULL'
           }}}})::VARCHAR AS json_detail, p_day {keep}
    FROM {_as_text_sql(columns)}"""


def catalog_rows_sql(databases: str, tables: str, columns: str, keep: str = "") -> str:
    queries = (
        database_rows_sql(databases, keep),
        table_rows_sql(tables, columns, keep),
        column_rows_sql(columns, keep),
    )
    return " UNION ALL ".join(queries)


def catalog_of_days_sql(day_condition: str) -> str:
    return catalog_rows_sql(
        *(
            f"{table} WHERE {day_condition}"
            for table in ("meta_db", "meta_table", "meta_column")
        )
    )


_DATABASES, _TABLES, _COLUMNS = (
    f"{table} WHERE {ON_REPORT_DAY}"
    for table in ("meta_db", "meta_table", "meta_column")
)

DATABASE_DOCUMENTS_SQL = database_rows_sql(_DATABASES)
TABLE_DOCUMENTS_SQL = table_rows_sql(_TABLES, _COLUMNS)
COLUMN_DOCUMENTS_SQL = column_rows_sql(_COLUMNS)
DAILY_CATALOG_SQL = catalog_of_days_sql(ON_REPORT_DAY)
CATALOG_OF_ALL_DAYS_SQL = catalog_of_days_sql(ON_VALID_DAY)

TABLE_COLUMN_LISTS_SQL = f"""
SELECT p_day, table_gdid, "columns" AS column_list, "partitions" AS partition_list FROM ({_column_lists_sql("meta_column")})"""


def _rejection_reason_sql(name_field: str) -> str:
    return f"""CASE WHEN coalesce(gdid, '') IN ('', 'NULL') THEN 'missing_id'
                    WHEN coalesce({name_field}, '') IN ('', 'NULL') THEN 'missing_name' END"""


PUBLISH_WITH_QUARANTINE_SQL = f"""
WITH dbs AS (SELECT *, {_rejection_reason_sql("db_name")} AS fault FROM {_DATABASES}),
tbls AS (SELECT *, {_rejection_reason_sql("table_name")} AS fault FROM {_TABLES}),
cols AS (
    SELECT *, coalesce({_rejection_reason_sql("column_name")}, CASE WHEN NOT EXISTS (
        SELECT 1 FROM tbls WHERE tbls.fault IS NULL AND tbls.gdid = table_gdid) THEN 'missing_parent' END) AS fault
    FROM {_COLUMNS})
SELECT *, NULL::VARCHAR AS reason
FROM ({catalog_rows_sql(*(f"{cte} WHERE fault IS NULL" for cte in ("dbs", "tbls", "cols")))})
UNION ALL
SELECT coalesce(gdid, 'NULL'), coalesce(gdid_md5, 'NULL'), coalesce(name, 'NULL'), resource_type,
       coalesce(category, 'NULL'), NULL, p_day, fault
FROM (SELECT gdid, gdid_md5, db_name AS name, 'db' AS resource_type, category, p_day, fault FROM dbs
      UNION ALL SELECT gdid, gdid_md5, table_name, 'table', category, p_day, fault FROM tbls
      UNION ALL SELECT gdid, gdid_md5, column_name, 'column', category, p_day, fault FROM cols)
WHERE fault IS NOT NULL"""


def _carry_forward_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE ('{REPORT_DAY}' AS p_day), r.p_day AS source_day FROM {table} r
    WHERE r.p_day = '{REPORT_DAY}' OR (
        EXISTS (SELECT 1 FROM dbs WHERE dbs.db_engine = r.db_engine AND dbs.db_name = r.db_name)
        AND r.p_day = (SELECT max(e.p_day) FROM {table} e
                       WHERE e.db_engine = r.db_engine AND e.db_name = r.db_name AND e.p_day <= '{REPORT_DAY}'))"""


PUBLISH_WITH_CARRY_FORWARD_SQL = f"""
WITH dbs AS (SELECT *, p_day AS source_day FROM {_DATABASES}),
tbls AS ({_carry_forward_sql("meta_table")}),
cols AS ({_carry_forward_sql("meta_column")})
{catalog_rows_sql("dbs", "tbls", "cols", keep=", source_day")}"""

DOCUMENT_DIFFERENCES_SQL = f"""
WITH published AS ({catalog_of_days_sql(f"p_day IN ('{shift_day(REPORT_DAY, -1)}', '{REPORT_DAY}')")}),
keyed AS (
    SELECT p_day, resource_type, gdid, field, json_extract_string(json_detail, '$.data.' || field) AS value
    FROM (SELECT *, unnest(json_keys(json_detail, '$.data')) AS field FROM published)),
cells AS (
    SELECT * FROM keyed WHERE field NOT IN ('columns', 'partitions')
    UNION ALL SELECT p_day, resource_type, gdid, field, unnest(json_extract(value, '$[*]'))::VARCHAR
    FROM keyed WHERE field IN ('columns', 'partitions')
    UNION ALL SELECT p_day, resource_type, gdid, unnest(['gdid_md5', 'resource_name', 'category']),
                     unnest([gdid_md5, resource_name, category])
    FROM published)
SELECT resource_type, gdid, field, value,
       count(*) FILTER (NOT {ON_REPORT_DAY}) AS old_count, count(*) FILTER ({ON_REPORT_DAY}) AS new_count
FROM cells GROUP BY resource_type, gdid, field, value HAVING old_count <> new_count"""

SCAN_DATABASES_SQL = f"SELECT * FROM {_DATABASES}"
SCAN_TABLES_SQL = f"SELECT * FROM {_TABLES}"
SCAN_COLUMNS_SQL = f"SELECT * FROM {_COLUMNS}"
RESOURCES_OF_DAY_SQL = f"SELECT resource_type, gdid, name, p_day FROM {ALL_RESOURCES_SQL} WHERE {ON_REPORT_DAY}"
STAMPED_RESOURCES_SQL = f"SELECT resource_type, gdid, name, p_day AS source_day, '{REPORT_DAY}' AS p_day FROM {ALL_RESOURCES_SQL}"
COLUMNS_AS_TEXT_SQL = f"SELECT * FROM {_as_text_sql(_COLUMNS)}"
TABLES_AS_TEXT_SQL = f"SELECT * FROM {_as_text_sql(_TABLES)}"

COLUMN_POSITIONS_SQL = f"""
SELECT gdid, coalesce(db_engine, 'NULL') AS db_engine, coalesce(column_index::VARCHAR, 'NULL') AS column_index,
       coalesce(ordinal_position::VARCHAR, 'NULL') AS ordinal_position,
       coalesce(({ORDINAL})::VARCHAR, 'NULL') AS col_index
FROM {_COLUMNS}"""

TABLE_SPACES_SQL = f"""
SELECT gdid, db_engine, total_size, data_length, coalesce({REPORTED_SIZE}, 'NULL') AS space_used
FROM {_as_text_sql(_TABLES)}"""

RESOURCE_TAGS_SQL = f"""
SELECT resource_type, gdid, coalesce(category, 'NULL') AS category, [coalesce(category, 'NULL')] AS tags
FROM {ALL_RESOURCES_SQL} WHERE {ON_REPORT_DAY}"""

DESCRIBED_COLUMNS_SQL = _column_descriptors_sql(_COLUMNS)
COLUMN_LISTS_SQL = f'SELECT table_gdid, "columns" FROM ({_column_lists_sql(_COLUMNS)})'
PARTITION_LISTS_SQL = (
    f'SELECT table_gdid, "partitions" FROM ({_column_lists_sql(_COLUMNS)})'
)
LISTS_AS_JSON_SQL = _lists_as_json_sql(_COLUMNS)

TABLES_WITH_LISTS_SQL = f"""
SELECT gdid, table_name, "columns", "partitions"
FROM {_as_text_sql(_TABLES)} LEFT JOIN ({LISTS_AS_JSON_SQL}) ON gdid = table_gdid"""

TABLES_WITH_DEFAULT_LISTS_SQL = f"""
SELECT gdid, table_name, coalesce("columns", '[]') AS "columns", coalesce("partitions", '[]') AS "partitions"
FROM ({TABLES_WITH_LISTS_SQL})"""

RESOURCE_HEADERS_SQL = f"SELECT * EXCLUDE (json_detail) FROM ({DAILY_CATALOG_SQL})"

ROWS_PER_RESOURCE_TYPE_SQL = f"""
SELECT p_day, resource_type, count(*) AS row_count FROM {ALL_RESOURCES_SQL} WHERE {ON_REPORT_DAY} GROUP BY ALL"""
