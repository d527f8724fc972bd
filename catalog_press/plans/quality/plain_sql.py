"""DuckDB SQL equivalents of the data quality audits."""

from catalog_press.functions.plain_sql import (
    ORDINAL,
    ALL_RESOURCES_SQL,
    day_sequence_sql,
)
from catalog_press.sources.schemas import RESOURCE_KINDS, ResourceKind

COLUMN_COUNT_AUDIT_SQL = """
WITH declared AS (
    SELECT p_day, gdid, max(table_cols) AS declared_count FROM meta_table WHERE gdid IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT t.p_day, t.gdid, declared_count,
           count(DISTINCT column_name) AS actual_count, count(table_gdid) AS column_rows
    FROM declared t LEFT JOIN meta_column c ON c.table_gdid = t.gdid AND c.p_day = t.p_day GROUP BY ALL)
SELECT *, CASE WHEN column_rows = 0 THEN 'no_columns' WHEN declared_count IS NULL THEN 'undeclared'
               WHEN declared_count <> actual_count THEN 'mismatch'
               WHEN column_rows > actual_count THEN 'extra_rows' END AS verdict
FROM compared WHERE verdict IS NOT NULL"""

TABLE_COUNT_AUDIT_SQL = """
WITH d AS (SELECT p_day, db_engine, db_name, max(table_number) AS declared_count FROM meta_db GROUP BY ALL),
t AS (SELECT p_day, db_engine, db_name, count(DISTINCT gdid) AS delivered FROM meta_table GROUP BY ALL)
SELECT coalesce(d.p_day, t.p_day) AS p_day, coalesce(d.db_engine, t.db_engine) AS db_engine,
       coalesce(d.db_name, t.db_name) AS db_name, declared_count, coalesce(delivered, 0) AS actual_count,
       CASE WHEN d.p_day IS NULL THEN 'unlisted' WHEN declared_count IS NULL THEN 'undeclared'
            WHEN declared_count <> actual_count THEN 'mismatch' ELSE 'match' END AS verdict
FROM d FULL JOIN t
  ON d.p_day = t.p_day AND d.db_engine IS NOT DISTINCT FROM t.db_engine AND d.db_name IS NOT DISTINCT FROM t.db_name"""

DELIVERY_VOLUME_ALERTS_SQL = f"""
WITH counts AS (
    SELECT 'meta_table' AS source_table, p_day, db_engine, db_name, count(*) AS n FROM meta_table GROUP BY ALL
    UNION ALL SELECT 'meta_column', p_day, db_engine, db_name, count(*) FROM meta_column GROUP BY ALL),
compared AS (
    SELECT e.source_table, day_after AS p_day, e.db_engine, e.db_name,
           e.n AS previous_count, coalesce(l.n, 0) AS row_count
    FROM counts e JOIN {day_sequence_sql("counts")} USING (p_day)
    LEFT JOIN counts l ON l.p_day = day_after AND l.source_table = e.source_table
          AND l.db_engine IS NOT DISTINCT FROM e.db_engine AND l.db_name IS NOT DISTINCT FROM e.db_name
    WHERE day_after IS NOT NULL)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < previous_count / 2 THEN 'drop'
               WHEN row_count >= 2 * previous_count THEN 'surge' END AS alert
FROM compared WHERE alert IS NOT NULL"""


def _duplicates_sql(kind: ResourceKind) -> str:
    field_diff_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
        for name in sorted(kind.fields)
    )
    return f"""
    SELECT p_day, '{kind.resource_type}' AS resource_type, gdid, count(*) AS row_count,
           count(DISTINCT r) AS variant_count, concat_ws(',', {field_diff_exprs}) AS differing_fields
    FROM {kind.source_table} r WHERE gdid IS NOT NULL GROUP BY p_day, gdid HAVING count(*) > 1"""


DUPLICATE_IDS_SQL = " UNION ALL ".join(map(_duplicates_sql, RESOURCE_KINDS))

ID_HASH_AUDIT_SQL = f"""
SELECT gdid, gdid_md5, count(*) OVER (PARTITION BY gdid) AS hashes_of_id,
       count(*) OVER (PARTITION BY gdid_md5) AS ids_of_hash, min(p_day) AS first_day, max(p_day) AS last_day
FROM {ALL_RESOURCES_SQL} WHERE gdid IS NOT NULL AND gdid_md5 IS NOT NULL GROUP BY gdid, gdid_md5
QUALIFY hashes_of_id > 1 OR ids_of_hash > 1"""

ORPHAN_COLUMNS_SQL = """
SELECT *, (SELECT max(t.p_day) FROM meta_table t WHERE t.gdid = table_gdid AND t.p_day < c.p_day) AS last_listed,
       (SELECT min(t.p_day) FROM meta_table t WHERE t.gdid = table_gdid AND t.p_day > c.p_day) AS next_listed
FROM (SELECT p_day, table_gdid, count(*) AS column_rows FROM meta_column GROUP BY ALL) c
WHERE NOT EXISTS (SELECT 1 FROM meta_table t WHERE t.gdid = table_gdid AND t.p_day = c.p_day)"""

PARENT_CONFLICTS_SQL = " UNION ALL ".join(f"""
    SELECT c.p_day, table_gdid, '{name}' AS field_name, c.{name} AS column_value, table_value, count(*) AS column_rows
    FROM meta_column c
    JOIN (SELECT p_day, gdid, min({name}) AS table_value FROM meta_table GROUP BY ALL) t
      ON t.gdid = table_gdid AND t.p_day = c.p_day
    ANTI JOIN meta_table o ON o.gdid = table_gdid AND o.p_day = c.p_day AND o.{name} IS NOT DISTINCT FROM c.{name}
    GROUP BY ALL""" for name in ("db_engine", "db_name", "table_name"))

ORDINAL_AUDIT_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT p_day, table_gdid, column_name, ({ORDINAL})::BIGINT AS ordinal
    FROM meta_column WHERE table_gdid IS NOT NULL AND db_engine IN ('hive', 'mysql'))
SELECT p_day, table_gdid, count(*) AS pair_count, count(*) - count(ordinal) AS unnumbered,
       count(DISTINCT ordinal) FILTER (holders > 1) AS clashes,
       coalesce(max(ordinal) - min(ordinal) + 1 - count(DISTINCT ordinal), 0) AS holes
FROM (SELECT *, count(*) OVER (PARTITION BY p_day, table_gdid, ordinal) AS holders FROM pairs)
GROUP BY p_day, table_gdid HAVING unnumbered + clashes + holes > 0"""


def _coverage_sql(resource_type: str, hive_field: str, mysql_field: str) -> str:
    return f"""
    SELECT p_day, '{resource_type}' AS resource_type, db_engine,
           CASE WHEN db_engine IS NULL OR db_engine NOT IN ('hive', 'mysql') THEN 'unknown_engine'
                WHEN if(db_engine = 'hive', {hive_field}, {mysql_field}) IS NOT NULL THEN 'filled'
                WHEN if(db_engine = 'hive', {mysql_field}, {hive_field}) IS NOT NULL THEN 'other_field_only'
                ELSE 'missing' END AS outcome,
           count(*) AS row_count
    FROM meta_{resource_type} GROUP BY ALL"""


ENGINE_FIELD_COVERAGE_SQL = f"""
{_coverage_sql("table", "total_size", "data_length")}
UNION ALL {_coverage_sql("column", "column_index", "ordinal_position")}"""

_CELLS = " UNION ALL ".join(
    f"""SELECT '{kind.source_table}' AS source_table, '{kind.resource_type}' AS resource_type, p_day, gdid,
               '{name}' AS field_name, {name}::VARCHAR AS cell FROM {kind.source_table}"""
    for kind in RESOURCE_KINDS
    for name in kind.fields
)

SEPARATOR_HAZARDS_SQL = f"""
WITH cells AS ({_CELLS})
SELECT p_day, resource_type, gdid, field_name, hazard, count(*) AS row_count
FROM (
    SELECT *, 'tab' AS hazard FROM cells
    WHERE contains(cell, chr(9)) AND field_name IN ('gdid', 'gdid_md5', 'category', resource_type || '_name')
    UNION ALL SELECT *, 'hash_sign' FROM cells
    WHERE contains(cell, '#')
      AND (resource_type = 'table' OR field_name IN ('column_name', 'column_comment', 'column_type'))
    UNION ALL SELECT *, 'empty_id' FROM cells WHERE cell = '' AND resource_type = 'table' AND field_name = 'gdid')
GROUP BY ALL"""

FIELD_PROFILE_SQL = f"""
SELECT source_table, p_day, field_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(*) FILTER (cell = 'NULL') AS null_word_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM ({_CELLS}) GROUP BY ALL"""
