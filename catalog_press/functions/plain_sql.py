"""DuckDB SQL equivalents of the shared column expressions, used by the jobs' ``plain_sql`` modules."""

import string

from catalog_press.settings import REPORT_DAY

ON_REPORT_DAY = f"p_day = '{REPORT_DAY}'"
ON_VALID_DAY = (
    "regexp_full_match(p_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND p_day >= '0001'"
    " AND try_cast(p_day AS DATE) IS NOT NULL"
)
ORDINAL = "CASE db_engine WHEN 'hive' THEN column_index WHEN 'mysql' THEN ordinal_position END"
REPORTED_SIZE = (
    "CASE db_engine WHEN 'hive' THEN total_size WHEN 'mysql' THEN data_length END"
)
KNOWN_SIZE = f"CASE WHEN {REPORTED_SIZE} >= 0 THEN {REPORTED_SIZE} END"

# Union of the three snapshot tables on their common columns.
ALL_RESOURCES_SQL = """(
    SELECT 'db' AS resource_type, gdid, gdid_md5, db_name AS name, db_comment AS comment, category, db_engine, p_day
    FROM meta_db
    UNION ALL SELECT 'table', gdid, gdid_md5, table_name, table_comment, category, db_engine, p_day FROM meta_table
    UNION ALL SELECT 'column', gdid, gdid_md5, column_name, column_comment, category, db_engine, p_day FROM meta_column
)"""


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def is_description(comment: str) -> str:
    return rf"coalesce({comment} <> 'NULL' AND regexp_matches({comment}, '[^ \t\r\n]'), false)"


def day_sequence_sql(relation: str) -> str:
    """Build a subquery listing each distinct day with its sequence number and the previous and next days present."""
    return f"""(
        SELECT p_day, row_number() OVER w AS day_no, lag(p_day) OVER w AS day_before, lead(p_day) OVER w AS day_after
        FROM (SELECT DISTINCT p_day FROM {relation}) WINDOW w AS (ORDER BY p_day)
    )"""
