"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from catalog_press.functions.plain_sql import ON_VALID_DAY, REPORTED_SIZE
from catalog_press.plans.publishing.plain_sql import column_rows_sql

COLUMN_DOCUMENTS_OF_ALL_DAYS_SQL = column_rows_sql(f"meta_column WHERE {ON_VALID_DAY}")

CURRENT_TABLES_SQL = f"""
SELECT gdid, min(p_day) OVER (PARTITION BY gdid) AS first_day, p_day AS last_day, update_time, table_name, db_name,
       status, owner_name, {REPORTED_SIZE} AS space_used
FROM meta_table WHERE gdid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gdid
    ORDER BY p_day DESC, update_time DESC NULLS LAST, table_name DESC NULLS LAST, db_name DESC NULLS LAST,
             status DESC NULLS LAST, owner_name DESC NULLS LAST, {REPORTED_SIZE} DESC NULLS LAST) = 1"""

DELIVERY_COUNTS_SQL = """
SELECT p_day, db_engine, db_name, count(*) AS row_count, count(DISTINCT c) AS distinct_rows,
       count(DISTINCT table_gdid) AS table_count
FROM meta_column c GROUP BY p_day, db_engine, db_name"""

TYPE_CHANGES_SQL = """
SELECT gdid, p_day, lag(p_day) OVER w AS previous_day, lag(new_type) OVER w AS old_type, new_type
FROM (SELECT gdid, p_day, min(column_type) AS new_type
      FROM meta_column WHERE gdid IS NOT NULL AND column_type IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY gdid ORDER BY p_day) QUALIFY old_type <> new_type"""
