"""DuckDB reference queries for the capacity jobs that produce exact results."""

from catalog_press.functions.plain_sql import (
    KNOWN_SIZE,
    ON_REPORT_DAY,
    ON_VALID_DAY,
    ORDINAL,
)
from catalog_press.settings import REPORT_DAY

STORAGE_ROLLUP_SQL = f"""
SELECT p_day, CASE grouping(db_engine, db_name) WHEN 0 THEN 'database' WHEN 1 THEN 'engine' ELSE 'all' END AS scope,
       db_engine, db_name, count(*) AS table_count, count(bytes) AS sized_tables,
       sum(bytes)::DECIMAL(38, 0) AS total_bytes, max(bytes) AS largest_bytes
FROM (SELECT p_day, db_engine, db_name, gdid, max({KNOWN_SIZE}) AS bytes
      FROM meta_table WHERE gdid IS NOT NULL GROUP BY ALL)
GROUP BY p_day, ROLLUP (db_engine, db_name)"""

LARGEST_TABLES_SQL = f"""
SELECT db_engine, db_name,
       row_number() OVER (PARTITION BY db_engine, db_name ORDER BY size_bytes DESC, gdid)::INT AS size_rank,
       gdid, size_bytes, size_bytes / nullif(sum(size_bytes) OVER (PARTITION BY db_engine, db_name), 0) AS db_share
FROM (SELECT db_engine, db_name, gdid, max({KNOWN_SIZE}) AS size_bytes
      FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL GROUP BY ALL)
WHERE size_bytes IS NOT NULL QUALIFY size_rank <= 10"""

_DAILY_SIZES = f"""(
    SELECT gdid, p_day, max({KNOWN_SIZE}) AS size_bytes
    FROM meta_table WHERE gdid IS NOT NULL GROUP BY gdid, p_day HAVING size_bytes IS NOT NULL)"""

STORAGE_GROWTH_SQL = f"""
SELECT gdid, p_day, lag(p_day) OVER w AS previous_day, size_bytes, size_bytes - lag(size_bytes) OVER w AS change_bytes,
       (size_bytes - lag(size_bytes) OVER w) / nullif(lag(size_bytes) OVER w, 0) AS growth_rate
FROM {_DAILY_SIZES} WINDOW w AS (PARTITION BY gdid ORDER BY p_day) QUALIFY change_bytes <> 0"""

STORAGE_FORECAST_SQL = f"""
WITH points AS (
    SELECT gdid, try_cast(p_day AS DATE) - max(try_cast(p_day AS DATE)) OVER w AS x,
           min(size_bytes) OVER w AS base, size_bytes - min(size_bytes) OVER w AS y
    FROM {_DAILY_SIZES} WHERE {ON_VALID_DAY} WINDOW w AS (PARTITION BY gdid))
SELECT gdid, count(*)::INT AS day_count, regr_slope(y, x) AS bytes_per_day,
       greatest(min(base) + regr_intercept(y, x) + 30 * regr_slope(y, x), 0) AS forecast_bytes
FROM points GROUP BY gdid HAVING count(*) >= 3"""

STALE_TABLES_SQL = rf"""
WITH times AS (
    SELECT gdid, {KNOWN_SIZE} AS bytes, regexp_replace(unnest([create_time, update_time]), '\.0$', '') AS written
    FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL),
parsed AS (SELECT *, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS moment FROM times),
touched AS (
    SELECT gdid, max(bytes) AS size_bytes,
           (max(moment) FILTER (strftime(moment, '%Y-%m-%d %H:%M:%S') = written AND year(moment) >= 1900))::DATE
               AS last_touched
    FROM parsed GROUP BY gdid)
SELECT gdid, last_touched, (DATE '{REPORT_DAY}' - last_touched)::INT AS idle_days, size_bytes
FROM touched WHERE idle_days > 90"""

OWNER_PORTFOLIO_SQL = f"""
WITH sized AS (SELECT *, {KNOWN_SIZE} AS bytes FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL),
owned AS (
    SELECT t.gdid, min(nullif(t.owner_name, '')) AS own, min(nullif(d.owner_name, '')) AS inherited, max(bytes) AS bytes
    FROM sized t LEFT JOIN meta_db d USING (p_day, db_engine, db_name) GROUP BY t.gdid),
widths AS (SELECT table_gdid, count(DISTINCT column_name) AS width FROM meta_column WHERE {ON_REPORT_DAY} GROUP BY ALL)
SELECT coalesce(own, inherited) AS owner_name, count(*) AS table_count,
       count(inherited) FILTER (own IS NULL) AS inherited_tables, coalesce(sum(width), 0)::BIGINT AS column_count,
       coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS total_bytes
FROM owned LEFT JOIN widths ON table_gdid = gdid GROUP BY ALL"""

PARTITION_LAYOUTS_SQL = f"""
WITH partition_keys AS (
    SELECT table_gdid, column_name, min({ORDINAL}) AS ordinal
    FROM meta_column WHERE {ON_REPORT_DAY} AND is_partition_column = 1 GROUP BY ALL),
paths AS (
    SELECT table_gdid, string_agg(column_name, '/' ORDER BY ordinal NULLS LAST, column_name) AS path
    FROM partition_keys GROUP BY ALL)
SELECT coalesce(path, '') AS layout, count(*) AS table_count, coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS total_bytes
FROM (SELECT gdid, max({KNOWN_SIZE}) AS bytes FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL GROUP BY ALL)
LEFT JOIN paths ON table_gdid = gdid GROUP BY ALL"""

SHARD_GROUPS_SQL = f"""
WITH shards AS (
    SELECT db_engine, db_name, regexp_replace(table_name, '_[0-9]+$', '') AS stem, gdid, max({KNOWN_SIZE}) AS bytes
    FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL AND regexp_full_match(table_name, '(?s).+_[0-9]+')
    GROUP BY ALL),
table_schemas AS (
    SELECT table_gdid, list_sort(list(DISTINCT to_json([column_name, column_type])::VARCHAR)) AS pairs
    FROM meta_column WHERE {ON_REPORT_DAY} GROUP BY ALL)
SELECT db_engine, db_name, stem, count(*) AS shard_count, count(DISTINCT pairs) AS schema_count,
       coalesce(sum(bytes), 0)::DECIMAL(38, 0) AS total_bytes
FROM shards LEFT JOIN table_schemas ON table_gdid = gdid GROUP BY ALL HAVING count(*) >= 2"""
