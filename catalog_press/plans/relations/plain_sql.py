"""DuckDB SQL equivalents of the table relationship jobs."""

from catalog_press.functions.plain_sql import ON_REPORT_DAY, ascii_lower

IDENTICAL_SCHEMAS_SQL = f"""
SELECT table_gdid, min(table_gdid) OVER w AS group_gdid, count(*) OVER w AS group_size, len(pairs) AS column_count
FROM (SELECT table_gdid, list_sort(list(DISTINCT to_json([column_name, column_type])::VARCHAR)) AS pairs
      FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY pairs) QUALIFY group_size > 1"""

SIMILAR_TABLES_SQL = f"""
WITH folded AS (
    SELECT *, count(*) OVER (PARTITION BY table_gdid) AS n
    FROM (SELECT DISTINCT table_gdid, {ascii_lower("column_name")} AS name
          FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL AND column_name IS NOT NULL)
    QUALIFY n >= 5)
SELECT a.table_gdid AS left_gdid, b.table_gdid AS right_gdid, count(*) AS shared_names,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM folded a JOIN folded b ON a.name = b.name AND a.table_gdid < b.table_gdid
GROUP BY a.table_gdid, b.table_gdid, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""

SCHEMA_FAMILIES_SQL = f"""
WITH RECURSIVE pairs AS ({SIMILAR_TABLES_SQL}),
links AS (SELECT left_gdid AS a, right_gdid AS b FROM pairs UNION SELECT right_gdid, left_gdid FROM pairs),
reach AS (
    SELECT table_gdid, table_gdid AS relative FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL
    UNION SELECT table_gdid, b FROM reach JOIN links ON a = relative)
SELECT table_gdid, min(relative) AS family_gdid, count(*) AS family_size FROM reach GROUP BY table_gdid"""

MIRROR_SCHEMA_CHECK_SQL = f"""
SELECT p_day, db_name, table_name, folded AS column_name, min(db_engine) AS only_in, min(column_type) AS column_type
FROM (SELECT *, {ascii_lower("column_name")} AS folded FROM meta_column
      WHERE db_engine IN ('mysql', 'hive')
        AND db_name IS NOT NULL AND table_name IS NOT NULL AND column_name IS NOT NULL
      QUALIFY count(DISTINCT db_engine) OVER (PARTITION BY p_day, db_name, table_name) = 2)
GROUP BY p_day, db_name, table_name, folded
HAVING count(DISTINCT db_engine) = 1 AND (only_in = 'mysql' OR count(*) FILTER (is_partition_column = 1) = 0)"""

_GRAPH = f"""
listed AS (SELECT * FROM meta_table WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL),
pointers AS (
    SELECT DISTINCT c.table_gdid AS from_gdid, c.column_name, t.gdid AS to_gdid
    FROM meta_column c JOIN listed t USING (p_day, db_engine, db_name)
    WHERE c.column_name = t.table_name || '_id' AND c.table_gdid <> t.gdid
      AND c.table_gdid IN (SELECT gdid FROM listed)),
links AS (SELECT DISTINCT from_gdid, to_gdid FROM pointers)"""

INFERRED_REFERENCES_SQL = f"""
WITH {_GRAPH}
SELECT *, (SELECT count(*) FROM links l WHERE l.to_gdid = p.to_gdid) AS referrer_count,
       EXISTS (SELECT 1 FROM links l WHERE l.from_gdid = p.to_gdid AND l.to_gdid = p.from_gdid) AS is_mutual
FROM pointers p"""

KEY_TYPE_MISMATCHES_SQL = f"""
WITH {_GRAPH},
typed AS (
    SELECT table_gdid, column_name, data_type, regexp_extract({ascii_lower("data_type")}, '[a-z]+') AS base,
           CASE WHEN regexp_full_match(base, '(tiny|small|medium|big)?int') THEN 'integer'
                WHEN base IN ('char', 'varchar', 'string') THEN 'text' ELSE base END AS family
    FROM (SELECT table_gdid, column_name, min(column_type) AS data_type
          FROM meta_column WHERE {ON_REPORT_DAY} GROUP BY ALL))
SELECT p.*, a.data_type AS column_type, b.data_type AS id_type
FROM pointers p
JOIN typed a ON a.table_gdid = from_gdid AND a.column_name = p.column_name
JOIN typed b ON b.table_gdid = to_gdid AND b.column_name = 'id'
WHERE a.family <> b.family"""

_RANK_ITERATIONS = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
        SELECT gdid, n, fan_out, 0.15 / n + 0.85 * (
            coalesce(received, 0) + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE fan_out = 0) / n) AS score
        FROM nodes LEFT JOIN (
            SELECT to_gdid AS gdid, sum(score / fan_out) AS received
            FROM links JOIN scores_{step} ON gdid = from_gdid GROUP BY to_gdid) USING (gdid))"""
    for step in range(20)
)

TABLE_REFERENCE_RANK_SQL = f"""
WITH {_GRAPH},
nodes AS MATERIALIZED (
    SELECT gdid, count(DISTINCT to_gdid) AS fan_out, (count(*) OVER ())::DOUBLE AS n
    FROM listed LEFT JOIN links ON from_gdid = gdid GROUP BY gdid),
scores_0 AS (SELECT *, 1 / n AS score FROM nodes),
{_RANK_ITERATIONS}
SELECT gdid, score, (SELECT count(*) FROM links WHERE to_gdid = gdid) AS referrer_count FROM scores_20"""

OFFLINE_IMPACT_SQL = f"""
WITH RECURSIVE {_GRAPH},
distances (gdid, offline_gdid, hops) USING KEY (gdid, offline_gdid) AS (
    SELECT DISTINCT gdid, gdid, 0 FROM listed WHERE status = 'offline'
    UNION ALL
    SELECT DISTINCT from_gdid, d.offline_gdid, d.hops + 1
    FROM distances d JOIN links ON to_gdid = d.gdid
    ANTI JOIN recurring.distances known ON known.gdid = from_gdid AND known.offline_gdid = d.offline_gdid)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY gdid ORDER BY hops, offline_gdid) = 1 AND hops > 0"""
