"""DuckDB reference queries for the history jobs."""

from catalog_press.functions.plain_sql import (
    ORDINAL,
    ALL_RESOURCES_SQL,
    day_sequence_sql,
)
from catalog_press.plans.publishing.plain_sql import CATALOG_OF_ALL_DAYS_SQL

CURRENT_CATALOG_SQL = f"""
WITH published AS ({CATALOG_OF_ALL_DAYS_SQL})
SELECT resource_type, gdid, gdid_md5, resource_name, category, json_detail,
       min(p_day) OVER (PARTITION BY resource_type, gdid) AS first_day, p_day AS last_day,
       p_day = (SELECT max(p_day) FROM published) AS is_present
FROM published WHERE gdid <> 'NULL'
QUALIFY row_number() OVER (PARTITION BY resource_type, gdid ORDER BY p_day DESC, json_detail DESC, gdid_md5 DESC) = 1"""

CATALOG_CHANGE_FEED_SQL = f"""
WITH published AS ({CATALOG_OF_ALL_DAYS_SQL}),
content AS (
    SELECT p_day, day_before, day_after, resource_type, gdid, max(json_detail) AS json_detail,
           list_sort(list(DISTINCT [gdid_md5, json_detail])) AS pairs
    FROM published JOIN {day_sequence_sql("published")} USING (p_day) WHERE gdid <> 'NULL' GROUP BY ALL),
earlier AS (SELECT day_after AS p_day, resource_type, gdid, pairs FROM content WHERE day_after IS NOT NULL),
later AS (SELECT * FROM content WHERE day_before IS NOT NULL)
SELECT p_day, resource_type, gdid,
       CASE WHEN earlier.pairs IS NULL THEN 'added' WHEN later.pairs IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       json_detail
FROM earlier FULL JOIN later USING (p_day, resource_type, gdid)
WHERE earlier.pairs IS DISTINCT FROM later.pairs"""

TABLE_HISTORY_SQL = f"""
WITH states AS (
    SELECT * FROM meta_table JOIN {day_sequence_sql("meta_table")} USING (p_day) WHERE gdid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gdid, p_day ORDER BY owner_name DESC NULLS LAST, status DESC NULLS LAST,
                               category DESC NULLS LAST, table_comment DESC NULLS LAST) = 1),
islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY gdid, owner_name, status, category, table_comment ORDER BY day_no) AS island
    FROM states)
SELECT gdid, min(p_day) AS valid_from, last(day_after ORDER BY day_no) AS valid_to,
       row_number() OVER (PARTITION BY gdid ORDER BY min(p_day))::INT AS version_no,
       owner_name, status, category, table_comment
FROM islands GROUP BY gdid, island, owner_name, status, category, table_comment"""

SNAPSHOT_GAPS_SQL = f"""
SELECT resource_type, gdid, lag(p_day) OVER w AS last_seen, p_day AS seen_again,
       (day_no - lag(day_no) OVER w - 1)::INT AS missing_days
FROM (SELECT DISTINCT resource_type, gdid, p_day FROM {ALL_RESOURCES_SQL} WHERE gdid IS NOT NULL)
JOIN {day_sequence_sql(ALL_RESOURCES_SQL)} USING (p_day)
WINDOW w AS (PARTITION BY resource_type, gdid ORDER BY p_day)
QUALIFY missing_days > 0"""

_COLUMN_TRANSITION_CTES = f"""
states AS (
    SELECT p_day, day_before, day_after, table_gdid, column_name, min(column_type) AS column_type,
           min({ORDINAL}) AS ordinal, max(if(is_partition_column = 1, '1', '0')) AS flag
    FROM meta_column JOIN {day_sequence_sql("meta_column")} USING (p_day)
    WHERE table_gdid IS NOT NULL AND column_name IS NOT NULL GROUP BY ALL),
earlier AS (SELECT * REPLACE (day_after AS p_day) FROM states WHERE day_after IS NOT NULL),
later AS (SELECT * FROM states WHERE day_before IS NOT NULL),
steps AS (
    SELECT p_day, table_gdid, column_name, e.column_type AS old_type, l.column_type AS new_type,
           e.ordinal AS old_ordinal, l.ordinal AS new_ordinal, e.flag AS old_flag, l.flag AS new_flag
    FROM earlier e FULL JOIN later l USING (p_day, table_gdid, column_name))"""

SCHEMA_DRIFT_SQL = f"""
WITH {_COLUMN_TRANSITION_CTES},
compared AS (SELECT * FROM steps SEMI JOIN earlier USING (p_day, table_gdid) SEMI JOIN later USING (p_day, table_gdid)),
kept AS (SELECT * FROM compared WHERE old_flag IS NOT NULL AND new_flag IS NOT NULL)
SELECT p_day, table_gdid, column_name, if(old_flag IS NULL, 'added', 'dropped') AS change_type,
       old_type AS old_value, new_type AS new_value
FROM compared WHERE old_flag IS NULL OR new_flag IS NULL
UNION ALL SELECT p_day, table_gdid, column_name, 'retyped', old_type, new_type
FROM kept WHERE old_type IS DISTINCT FROM new_type
UNION ALL SELECT p_day, table_gdid, column_name, 'moved', old_ordinal::VARCHAR, new_ordinal::VARCHAR
FROM kept WHERE old_ordinal IS DISTINCT FROM new_ordinal
UNION ALL SELECT p_day, table_gdid, column_name, 'repartitioned', old_flag, new_flag
FROM kept WHERE old_flag <> new_flag"""

RENAMED_COLUMNS_SQL = f"""
WITH {_COLUMN_TRANSITION_CTES},
dropped AS (
    SELECT p_day, table_gdid, old_ordinal AS ordinal, old_type AS column_type, min(column_name) AS old_name
    FROM steps WHERE new_flag IS NULL GROUP BY ALL HAVING count(*) = 1),
added AS (
    SELECT p_day, table_gdid, new_ordinal AS ordinal, new_type AS column_type, min(column_name) AS new_name
    FROM steps WHERE old_flag IS NULL GROUP BY ALL HAVING count(*) = 1)
SELECT p_day, table_gdid, old_name, new_name, ordinal, column_type
FROM dropped JOIN added USING (p_day, table_gdid, ordinal, column_type)"""

RENAMED_TABLES_SQL = f"""
WITH RECURSIVE signed AS (
    SELECT p_day, day_before, day_after, table_gdid,
           list_sort(list(DISTINCT to_json([db_engine, db_name, column_name, column_type])::VARCHAR)) AS signature
    FROM meta_column JOIN {day_sequence_sql("meta_column")} USING (p_day) WHERE table_gdid IS NOT NULL GROUP BY ALL),
vanished AS (
    SELECT s.day_after AS p_day, s.signature, min(s.table_gdid) AS old_gdid
    FROM signed s ANTI JOIN signed o ON o.table_gdid = s.table_gdid AND o.p_day = s.day_after
    GROUP BY ALL HAVING count(*) = 1),
appeared AS (
    SELECT s.p_day, s.signature, min(s.table_gdid) AS new_gdid
    FROM signed s ANTI JOIN signed o ON o.table_gdid = s.table_gdid AND o.p_day = s.day_before
    GROUP BY ALL HAVING count(*) = 1),
renames AS (SELECT p_day, old_gdid, new_gdid FROM vanished JOIN appeared USING (p_day, signature)),
linked AS (
    SELECT *, (SELECT min(n.p_day) FROM renames n WHERE n.old_gdid = r.new_gdid AND n.p_day > r.p_day) AS next_day
    FROM renames r),
chains AS (
    SELECT p_day, old_gdid, new_gdid, new_gdid AS final_gdid, 1 AS hops, next_day FROM linked
    UNION ALL
    SELECT c.p_day, c.old_gdid, c.new_gdid, n.new_gdid, c.hops + 1, n.next_day
    FROM chains c JOIN linked n ON n.old_gdid = c.final_gdid AND n.p_day = c.next_day)
SELECT p_day, old_gdid, new_gdid, final_gdid, hops FROM chains WHERE next_day IS NULL"""
