"""DuckDB reference queries for the discovery jobs that produce exact results."""

from catalog_press.functions.plain_sql import (
    ON_REPORT_DAY,
    ALL_RESOURCES_SQL,
    ascii_lower,
    is_description,
)


def _tokenize_sql(text: str) -> str:
    return rf"[lower(found) FOR found IN regexp_extract_all({text}, '[A-Za-z0-9]+|[\x{{4e00}}-\x{{9fff}}]')]"


_RESOURCES = f"""
resources AS (
    SELECT resource_type, gdid, coalesce(max(name), '') AS name, coalesce(max(comment), '') AS comment
    FROM {ALL_RESOURCES_SQL} WHERE {ON_REPORT_DAY} AND gdid IS NOT NULL GROUP BY ALL)"""

SEARCH_INDEX_SQL = f"""
WITH {_RESOURCES}
SELECT term, resource_type, gdid, count(*) FILTER (in_name) AS name_hits, count(*) FILTER (NOT in_name) AS comment_hits,
       count(*) OVER (PARTITION BY term) AS resource_count
FROM (SELECT resource_type, gdid, unnest({_tokenize_sql("name")}) AS term, true AS in_name FROM resources
      UNION ALL SELECT resource_type, gdid, unnest({_tokenize_sql("comment")}), false FROM resources)
GROUP BY term, resource_type, gdid"""

KEYWORD_SEARCH_SQL = f"""
WITH {_RESOURCES},
texts AS (SELECT resource_type, gdid, {_tokenize_sql("name || ' ' || comment")} AS words FROM resources),
postings AS (
    SELECT resource_type, gdid, l, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT resource_type, gdid, len(words) AS l, unnest(words) AS term FROM texts)
    GROUP BY resource_type, gdid, l, term),
asked AS (
    SELECT DISTINCT search_text, unnest({_tokenize_sql("search_text")}) AS term
    FROM (VALUES ('parcel route'), ('refund amount'), ('Member PHONE'), ('发票金额')) s(search_text)),
scores AS (
    SELECT search_text, resource_type, gdid,
           sum(ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * l / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM asked JOIN postings USING (term) GROUP BY ALL)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, resource_type, gdid)::INT AS hit_no,
       resource_type, gdid, score
FROM scores QUALIFY hit_no <= 20"""

FACET_COUNTS_SQL = f"""
SELECT p_day, resource_type, db_engine, category, count(*) AS row_count, count(DISTINCT resource) AS resource_count
FROM (SELECT p_day, resource_type, coalesce(db_engine, 'NULL') AS db_engine, coalesce(category, 'NULL') AS category,
             resource_type || ':' || gdid AS resource
      FROM {ALL_RESOURCES_SQL})
GROUP BY p_day, CUBE (resource_type, db_engine, category)"""

COLUMN_DICTIONARY_SQL = f"""
WITH uses AS (
    SELECT db_engine, db_name, table_gdid, nullif({ascii_lower("trim(column_name, ' ')")}, '') AS name,
           nullif({ascii_lower("trim(column_type, ' ')")}, '') AS data_type
    FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL AND name IS NOT NULL),
counted AS (SELECT *, count(DISTINCT table_gdid) OVER (PARTITION BY db_engine, name, data_type) AS n FROM uses)
SELECT db_engine, name AS column_name, count(DISTINCT table_gdid) AS table_count, count(DISTINCT db_name) AS db_count,
       count(DISTINCT data_type) AS type_count,
       first(data_type ORDER BY n DESC, data_type) FILTER (data_type IS NOT NULL) AS usual_type,
       coalesce(max(n) FILTER (data_type IS NOT NULL), 0) AS usual_type_tables
FROM counted GROUP BY db_engine, name"""

DOCUMENTATION_COVERAGE_SQL = f"""
SELECT p_day, db_engine, db_name, count(DISTINCT gdid) FILTER (is_table) AS table_count,
       count(DISTINCT gdid) FILTER (is_table AND described) AS described_tables,
       count(DISTINCT gdid) FILTER (NOT is_table) AS column_count,
       count(DISTINCT gdid) FILTER (NOT is_table AND described) AS described_columns,
       (described_tables + described_columns) / (table_count + column_count) AS coverage
FROM (SELECT p_day, db_engine, db_name, gdid, true AS is_table, {is_description("table_comment")} AS described
      FROM meta_table
      UNION ALL SELECT p_day, db_engine, db_name, gdid, false, {is_description("column_comment")} FROM meta_column)
WHERE gdid IS NOT NULL GROUP BY p_day, db_engine, db_name"""

SUGGEST_COLUMN_COMMENTS_SQL = f"""
WITH named AS (
    SELECT *, {is_description("column_comment")} AS described
    FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL AND column_name IS NOT NULL),
favourites AS (
    SELECT column_name, column_comment, count(DISTINCT table_gdid) AS n
    FROM named WHERE described GROUP BY column_name, column_comment
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, column_comment) = 1)
SELECT table_gdid, column_name, column_comment AS suggestion, coalesce(n, 0) AS support
FROM (SELECT table_gdid, column_name FROM named EXCEPT SELECT table_gdid, column_name FROM named WHERE described)
LEFT JOIN favourites USING (column_name)"""


def _contains_keyword_sql(text: str) -> str:
    words = f"regexp_extract_all({ascii_lower(text)}, '[a-z]+')"
    return f"if(keyword IN ('手机', '邮箱'), contains({text}, keyword), list_contains({words}, keyword))"


SENSITIVE_COLUMNS_SQL = f"""
SELECT DISTINCT table_gdid, column_name, keyword, if({_contains_keyword_sql("column_name")}, 'name', 'comment') AS found_in,
       (SELECT min(nullif(owner_name, '')) FROM meta_table WHERE gdid = table_gdid AND {ON_REPORT_DAY}) AS owner_name
FROM (SELECT table_gdid, column_name, column_comment,
             unnest(['phone', 'mobile', 'email', 'address', 'birthday', 'passport', 'password', '手机', '邮箱']) AS keyword
      FROM meta_column WHERE {ON_REPORT_DAY} AND table_gdid IS NOT NULL AND column_name IS NOT NULL)
WHERE {_contains_keyword_sql("column_name")} OR {_contains_keyword_sql("column_comment")}"""
