"""Brute-force DuckDB SQL reference implementations of the corpus jobs that have exact results."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT doc_id, place, n,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed),
repeats AS (
    SELECT doc_id, place FROM windows WHERE place + 19 <= n
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
runs AS (
    SELECT doc_id, place, n,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed),
shingles AS (SELECT DISTINCT doc_id, run FROM runs WHERE place = 1 OR place + 3 <= n),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS src, other.doc_id AS dst, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (run) GROUP BY ALL),
links AS (
    SELECT src, dst FROM shared JOIN sizes AS one ON one.doc_id = src JOIN sizes AS other ON other.doc_id = dst
    WHERE 100 * overlap >= 85 * (one.size + other.size - overlap)),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reachable JOIN links ON src = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id WHERE query.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM described
"""
