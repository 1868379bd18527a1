"""Simple DuckDB SQL reference implementations of the corpus queries that have exact results."""

ARCHIVED_PAGES = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           struct_pack(has_id := page_id IS NOT NULL, page_id, has_url := url IS NOT NULL, url)
               AS capture
    FROM pages
), compared AS (
    SELECT *, max(capture) OVER (PARTITION BY payload) AS original,
           -- Five hexadecimal digits make four digits of base 32.
           [(('0x' || substr(digest, place // 4 * 5 + 1, 5))::INTEGER >> (15 - place % 4 * 5)) & 31
            FOR place IN range(32)] AS digits
    FROM captures
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', d + 1, 1) FOR d IN digits], '')
           AS payload_digest,
       if(capture = original, 'response', 'revisit') AS record_type,
       if(capture = original, NULL, original.page_id) AS refers_to
FROM compared
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, asked.vector AS query, found.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asked.vector, found.vector)]), 0)
               AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 100 = 0) AS asked
    JOIN vectors AS found ON asked.vec_id <> found.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, vec_id)::INTEGER
           AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 10
"""

URL_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(domain) DESC, length(prefix) DESC
    LIMIT 1
) ON true
"""

EXACT_COPIES = """
WITH folded AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""
