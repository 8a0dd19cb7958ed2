"""DuckDB queries for the corpus reports that can be fully expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_UNNEST_NGRAMS = "unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored,
           payload_bytes >= 1000 AND page_id IS DISTINCT FROM stored AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       IF(revisits, 'revisit', 'response') AS record_type, IF(revisits, stored, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a != b AND 100 * n >= 85 * (x.size + y.size - n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 13) AS width FROM benchmark),
sought AS (
    SELECT item_id, {_UNNEST_NGRAMS} AS run
    FROM items WHERE width > 0
),
worded AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, {_UNNEST_NGRAMS} AS run
    FROM worded, (SELECT DISTINCT width FROM items WHERE width > 0)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN sought USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item))) AS ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""
