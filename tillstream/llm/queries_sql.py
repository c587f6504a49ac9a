"""Simple DuckDB SQL reference implementations for cross-checking ``llm.queries``."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' ')
    )) AS shingles
    FROM split
),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id AS here, doc_id AS there FROM documents
    UNION
    SELECT reachable.here, links.there FROM reachable JOIN links ON reachable.there = links.here
),
components AS (SELECT here AS doc_id, min(there) AS component_id FROM reachable GROUP BY here)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1 : i + 10], ' ')
    )) AS run
    FROM items WHERE len(words) > 0
),
split AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
runs AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first, unnest(list_transform(
        range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')
    )) AS run
    FROM split, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (size, run)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, digest AS text_sha256
FROM hashed WINDOW copies AS (PARTITION BY digest)
"""

URL_RULE_MATCHES = """
WITH
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
),
parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
