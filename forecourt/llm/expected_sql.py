"""Brute-force DuckDB reference queries used to test the exact operators."""

URL_VERDICTS = """
WITH rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_COMPONENTS = """
reach (id, other) AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
components AS (SELECT id, least(id, min(other)) AS smallest FROM reach GROUP BY id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id AS id, label, CAST(embedding AS DOUBLE[]) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.id <> b.id
    WHERE if(len(a.v) = len(b.v), list_cosine_similarity(a.v, b.v), 0) >= 0.93
),
{_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM worded)
    WINDOW five AS (PARTITION BY id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i <= greatest(n - 5, 0)
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
sized AS (SELECT * FROM shingles JOIN sizes USING (id)),
links AS (
    SELECT a.id, b.id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       coalesce(smallest, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes ON sizes.id = doc_id LEFT JOIN components ON components.id = doc_id
"""
