"""Brute-force DuckDB reference queries for near-duplicate and benchmark leakage detection."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(w) - 3, 1))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_LEAKS = r"""
WITH item_words AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w FROM benchmark
), items AS (
    SELECT DISTINCT item_id, least(len(w), 5) AS width, unnest(
        [array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))]
    ) AS shingle
    FROM item_words WHERE len(w) > 0
), sizes AS (
    SELECT item_id, count(*) AS item_shingles FROM items GROUP BY 1
), words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w,
           unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN generate_series(1, len(w) - width + 1)]
    ) AS shingle
    FROM words
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle) JOIN sizes USING (item_id)
GROUP BY 1, 2, 3 HAVING 100 * count(*) >= 80 * item_shingles
"""
