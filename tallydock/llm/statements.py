"""Brute-force DuckDB reference SQL for some of the corpus queries, run against views named after the input tables."""

# Select the distinct five-word shingles from a relation named words, with columns id and w (a list of words).
_SHINGLES_SQL = """
    SELECT DISTINCT id, array_to_string(w[i : i + 4], ' ') AS shingle
    FROM (SELECT id, w, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS i FROM words WHERE len(w) > 0)
"""

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE shingles AS (
    WITH words AS (
        SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\s\x0B\x1C-\x1F\x85\pZ]+') AS w FROM documents
    )
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({_SHINGLES_SQL})
), links AS (
    SELECT a.id, b.id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id AS id, doc_id AS other FROM documents
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
)
SELECT id AS doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
FROM reached GROUP BY id
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH in_documents AS (
    WITH words AS (SELECT doc_id AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM documents)
    {_SHINGLES_SQL}
), in_items AS (
    WITH words AS (SELECT item_id AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w FROM benchmark)
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({_SHINGLES_SQL})
), matches AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS share
    FROM in_documents d JOIN in_items i USING (shingle)
    GROUP BY d.id, i.id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment,
    first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
