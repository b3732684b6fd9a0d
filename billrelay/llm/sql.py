"""Brute-force DuckDB reference SQL that defines the expected results of some of the queries."""

_IS_FINITE = "embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0"

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE {_IS_FINITE}
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.steps, c.steps)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, 1))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * shared >= 75 * (x.n + y.n - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reached r WHERE r.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

BASE_LICENSE_PHRASES = rf"""
WITH words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest([CASE
        WHEN w[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN w[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN w[i + 1:i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END FOR i IN range(len(w))]) AS label
    FROM words
)
SELECT doc_id, len(w) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


def _cluster_assignment_cte(step: int) -> str:
    return f"""assigned_{step} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((p.x - c.x) * (p.x - c.x))::BIGINT AS distance
        FROM points p JOIN centroids_{step} c USING (dimension) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
    )"""


def _centroid_update_cte(step: int) -> str:
    return f"""centroids_{step + 1} AS MATERIALIZED (
        SELECT cluster, dimension, coalesce((total - (total % n + n) % n) // n, x) AS x
        FROM centroids_{step} LEFT JOIN (
            SELECT cluster, dimension, sum(x) AS total, count(*) AS n
            FROM points JOIN assigned_{step} USING (vec_id) GROUP BY ALL
        ) USING (cluster, dimension)
    )"""


VECTOR_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS dimension, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE {_IS_FINITE} AND len(embedding) = 64
), centroids_0 AS MATERIALIZED (
    SELECT (dense_rank() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INTEGER AS cluster, dimension, x
    FROM points QUALIFY cluster < 40
), {", ".join(f"{_cluster_assignment_cte(step)}, {_centroid_update_cte(step)}" for step in range(5))}, {_cluster_assignment_cte(5)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM assigned_5 JOIN (
    SELECT cluster, sha256(string_agg(x::VARCHAR, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster
) USING (cluster)
"""

SOURCE_SIZES = r"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""

VECTOR_DEVIATIONS = f"""
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT + 1000000 FOR x IN embedding] AS v FROM embeddings WHERE {_IS_FINITE}
), sums AS (
    SELECT dimension, count(*) AS n, sum(x) AS total
    FROM (SELECT unnest(range(len(v))) AS dimension, unnest(v) AS x FROM (SELECT DISTINCT v FROM vectors)) GROUP BY ALL
)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM (SELECT vec_id, unnest(range(len(v))) AS dimension, unnest(v) AS x FROM vectors) JOIN sums USING (dimension)
GROUP BY ALL
"""
