"""Brute-force DuckDB reference queries for the ground truth that :mod:`nearmark.plans.exports` publishes."""

from nearmark.plans.inputs_sql import (
    USABLE_VECTORS,
    squared_distance_sql,
    is_finite_sql,
)

POSITIONAL_NEIGHBORS = f"""
WITH {USABLE_VECTORS},
slots AS (SELECT dataset, query_id, row_number() OVER (PARTITION BY dataset ORDER BY query_id) - 1 AS slot FROM queries)
SELECT dataset, slot AS query_id, rank, new_id AS neighbor_id FROM ranked JOIN slots USING (dataset, query_id)
WHERE rank <= 100
"""

HELD_OUT_EMBEDDING_NEIGHBORS = f"""
WITH usable AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY md5('42:' || vec_id)) <= 20 AS is_query
    FROM embeddings
    WHERE len(embedding) = (SELECT arg_min(len(embedding), vec_id) FROM embeddings WHERE len(embedding) > 0)
        AND {is_finite_sql("embedding")}
),
placed AS (SELECT *, row_number() OVER (PARTITION BY is_query ORDER BY vec_id) - 1 AS new_id FROM usable),
scored AS (
    SELECT q.new_id AS query_id, b.new_id AS neighbor_id, {squared_distance_sql("q.embedding", "b.embedding")} AS dist
    FROM placed q JOIN placed b ON q.is_query AND NOT b.is_query
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY dist, neighbor_id)::INT AS rank, neighbor_id, dist
FROM scored QUALIFY rank <= 10
"""
