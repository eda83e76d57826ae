"""Brute-force DuckDB reference queries for the jobs in :mod:`nearmark.plans.ground_truth`."""

from nearmark.plans.inputs_sql import (
    USABLE_VECTORS,
    squared_distance_sql,
    dot_product_sql,
)

EXACT_NEIGHBORS = f"""
WITH {USABLE_VECTORS}
SELECT dataset, query_id, rank, vec_id AS neighbor_id, dist FROM ranked WHERE rank <= 100
"""

NEIGHBORS_OF_LEARN_VECTORS = f"""
WITH {USABLE_VECTORS},
nearest AS (
    SELECT dataset, q.vec_id AS query_id, b.vec_id, {squared_distance_sql("q.embedding", "b.embedding")} AS dist
    FROM learn q JOIN base b USING (dataset)
    QUALIFY row_number() OVER (PARTITION BY dataset, q.vec_id ORDER BY dist, b.vec_id) <= 100
)
SELECT dataset, query_id, list(vec_id ORDER BY dist, vec_id) AS neighbor_ids, min(dist) AS first_dist,
    max(dist) AS last_dist
FROM nearest GROUP BY dataset, query_id
"""

NEIGHBORS_BY_METRIC = f"""
WITH {USABLE_VECTORS},
terms AS (
    SELECT dataset, query_id, vec_id, CASE WHEN q.metric IN ('ip', 'cosine') THEN q.metric ELSE 'l2' END AS metric,
        {squared_distance_sql("q.embedding", "b.embedding")} AS dist, {dot_product_sql("q.embedding", "b.embedding")} AS product,
        sqrt({dot_product_sql("q.embedding", "q.embedding")}) * sqrt({dot_product_sql("b.embedding", "b.embedding")}) AS lengths
    FROM queries q JOIN base b USING (dataset)
),
scores AS (
    SELECT *, CASE metric WHEN 'l2' THEN dist WHEN 'ip' THEN product ELSE product / lengths END AS score
    FROM terms WHERE metric != 'cosine' OR lengths > 0
)
SELECT dataset, query_id,
    row_number() OVER (PARTITION BY dataset, query_id ORDER BY CASE metric WHEN 'l2' THEN score ELSE -score END,
        vec_id)::INT AS rank,
    vec_id AS neighbor_id, metric, score
FROM scores QUALIFY rank <= 100
"""

SUBSET_NEIGHBORS = f"""
WITH {USABLE_VECTORS},
subsets AS (
    SELECT DISTINCT dataset, least(n, (10 ** exponent)::BIGINT) AS subset_size
    FROM (SELECT dataset, count(*) AS n, unnest(range(2, 19)) AS exponent FROM base GROUP BY dataset)
)
SELECT dataset, subset_size, query_id,
    row_number() OVER (PARTITION BY dataset, subset_size, query_id ORDER BY dist, new_id)::INT AS rank,
    new_id AS neighbor_id, dist
FROM scored JOIN subsets USING (dataset) WHERE new_id < subset_size QUALIFY rank <= 100
"""

EXTENDED_NEIGHBORS = f"""
WITH {USABLE_VECTORS},
aged AS (SELECT *, written_at < TIMESTAMPTZ '2025-03-22 00:00:00+00' AS is_old FROM ranked WHERE rank <= 100)
SELECT dataset, query_id, rank, vec_id AS neighbor_id, dist,
    CASE WHEN is_old THEN row_number() OVER (PARTITION BY dataset, query_id, is_old ORDER BY rank)::INT END AS old_rank
FROM aged
"""
