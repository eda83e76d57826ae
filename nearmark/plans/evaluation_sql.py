"""DuckDB reference queries for the jobs in :mod:`nearmark.plans.evaluation`."""

from nearmark.plans.inputs_sql import (
    USABLE_VECTORS,
    squared_distance_sql,
    is_finite_sql,
)

PAIR_DISTANCES = f"""
SELECT DISTINCT dataset, query_id, vec_id,
    CASE WHEN len(q.embedding) = len(b.embedding) AND {is_finite_sql("q.embedding")} AND {is_finite_sql("b.embedding")}
         THEN {squared_distance_sql("q.embedding", "b.embedding")} END AS dist
FROM candidate_pairs JOIN query_vectors q USING (dataset, query_id) JOIN base_vectors b USING (dataset, vec_id)
"""

RERANKED_CANDIDATES = f"""
WITH {USABLE_VECTORS}
SELECT dataset, query_id, count(*) AS n_candidates,
    list(vec_id ORDER BY dist, vec_id)[1:100] AS neighbor_ids, list(dist ORDER BY dist)[1:100] AS dists
FROM scored SEMI JOIN candidate_pairs USING (dataset, query_id, vec_id) GROUP BY dataset, query_id
"""

CANDIDATE_RECALL = f"""
WITH {USABLE_VECTORS},
radii AS (SELECT dataset, query_id, count(*) AS k, max(dist) AS kth_dist FROM ranked WHERE rank <= 10 GROUP BY ALL),
proposed AS (SELECT * FROM scored SEMI JOIN candidate_pairs USING (dataset, query_id, vec_id))
SELECT dataset, query_id, count(dist) AS n_candidates,
    least(k, count(*) FILTER (dist <= kth_dist))::INT AS n_found, n_found / k AS recall
FROM radii LEFT JOIN proposed USING (dataset, query_id) GROUP BY dataset, query_id, k
"""

RANKED_HITS = """
hits AS (
    SELECT suite, query_id, shard_offset + hit.local_id AS neighbor_id, min(hit.dist) AS dist
    FROM (SELECT *, unnest(hits) AS hit FROM shard_hits) WHERE hit.local_id >= 0 AND isfinite(hit.dist) GROUP BY ALL
),
ranked_hits AS (
    SELECT suite, query_id, row_number() OVER (PARTITION BY suite, query_id ORDER BY dist, neighbor_id)::INT AS rank,
        neighbor_id, dist
    FROM hits QUALIFY rank <= 100
)
"""

MERGED_HITS = f"WITH {RANKED_HITS} SELECT * FROM ranked_hits"

SHARD_SEARCH_RECALL = f"""
WITH {RANKED_HITS},
cases AS (
    SELECT DISTINCT suite, query_id, neighbor_ids, unnest([1, 10, 100]) AS k
    FROM neighbor_lists WHERE origin = 'published'
),
wanted AS (
    SELECT DISTINCT * FROM (SELECT suite, query_id, k, unnest(neighbor_ids[1:k]) AS neighbor_id FROM cases)
    WHERE neighbor_id >= 0
)
SELECT suite, k, count(DISTINCT query_id) AS n_queries, count(neighbor_id) AS n_wanted,
    count(*) FILTER (rank <= k) AS n_found, n_found / nullif(n_wanted, 0) AS recall
FROM (SELECT DISTINCT suite, k FROM cases) LEFT JOIN wanted USING (suite, k)
    LEFT JOIN ranked_hits USING (suite, query_id, neighbor_id)
GROUP BY suite, k
"""

TRUNCATED_LISTS = """
SELECT DISTINCT suite, query_id, origin, l.neighbor_ids[1:100] AS neighbor_ids, dists[1:100] AS dists,
    greatest(coalesce(len(l.neighbor_ids), 0) - 100, 0)::INT AS n_dropped
FROM neighbor_lists l
"""

ORIGIN_COMPARISON = """
WITH lists AS (SELECT * FROM neighbor_lists WHERE origin IN ('published', 'mirror')),
sides AS (
    SELECT suite, query_id, count(DISTINCT origin) FILTER (neighbor_ids IS NOT NULL) AS n_sides FROM lists GROUP BY ALL
),
ids AS (
    SELECT suite, query_id, id, bool_or(origin = 'published') AS published, bool_or(origin = 'mirror') AS mirrored
    FROM (SELECT *, unnest(neighbor_ids) AS id FROM lists) WHERE id IS NOT NULL GROUP BY ALL
)
SELECT suite, query_id, CASE WHEN n_sides = 2 THEN count(*) FILTER (published != mirrored) = 0 END AS same_set,
    (count(*) FILTER (published AND mirrored))::INT AS n_common,
    (count(*) FILTER (NOT mirrored))::INT AS n_only_published, (count(*) FILTER (NOT published))::INT AS n_only_mirror
FROM sides LEFT JOIN ids USING (suite, query_id) GROUP BY suite, query_id, n_sides
"""

LIST_FINDINGS = """
WITH lists AS (
    SELECT *, list_filter(neighbor_ids, lambda id: id >= 0) AS real_ids,
        len(list_filter(dists, lambda d: d IS NULL OR d < 0 OR NOT isfinite(d))) > 0 AS bad_distance
    FROM neighbor_lists
),
findings AS (
    SELECT suite, query_id, origin, unnest([
        CASE WHEN coalesce(len(neighbor_ids), 0) = 0 THEN 'no_ids' END,
        CASE WHEN list_count(neighbor_ids) < len(neighbor_ids) THEN 'null_id' END,
        CASE WHEN list_min(neighbor_ids) < 0 THEN 'negative_id' END,
        CASE WHEN list_unique(real_ids) < len(real_ids) THEN 'repeated_id' END,
        CASE WHEN len(neighbor_ids) != len(dists) THEN 'length_mismatch' END,
        CASE WHEN bad_distance THEN 'bad_distance' END,
        CASE WHEN NOT bad_distance AND len(list_filter(range(1, len(dists)), lambda i: dists[i + 1] < dists[i])) > 0
             THEN 'not_ascending' END
    ]) AS finding FROM lists
)
SELECT DISTINCT * FROM findings WHERE finding IS NOT NULL
"""
