"""Brute-force DuckDB reference SQL for the jobs in :mod:`nearmark.plans.profiles` that return exact results."""

from nearmark.plans.inputs_sql import USABLE_VECTORS


def _component_stats_sql(table: str) -> str:
    return f"""
    SELECT dataset, component, count(*) AS n, min(x) AS min_value, max(x) AS max_value, avg(x::DOUBLE) AS mean,
        var_pop(x::DOUBLE) AS variance, count(*) FILTER (x = 0) AS n_zero, bool_and(x = floor(x)) AS all_whole
    FROM (SELECT dataset, unnest(range(dim))::INT AS component, unnest(embedding) AS x FROM {table}) GROUP BY ALL
    """


COMPONENT_STATISTICS = f"WITH {USABLE_VECTORS} {_component_stats_sql('base')}"

DISTRIBUTION_SHIFT = f"""
WITH {USABLE_VECTORS}
SELECT dataset, max(b.n) AS n_base, max(q.n) AS n_query, sum(b.variance) AS base_spread,
    sum(q.variance) AS query_spread,
    sum((b.mean - q.mean) ** 2) AS centre_gap, centre_gap / nullif(base_spread, 0) AS shift
FROM ({_component_stats_sql("base")}) b JOIN ({_component_stats_sql("queries")}) q USING (dataset, component) GROUP BY dataset
"""

BOUNDARY_TIES = f"""
WITH {USABLE_VECTORS},
radii AS (SELECT dataset, query_id, max(rank) AS k, max(dist) AS kth_dist FROM ranked WHERE rank <= 100 GROUP BY ALL)
SELECT dataset, query_id, k, kth_dist, count(*) FILTER (dist < kth_dist) AS n_closer,
    count(*) FILTER (dist = kth_dist) AS n_tied, n_closer + n_tied > k AS ambiguous
FROM scored JOIN radii USING (dataset, query_id) GROUP BY dataset, query_id, k, kth_dist
"""

QUERY_HARDNESS = f"""
WITH {USABLE_VECTORS},
nearby AS (
    SELECT *, max(dist) OVER (PARTITION BY dataset, query_id) AS radius
    FROM (
        SELECT *
        FROM scored WHERE dist > 0 QUALIFY row_number() OVER (PARTITION BY dataset, query_id ORDER BY dist) <= 100
    )
),
dimensions AS (
    SELECT dataset, query_id, 2 * count(*) / nullif(sum(ln(radius / dist)), 0) AS lid FROM nearby GROUP BY ALL
)
SELECT dataset, query_id, min(dist) AS nearest_dist, avg(dist) AS mean_dist,
    sqrt(mean_dist / nullif(nearest_dist, 0)) AS contrast, lid
FROM scored LEFT JOIN dimensions USING (dataset, query_id) GROUP BY dataset, query_id, lid
"""
