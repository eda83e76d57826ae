"""DuckDB reference SQL for the jobs in :mod:`nearmark.plans.selection`."""

from nearmark.plans.inputs_sql import USABLE_VECTORS, dot_product_sql, is_finite_sql

_DISTINCT_BASE = "(SELECT DISTINCT dataset, vec_id, embedding FROM base_vectors)"

FIRST_TENTH = f"""
SELECT * FROM {_DISTINCT_BASE}
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY vec_id) <= ceil(count(*) OVER (PARTITION BY dataset) / 10)
"""

EXACT_SAMPLE = f"""
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY vec_id) - 1)::INT AS sample_no, vec_id, embedding
FROM (
    SELECT * FROM {_DISTINCT_BASE} QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || vec_id)) <= 20
)
"""

REFERENCED_ROWS = f"SELECT * FROM {_DISTINCT_BASE} b SEMI JOIN candidate_pairs USING (dataset, vec_id)"

UNREFERENCED_ROWS = f"SELECT * FROM {_DISTINCT_BASE} b ANTI JOIN candidate_pairs USING (dataset, vec_id)"

DENSE_IDS = (
    f"WITH {USABLE_VECTORS} SELECT dataset, new_id, vec_id AS source_id FROM placed"
)

REMAPPED_IDS = f"""
WITH {USABLE_VECTORS}
SELECT DISTINCT dataset, query_id, vec_id AS old_id, new_id
FROM candidate_pairs LEFT JOIN placed USING (dataset, vec_id) WHERE vec_id IS NOT NULL
"""

HOLDOUT = f"""
WITH {USABLE_VECTORS},
sides AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY dataset ORDER BY md5('42:' || vec_id))
                        <= least(1000, count(*) OVER (PARTITION BY dataset) // 10) THEN 'query' ELSE 'base' END AS role
    FROM base
)
SELECT dataset, role, row_number() OVER (PARTITION BY dataset, role ORDER BY vec_id) - 1 AS new_id,
    vec_id AS source_id, embedding
FROM sides
"""


def _narrowing_cast_sql(sql_type: str, min_value: int, max_value: int) -> str:
    out_of_range = f"list_filter(embedding, lambda x: trunc(x::DOUBLE) NOT BETWEEN {min_value} AND {max_value})"
    cast_values = (
        f"list_transform(embedding, lambda x: TRY_CAST(trunc(x::DOUBLE) AS {sql_type}))"
    )
    return f"CASE WHEN {is_finite_sql('embedding')} AND len({out_of_range}) = 0 THEN {cast_values} END"


NARROWED_VECTORS = f"""
SELECT dataset, vec_id, {_narrowing_cast_sql("SMALLINT", 0, 255)} AS as_uint8, {_narrowing_cast_sql("TINYINT", -128, 127)} AS as_int8,
    {_narrowing_cast_sql("INT", -(2**31), 2**31 - 1)} AS as_int32
FROM {_DISTINCT_BASE}
"""

UNIT_VECTORS = f"""
WITH {USABLE_VECTORS},
measured AS (
    SELECT *, sqrt({dot_product_sql("embedding", "embedding")}) AS norm FROM (
        SELECT dataset, 'base' AS role, vec_id AS row_id, embedding, metric FROM base
        UNION ALL SELECT dataset, 'query', query_id, embedding, metric FROM queries
    ) WHERE metric IN ('ip', 'cosine')
)
SELECT dataset, role, row_id, norm,
    CASE WHEN norm = 0 THEN embedding
        ELSE list_transform(embedding, lambda x: (x::DOUBLE / norm)::FLOAT) END AS embedding
FROM measured
"""
