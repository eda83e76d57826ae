"""DuckDB reference SQL for the only non-iterative job in :mod:`nearmark.plans.models`."""

from nearmark.plans.inputs_sql import USABLE_VECTORS

_COMPONENTS = "SELECT dataset, vec_id, unnest(range(dim)) AS component, unnest(embedding)::DOUBLE AS x"

BYTE_CODES = f"""
WITH {USABLE_VECTORS},
ranges AS (
    SELECT dataset, component, min(x) AS lo, max(x) AS hi
    FROM ({_COMPONENTS} FROM learn WHERE elem_type = 'float32') GROUP BY ALL
),
scaled AS (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE floor(255 * (x - lo) / (hi - lo) + 0.5) END AS code
    FROM ({_COMPONENTS} FROM base) JOIN ranges USING (dataset, component)
)
SELECT dataset, vec_id, list(least(greatest(code, 0), 255)::SMALLINT ORDER BY component) AS codes,
    (count(*) FILTER (x < lo OR x > hi))::INT AS n_outside
FROM scaled GROUP BY dataset, vec_id
"""
