"""DuckDB SQL for the expected final state of each streaming job after it has processed all input."""

from nearmark.plans.evaluation_sql import RANKED_HITS
from nearmark.plans.inputs_sql import (
    FILE_CONTENTS,
    IS_USABLE,
    dot_product_sql,
    uint32_sql,
)

_DISTINCT_BASE_VECTORS = f"""
(SELECT DISTINCT *, coalesce({IS_USABLE}, false) AS usable
 FROM base_vectors LEFT JOIN vector_sets USING (dataset))
"""

INGESTED_COUNTS = f"""
SELECT dataset, count(*) FILTER (usable) AS n_accepted, count(*) FILTER (NOT usable) AS n_rejected,
    min(vec_id) FILTER (usable) AS min_vec_id, max(vec_id) FILTER (usable) AS max_vec_id
FROM {_DISTINCT_BASE_VECTORS} GROUP BY dataset
"""

DAILY_INTAKE = f"""
SELECT dataset, make_timestamp(epoch_us(written_at))::DATE AS write_date, count(*) AS n_rows,
    count(*) FILTER (NOT usable) AS n_unusable,
        avg(CASE WHEN usable THEN sqrt({dot_product_sql("embedding", "embedding")}) END) AS mean_norm
FROM {_DISTINCT_BASE_VECTORS} WHERE written_at IS NOT NULL GROUP BY dataset, write_date
"""

MERGED_LISTS = f"""
WITH {RANKED_HITS},
lists AS (SELECT suite, query_id, list(neighbor_id ORDER BY rank) AS ids FROM ranked_hits GROUP BY ALL)
SELECT suite, query_id, coalesce(ids, []) AS neighbor_ids, count(DISTINCT shard_offset)::INT AS n_shards,
    max(finished_at) AS last_finished_at
FROM shard_hits LEFT JOIN lists USING (suite, query_id) GROUP BY suite, query_id, ids
"""

DOWNLOAD_PROGRESS = rf"""
WITH {FILE_CONTENTS}
SELECT file_path, n_blocks, strlen(digits) // 2 AS file_bytes,
    CASE WHEN file_bytes >= 8 THEN {uint32_sql("digits", 0)} END AS claimed_rows, {uint32_sql("digits", 4)} AS dim,
    CASE WHEN dim > 0 THEN least(claimed_rows,
        (file_bytes - 8) // (dim * CASE WHEN file_path ILIKE '%.i8bin' THEN 1 ELSE 4 END))
        END AS present_rows,
    coalesce(present_rows = claimed_rows, false) AS complete
FROM contents WHERE regexp_matches(lower(file_path), '\.(fbin|i8bin|ibin)$')
"""
