"""DuckDB SQL for the results of :mod:`nearmark.plans.validation`."""

from nearmark.plans.inputs_sql import FILE_CONTENTS, USABLE_VECTORS, uint32_sql
from nearmark.plans.scans_sql import RECORD_FILES

_ALL_VECTORS = """
vectors AS (
    SELECT dataset, 'base' AS role, vec_id AS row_id, embedding FROM base_vectors
    UNION SELECT dataset, 'query', query_id, embedding FROM query_vectors
    UNION SELECT dataset, 'learn', vec_id, embedding FROM learn_vectors
)
"""

SHAPES = f"""
WITH {_ALL_VECTORS}
SELECT dataset, role, count(row_id) AS n_rows, count(row_id) - count(embedding) AS n_null,
    count(*) FILTER (len(embedding) != dim) AS n_wrong_length,
    min(len(embedding))::INT AS min_length, max(len(embedding))::INT AS max_length,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN n_null + n_wrong_length > 0 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM (SELECT dataset, dim, unnest(['base', 'query', 'learn']) AS role FROM vector_sets)
    LEFT JOIN vectors USING (dataset, role)
GROUP BY dataset, role
"""

UNUSABLE_VECTORS = f"""
WITH {_ALL_VECTORS},
judged AS (
    SELECT dataset, role, row_id,
        list_filter(range(len(embedding)), lambda i: embedding[i + 1] IS NULL)[1] AS first_null,
        list_filter(range(len(embedding)), lambda i: isnan(embedding[i + 1]))[1] AS first_nan,
        list_filter(range(len(embedding)), lambda i: isinf(embedding[i + 1]))[1] AS first_infinite,
        CASE WHEN dim IS NULL THEN 'unknown_dataset' WHEN embedding IS NULL THEN 'null_vector'
             WHEN len(embedding) != dim OR dim = 0 THEN 'wrong_length' WHEN first_null IS NOT NULL THEN 'null_component'
             WHEN first_nan IS NOT NULL THEN 'nan' WHEN first_infinite IS NOT NULL THEN 'infinite' END AS reason,
        CASE WHEN len(embedding) = dim THEN coalesce(first_null, first_nan, first_infinite)::INT END AS component
    FROM vectors LEFT JOIN vector_sets USING (dataset)
)
SELECT dataset, role, row_id, reason, component FROM judged WHERE reason IS NOT NULL
"""

ID_CLASSES = """
WITH ids AS (SELECT DISTINCT dataset, vec_id, true AS in_base FROM base_vectors),
classified AS (
    SELECT dataset, vec_id,
        CASE WHEN vec_id IS NULL THEN 'null' WHEN vec_id < 0 THEN 'negative' WHEN in_base THEN 'valid'
             WHEN vec_id < last_id THEN 'in_gap' ELSE 'too_big' END AS kind
    FROM (SELECT DISTINCT * FROM candidate_pairs) LEFT JOIN ids USING (dataset, vec_id)
        LEFT JOIN (SELECT dataset, max(vec_id) AS last_id FROM ids GROUP BY dataset) USING (dataset)
)
SELECT dataset, count(*) AS n_pairs, count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'negative') AS n_negative,
    count(*) FILTER (kind = 'valid') AS n_valid, count(*) FILTER (kind = 'too_big') AS n_too_big,
    count(*) FILTER (kind = 'in_gap') AS n_in_gap, min(vec_id) AS min_id, max(vec_id) AS max_id
FROM classified GROUP BY dataset
"""

QUERIES_IN_BASE = f"""
WITH {USABLE_VECTORS}
SELECT dataset, query_id, count(*) AS n_copies, min(vec_id) AS first_vec_id FROM scored WHERE dist = 0 GROUP BY ALL
"""

DATASET_CATALOG = r"""
WITH bases AS (
    SELECT split_part(file_path, '/', 2) AS dataset, file_path AS base_path, file_path[:-11] AS stem,
        file_path[-5:] AS extension
    FROM stored_files
    WHERE regexp_full_match(file_path, 'datasets/[^/.][^/]*/[^/]*_base\.[fb]vecs') AND dataset != '__pycache__'
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY extension DESC, file_path) = 1
)
SELECT dataset, base_path, coalesce(alike.file_path, floats.file_path) AS query_path, truth.file_path AS gt_path
FROM bases
    LEFT JOIN stored_files alike ON alike.file_path = stem || 'query.' || extension
    LEFT JOIN stored_files floats ON floats.file_path = stem || 'query.fvecs'
    LEFT JOIN stored_files truth ON truth.file_path = stem || 'groundtruth.ivecs'
"""

DATASET_FINDINGS = f"""
WITH {FILE_CONTENTS}, {RECORD_FILES},
datasets AS ({DATASET_CATALOG}),
sound AS (SELECT * FROM record_files WHERE file_bytes % row_bytes = 0),
words AS (
    SELECT file_path, dim, unnest(range(file_bytes // 4)) AS place, unnest(regexp_extract_all(digits, '.{{8}}')) AS word
    FROM sound SEMI JOIN datasets ON file_path = gt_path
),
ids AS (SELECT file_path, {uint32_sql("word", 0)} AS id FROM words WHERE place % (dim + 1) > 0),
id_ranges AS (
    SELECT file_path, max(id) FILTER (id < 2147483648) AS max_id, max(id) >= 2147483648 AS negative
    FROM ids GROUP BY ALL
)
SELECT dataset, b.dim::INT AS dim, b.n_rows AS n_base, q.n_rows AS n_query, g.dim::INT AS gt_k,
    list_filter([
        CASE WHEN b.dim IS NULL THEN 'base_corrupt' END,
        CASE WHEN query_path IS NOT NULL AND q.dim IS NULL THEN 'query_corrupt' END,
        CASE WHEN gt_path IS NOT NULL AND g.dim IS NULL THEN 'gt_corrupt' END,
        CASE WHEN b.dim != q.dim THEN 'dim_mismatch' END,
        CASE WHEN g.n_rows != q.n_rows THEN 'gt_rows' END,
        CASE WHEN max_id >= b.n_rows THEN 'gt_id_too_big' END,
        CASE WHEN negative AND b.dim IS NOT NULL THEN 'gt_id_negative' END
    ], lambda finding: finding IS NOT NULL) AS errors,
    list_filter([
        CASE WHEN query_path IS NULL THEN 'query_missing' END, CASE WHEN gt_path IS NULL THEN 'gt_missing' END
    ], lambda finding: finding IS NOT NULL) AS warnings,
    CASE WHEN len(errors) > 0 THEN 'FAIL' WHEN len(warnings) > 0 THEN 'WARN' ELSE 'OK' END AS status
FROM datasets LEFT JOIN sound b ON b.file_path = base_path LEFT JOIN sound q ON q.file_path = query_path
    LEFT JOIN sound g ON g.file_path = gt_path LEFT JOIN id_ranges r ON r.file_path = gt_path
"""

RELEASE_SUMMARY = f"""
SELECT count(*) AS n_datasets, count(*) FILTER (status = 'OK') AS n_ok, count(*) FILTER (status = 'WARN') AS n_warn,
    count(*) FILTER (status = 'FAIL') AS n_fail, n_datasets > 0 AND n_fail = 0 AS passed
FROM ({DATASET_FINDINGS})
"""
