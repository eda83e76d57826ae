"""DuckDB reference SQL for the jobs in :mod:`nearmark.plans.scans` that do not require decoding floats."""

from nearmark.plans.inputs_sql import FILE_CONTENTS, uint32_sql

RECORD_FILES = f"""
record_files AS (
    SELECT *, CASE WHEN header BETWEEN 1 AND 2147483647 THEN header END AS dim,
        4 + dim * CASE extension WHEN 'bvecs' THEN 1 ELSE 4 END AS row_bytes, file_bytes // row_bytes AS n_rows
    FROM (SELECT *, {uint32_sql("digits", 0)} AS header FROM files WHERE extension IN ('fvecs', 'bvecs', 'ivecs'))
),
records AS (
    SELECT file_path, extension, dim, file_bytes % row_bytes = 0 AS is_sound, vec_id,
        substr(digits, 2 * vec_id * row_bytes + 1, 2 * row_bytes) AS record
    FROM (SELECT *, unnest(range(n_rows)) AS vec_id FROM record_files)
)
"""

FILE_PROFILES = f"""
WITH {FILE_CONTENTS}, {RECORD_FILES}
SELECT file_path, r.extension AS format,
    CASE r.extension WHEN 'fvecs' THEN 'float32' WHEN 'bvecs' THEN 'uint8' WHEN 'ivecs' THEN 'int32' END AS dtype,
    dim::INT AS dim, n_rows, row_bytes, f.file_bytes, f.file_bytes % row_bytes = 0 AS size_ok,
    CASE WHEN r.extension IS NULL THEN 'unsupported' WHEN dim IS NULL THEN 'corrupt' END AS error
FROM files f LEFT JOIN record_files r USING (file_path)
"""

CORRUPT_HEADERS = f"""
WITH {FILE_CONTENTS}, {RECORD_FILES},
damage AS (
    SELECT file_path, count(*) AS n, min(vec_id) AS first_bad_row
    FROM records WHERE {uint32_sql("record", 0)} != dim GROUP BY ALL
)
SELECT file_path, dim::INT AS dim, n_rows, file_bytes % row_bytes AS leftover_bytes,
    CASE WHEN dim IS NOT NULL THEN coalesce(n, 0) END AS bad_headers, first_bad_row,
    CASE WHEN dim IS NULL THEN 'unreadable' WHEN leftover_bytes > 0 THEN 'cut' WHEN n > 0 THEN 'bad_headers'
        ELSE 'ok' END AS verdict
FROM record_files LEFT JOIN damage USING (file_path)
"""

BYTE_VECTORS = f"""
WITH {FILE_CONTENTS}, {RECORD_FILES}
SELECT file_path, vec_id,
    list_transform(range(dim), lambda i: ('0x' || substr(record, 9 + 2 * i, 2))::SMALLINT) AS embedding
FROM records WHERE extension = 'bvecs' AND is_sound
"""

STORED_NEIGHBORS = f"""
WITH {FILE_CONTENTS}, {RECORD_FILES}
SELECT file_path, vec_id AS query_id, rank::INT AS rank,
    ({uint32_sql("record", "4 * rank")} + 2147483648) % 4294967296 - 2147483648 AS neighbor_id
FROM (SELECT *, unnest(range(1, dim + 1)) AS rank FROM records WHERE extension = 'ivecs' AND is_sound)
"""
