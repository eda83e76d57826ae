"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Each table is expected as a view of the same name."""


def is_finite_sql(vector: str) -> str:
    return f"len(list_filter({vector}, lambda x: x IS NULL OR NOT isfinite(x))) = 0"


def squared_distance_sql(left: str, right: str) -> str:
    diff = "(p[1]::DOUBLE - p[2])"
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: {diff} * {diff}))"


def dot_product_sql(left: str, right: str) -> str:
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: p[1]::DOUBLE * p[2]))"


def _select_usable_sql(table: str) -> str:
    return f"SELECT DISTINCT * FROM {table} JOIN vector_sets USING (dataset) WHERE {IS_USABLE}"


IS_USABLE = f"dim > 0 AND len(embedding) = dim AND {is_finite_sql('embedding')}"

USABLE_VECTORS = f"""
base AS ({_select_usable_sql("base_vectors")}),
queries AS ({_select_usable_sql("query_vectors")}),
learn AS ({_select_usable_sql("learn_vectors")}),
placed AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY vec_id) - 1 AS new_id FROM base),
scored AS (
    SELECT dataset, query_id, vec_id, new_id, written_at, {squared_distance_sql("q.embedding", "b.embedding")} AS dist
    FROM queries q JOIN placed b USING (dataset)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, query_id ORDER BY dist, vec_id)::INT AS rank FROM scored)
"""


def uint32_sql(hex_digits: str, offset: int | str) -> str:
    """Build SQL that reads the little-endian uint32 at a byte offset of hex-encoded content."""
    big_endian_hex = " || ".join(
        f"substr({hex_digits}, 2 * ({offset} + {byte_index}) + 1, 2)"
        for byte_index in (3, 2, 1, 0)
    )
    return f"CASE WHEN strlen({hex_digits}) >= 2 * ({offset} + 4) THEN ('0x' || {big_endian_hex})::BIGINT END"


FILE_CONTENTS = r"""
contents AS (
    SELECT file_path, count(*) AS n_blocks, string_agg(hex(payload), '' ORDER BY block_no) AS digits
    FROM (SELECT DISTINCT * FROM file_blocks) GROUP BY file_path
),
files AS (
    SELECT file_path, ranged, modified_at, coalesce(digits, '') AS digits,
        strlen(coalesce(digits, '')) // 2 AS file_bytes,
        lower(regexp_extract(file_path, '\.([^./]*)$', 1)) AS extension
    FROM stored_files LEFT JOIN contents USING (file_path)
)
"""
