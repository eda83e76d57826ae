"""DuckDB reference queries for the text and container jobs in :mod:`nearmark.plans.conversions`."""

_VALIDATED_LINES = r"""
split AS (
    SELECT DISTINCT file_path, line_no, regexp_extract_all(line_text, '[^\pZ\t-\r\x1C-\x1F\x85]+') AS tokens,
        lower(file_path) LIKE '%.vec' AS headed
    FROM text_lines
),
openings AS (
    SELECT file_path, min(line_no) AS first_line,
        arg_min(len(tokens) - 1, line_no) FILTER (len(tokens) >= 3) AS first_width,
        list_transform(arg_min(tokens[1:2], line_no),
                       lambda t: CASE WHEN regexp_full_match(t, '\+?0*[1-9][0-9]*') THEN t::HUGEINT END) AS counts
    FROM split GROUP BY file_path
),
judged AS (
    SELECT *, CASE WHEN NOT headed THEN first_width WHEN counts[1] > 0 THEN counts[2] END AS dim,
        CASE WHEN dim IS NULL THEN 'no_dimension' WHEN len(tokens) != dim + 1 THEN 'token_count'
             WHEN len(list_filter(tokens[2:], lambda t: NOT regexp_full_match(
                 t, '(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'))) > 0 THEN 'not_numeric'
        END AS reason
    FROM split JOIN openings USING (file_path)
    WHERE NOT (headed AND dim IS NOT NULL AND line_no = first_line)
)
"""

_WORD_VECTORS = """
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS vec_id, tokens[1] AS token,
    list_transform(tokens[2:],
        lambda t: coalesce(TRY_CAST(t AS FLOAT), (CASE t[1] WHEN '-' THEN '-inf' ELSE 'inf' END)::FLOAT))
        AS embedding
FROM judged WHERE reason IS NULL
"""

WORD_VECTORS_WITH_HEADER = (
    f"WITH {_VALIDATED_LINES} {_WORD_VECTORS} AND headed QUALIFY vec_id < counts[1]"
)

PLAIN_WORD_VECTORS = (
    f"WITH {_VALIDATED_LINES} {_WORD_VECTORS} AND lower(file_path) LIKE '%.txt'"
)

MALFORMED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT file_path, line_no, len(tokens)::INT AS n_tokens, reason FROM judged WHERE reason IS NOT NULL
"""

LINE_WIDTHS = f"""
WITH {_VALIDATED_LINES},
commonest AS (
    SELECT file_path, (len(tokens) - 1)::INT AS common_dim FROM split WHERE len(tokens) >= 3 GROUP BY file_path,
        common_dim
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, common_dim) = 1
)
SELECT file_path, first_width::INT AS dim, min(line_no) FILTER (len(tokens) >= 3) AS dim_line_no, common_dim,
    count(*) AS n_lines, count(*) FILTER (len(tokens) = first_width + 1) AS n_fitting
FROM split JOIN openings USING (file_path) LEFT JOIN commonest USING (file_path) GROUP BY file_path, first_width,
    common_dim
"""

CONTAINER_ROLES = """
SELECT container, CASE array_name WHEN 'train' THEN 'base' WHEN 'test' THEN 'query' ELSE 'groundtruth' END AS role,
    row_number() OVER (PARTITION BY container, array_name ORDER BY row_no) - 1 AS vec_id,
    CASE WHEN array_name != 'neighbors' THEN list_transform(
        cells, lambda x: coalesce(TRY_CAST(x AS FLOAT), sign(x)::FLOAT * 'inf'::FLOAT, 'nan'::FLOAT)) END AS embedding,
    CASE WHEN array_name = 'neighbors' THEN list_transform(
        cells[1:100], lambda x: coalesce(TRY_CAST(trunc(x) AS INT), -1)) END AS neighbor_ids
FROM (SELECT DISTINCT * FROM container_rows) WHERE array_name IN ('train', 'test', 'neighbors')
"""
