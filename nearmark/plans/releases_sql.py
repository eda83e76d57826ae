"""DuckDB reference SQL for the jobs in :mod:`nearmark.plans.releases`."""

from nearmark.plans.inputs_sql import FILE_CONTENTS
from nearmark.plans.validation_sql import DATASET_CATALOG, DATASET_FINDINGS

# Table-driven, byte-wise CRC-32 of the hex string ``digits``. 3988292384 (0xEDB88320) is the reversed polynomial.
_NEXT_BIT = "lambda rest, _: xor(rest >> 1, (rest & 1) * 3988292384)"
_CRC_TABLE = (
    f"list_transform(range(256), lambda n: list_reduce(range(8), {_NEXT_BIT}, n))"
)
_BYTES = "list_transform(regexp_extract_all(digits, '..'), lambda pair: ('0x' || pair)::BIGINT)"
_NEXT_BYTE = (
    f"lambda crc, byte: xor(crc >> 8, {_CRC_TABLE}[(xor(crc, byte) & 255) + 1])"
)
_CRC32 = f"xor(list_reduce({_BYTES}, {_NEXT_BYTE}, 4294967295), 4294967295)"

FILE_CHECKSUMS = f"""
WITH {FILE_CONTENTS}, summed AS (SELECT file_path, file_bytes, {_CRC32} AS crc32 FROM files)
SELECT *, min(file_path) OVER (PARTITION BY file_bytes, crc32) AS same_as FROM summed
"""

RELEASED_FILES = f"""
WITH {FILE_CONTENTS},
catalog AS MATERIALIZED ({DATASET_CATALOG}),
findings AS MATERIALIZED ({DATASET_FINDINGS}),
passed AS (SELECT * FROM catalog WHERE dataset IN (SELECT dataset FROM findings WHERE status != 'FAIL')),
wanted AS (
    SELECT dataset, unnest(['base', 'query', 'groundtruth', 'learn']) AS role,
        unnest([base_path, query_path, gt_path, base_path[:-11] || 'learn' || base_path[-6:]]) AS file_path
    FROM passed
)
SELECT dataset, role, split_part(file_path, '/', 3) AS file_name, file_bytes, {_CRC32} AS crc32
FROM wanted JOIN files USING (file_path)
"""
