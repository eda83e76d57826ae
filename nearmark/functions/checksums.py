"""Compute a file's CRC-32 (IEEE 802.3) from the CRCs of its byte ranges, which any task may read in any order.

A CRC is a polynomial over GF(2), and appending n bytes to a range multiplies its contribution to the file's CRC by
x^(8n). A range's partial CRC (see ``share``) is its CRC divided by x^(8 * end offset). Partial CRCs are combined with
the built-in ``bit_xor`` aggregate, and multiplying the result by x^(8 * file size) gives the file's CRC, regardless
of how the file was split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# The generator polynomial and the polynomials 1 and x, in reflected bit order (lowest power in the highest bit).
GENERATOR = 0xEDB88320
ONE = 0x80000000
X = 0x40000000
# The generator is primitive, so the powers of x repeat with this period.
CRC_PERIOD = 2**32 - 1


def _gf_multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = np.zeros_like(left)
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ GENERATOR * (right & 1)
    return product


def _build_power_tables() -> list[np.ndarray]:
    """Build one lookup table per exponent byte, mapping its 256 values to the corresponding powers of x."""
    tables, power = [], np.array([X], np.uint32)
    for _ in range(4):
        table = np.array([ONE], np.uint32)
        while len(table) < 256:
            table = np.r_[table, _gf_multiply(table, power)]
            power = _gf_multiply(power, power)
        tables.append(table)
    return tables


POWER_TABLES = _build_power_tables()


def shift_crcs(crcs: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Multiply each CRC by x^(8 * ``n_bytes``). Byte counts may be negative."""
    exponents = n_bytes % CRC_PERIOD * 8 % CRC_PERIOD
    shifted = crcs.astype(np.uint32)
    for byte_index, powers in enumerate(POWER_TABLES):
        shifted = _gf_multiply(shifted, powers[exponents >> 8 * byte_index & 0xFF])
    return shifted.astype(np.int64)


def _shift_crc_column(crcs: pa.Array, n_bytes: pa.Array) -> pa.Array:
    return pa.array(
        shift_crcs(crcs.fill_null(0).to_numpy(), n_bytes.fill_null(0).to_numpy())
    )


def share(crc_col: str, end_offset_col: str) -> Column:
    """Return the partial CRC of a byte range, given its CRC-32 and its exclusive end offset."""
    return arrow_udf(_shift_crc_column, "bigint")(crc_col, -col(end_offset_col))


def finalize_crc(combined_crc_col: str, file_size_col: str) -> Column:
    """Return a file's unsigned CRC-32 from the ``bit_xor`` of its partial CRCs. That input is null for empty files."""
    return arrow_udf(_shift_crc_column, "bigint")(combined_crc_col, file_size_col)
