"""Binary file layouts, and shape inference from a file's size and header bytes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from nearmark.functions.files import file_extension, uint32_at
from nearmark.functions.sql import first_matching_label, with_columns

HEAD_BYTES = 8


class Layout(NamedTuple):
    """A binary layout of fixed-length, little-endian rows. Header sizes are in bytes."""

    element_type: str
    file_header: int
    row_header: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(self.element_type).newbyteorder("<")

    def row_bytes(self, dim: int) -> int:
        return self.row_header + dim * self.dtype.itemsize


# Record layouts prefix each row with its int32 dimension. Matrix layouts start with a header of
# uint32 row and column counts.
LAYOUTS = {
    "fvecs": Layout("float32", file_header=0, row_header=4),
    "bvecs": Layout("uint8", file_header=0, row_header=4),
    "ivecs": Layout("int32", file_header=0, row_header=4),
    "fbin": Layout("float32", file_header=8, row_header=0),
    "i8bin": Layout("int8", file_header=8, row_header=0),
    "ibin": Layout("int32", file_header=8, row_header=0),
}
RECORD_LAYOUTS = tuple(name for name, layout in LAYOUTS.items() if layout.row_header)
MATRIX_LAYOUTS = tuple(name for name, layout in LAYOUTS.items() if layout.file_header)
VECTOR_LAYOUTS = ("fvecs", "bvecs")
# Any file can also be copied unparsed, as one-byte rows. The dot keeps this name from colliding with a file extension.
RAW_LAYOUT = "raw.bytes"
SLAB_LAYOUTS = {**LAYOUTS, RAW_LAYOUT: Layout("uint8", file_header=0, row_header=0)}

LAYOUT_FROM_EXTENSION = file_extension("file_path")


def _layout_lookup_sql(get_value: Callable[[Layout], int | str]) -> str:
    """Return a SQL expression that maps the ``layout`` column to its ``get_value`` result, or null if unknown."""
    entries = ", ".join(
        f"'{name}', {get_value(layout)!r}" for name, layout in SLAB_LAYOUTS.items()
    )
    return f"map({entries})[layout]"


ELEMENT_TYPE = _layout_lookup_sql(lambda layout: layout.element_type)
FILE_HEADER_BYTES = _layout_lookup_sql(lambda layout: layout.file_header)
_ROW_HEADER_BYTES = _layout_lookup_sql(lambda layout: layout.row_header)
_ELEMENT_BYTES = _layout_lookup_sql(lambda layout: layout.dtype.itemsize)
ROW_BYTES = f"({_ROW_HEADER_BYTES} + {_ELEMENT_BYTES} * bigint(dim))"


def infer_ground_truth_layout(path: str) -> str:
    """Return SQL for a ground truth file's layout. Publishers name ID matrices arbitrarily, so non-ivecs means ibin."""
    return f"IF({file_extension(path)} = 'ivecs', 'ivecs', 'ibin')"


def infer_file_shapes(
    files: DataFrame,
    layout: str = LAYOUT_FROM_EXTENSION,
    needed_rows: int | None = None,
) -> DataFrame:
    """Infer each file's shape from its ``file_bytes``, ``head`` and ``ranged`` columns.

    Adds ``layout``, ``dim``, ``row_bytes``, ``n_rows`` (complete rows present) and ``problem``, which
    is null for a valid file and otherwise 'missing', 'unknown_layout', 'bad_header' or 'cut' (truncated).
    A ranged matrix is an intentional partial download, so it may contain fewer rows than its header
    declares. No matrix is required to contain more than ``needed_rows``.
    """
    is_matrix = f"layout IN {MATRIX_LAYOUTS}"
    with_header = with_columns(
        files, layout=layout, word_0=uint32_at("head", 0), word_1=uint32_at("head", 4)
    )
    with_dim = with_columns(
        with_header,
        dim=f"""CASE WHEN {is_matrix} AND word_0 >= 1 AND word_1 >= 1 THEN word_1
                     WHEN layout IN {RECORD_LAYOUTS} AND word_0 BETWEEN 1 AND {2**31 - 1} THEN word_0 END""",
    )
    min_rows = f"IF(ranged, 1, least(word_0, {needed_rows or 'NULL'}))"
    problem = first_matching_label(
        {
            "missing": "file_bytes IS NULL",
            "unknown_layout": f"layout NOT IN {tuple(LAYOUTS)}",
            "bad_header": "dim IS NULL",
            "cut": f"IF({is_matrix}, n_rows < {min_rows}, file_bytes % row_bytes > 0)",
        }
    )
    return with_dim.selectExpr(
        "* EXCEPT (word_0, word_1)",
        f"{ROW_BYTES} AS row_bytes",
        f"""IF({is_matrix} AND dim IS NOT NULL, least(word_0, (file_bytes - {HEAD_BYTES}) DIV row_bytes),
               file_bytes DIV row_bytes) AS n_rows""",
        f"{problem} AS problem",
    )
