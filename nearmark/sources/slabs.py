"""Encode and decode slabs: binary chunks of consecutive, complete rows of a file.

A slab is a DataFrame row with ``layout``, ``dim``, ``first_row`` and ``data``. Stores read slabs
and the file sink writes them, so a copy or conversion moves a few large values through Spark
instead of one row per vector. Any other columns are label columns and pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.distances import row_ranges
from nearmark.functions.sql import extend_schema_ddl
from nearmark.sources.layouts import LAYOUTS, Layout

SLAB_COLUMNS = ("layout", "dim", "first_row", "data")
SLAB_BYTES = 4 << 20

NUMPY_TYPES = {
    "float": "f4",
    "double": "f8",
    "tinyint": "i1",
    "smallint": "i2",
    "int": "i4",
    "bigint": "i8",
}


def _mark_slab_starts(byte_sizes: np.ndarray) -> np.ndarray:
    return np.diff((byte_sizes.cumsum() - byte_sizes) // SLAB_BYTES, prepend=-1) != 0


class SlabMatrix:
    """A matrix view over adjacent slabs that share a layout and dimension."""

    def __init__(self, slabs: arrow.ArrowRows):
        self.slabs = slabs
        self.layout = LAYOUTS[slabs["layout"][0].as_py()]
        row_bytes = self.layout.row_bytes(slabs["dim"][0].as_py())
        self.records = arrow.concat_binary_values(slabs["data"]).reshape(-1, row_bytes)
        self.counts = pc.binary_length(slabs["data"]).to_numpy() // row_bytes

    @classmethod
    def of(
        cls, batches: Iterable[pa.RecordBatch], *extra_group_cols: str
    ) -> Iterator[SlabMatrix]:
        for batch in batches:
            run_starts = arrow.mark_run_starts(
                batch, ["layout", "dim", *extra_group_cols]
            )
            run_starts |= _mark_slab_starts(pc.binary_length(batch["data"]).to_numpy())
            yield from map(cls, arrow.split_runs(batch, run_starts))

    def components(self, row_slice: slice = slice(None)) -> np.ndarray:
        return np.ascontiguousarray(
            self.records[row_slice, self.layout.row_header :]
        ).view(self.layout.dtype)

    def mended(self) -> np.ndarray:
        """Return a copy of the records with each header set to the file's dimension. Requires a record layout."""
        records = self.records.copy()
        records[:, : self.layout.row_header] = np.array(
            [self.slabs["dim"][0].as_py()], "<i4"
        ).view(np.uint8)
        return records

    def positions(self) -> np.ndarray:
        return np.repeat(
            self.slabs["first_row"].to_numpy(), self.counts
        ) + arrow.positions_in_runs(self.counts)

    def in_portions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and components of all records in chunks of bounded size."""
        slab_ends = self.counts.cumsum()
        row_offsets = self.slabs["first_row"].to_numpy() - (slab_ends - self.counts)
        for row_slice in row_ranges(
            len(self.records), self.records.shape[1] // self.layout.dtype.itemsize
        ):
            indices = np.arange(row_slice.start, row_slice.stop)
            yield indices + row_offsets[
                slab_ends.searchsorted(indices, "right")
            ], self.components(row_slice)

    def one_by_one(
        self, label_cols: Sequence[str], **columns: pa.Array
    ) -> pa.RecordBatch:
        """Explode to one row per record, with its slab's labels, its position as ``vec_id``, and ``columns``."""
        slab_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        return arrow.select_and_append(
            self.slabs, label_cols, slab_indices, vec_id=self.positions(), **columns
        )


def _select_slab_columns(slabs: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    return slabs.select(*dict.fromkeys([*label_cols, *SLAB_COLUMNS]))


def decode(
    slabs: DataFrame, label_cols: Sequence[str], element_type: str = "float"
) -> DataFrame:
    """Decode slabs into one row per vector: ``label_cols``, ``vec_id`` and an ``embedding`` of Spark type ``element_type``."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in SlabMatrix.of(batches):
            vectors = matrix.components().astype(NUMPY_TYPES[element_type], copy=False)
            yield matrix.one_by_one(label_cols, embedding=arrow.to_list_array(vectors))

    schema = extend_schema_ddl(
        slabs, label_cols, f"vec_id bigint, embedding array<{element_type}>"
    )
    return _select_slab_columns(slabs, label_cols).mapInArrow(decode_batches, schema)


def decode_neighbors(slabs: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Decode ground-truth slabs into rows of ``label_cols``, ``query_id``, 1-based ``rank`` and ``neighbor_id``."""
    neighbor_ids = decode(slabs, label_cols, "int").selectExpr(
        *label_cols, "vec_id", "posexplode(embedding) AS (place, id)"
    )
    return neighbor_ids.selectExpr(
        *label_cols,
        "vec_id AS query_id",
        "place + 1 AS rank",
        "bigint(id) AS neighbor_id",
    )


def split_records(slabs: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Split slabs into one row per record: ``label_cols``, ``vec_id`` and the raw ``record`` bytes, including the header."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in SlabMatrix.of(batches):
            n_records, row_bytes = matrix.records.shape
            yield matrix.one_by_one(
                label_cols,
                record=arrow.to_binary_array(
                    matrix.records, np.full(n_records, row_bytes)
                ),
            )

    return _select_slab_columns(slabs, label_cols).mapInArrow(
        split_batches,
        extend_schema_ddl(slabs, label_cols, "vec_id bigint, record binary"),
    )


def encode_slab_data(
    vectors: np.ndarray, layout: Layout, row_counts: np.ndarray
) -> pa.Array:
    """Encode vectors as slabs of ``row_counts`` rows. Return all nulls if any value is out of range for the layout."""
    if layout.dtype.kind != "f" and vectors.size:
        limits = np.iinfo(layout.dtype)
        if not limits.min <= vectors.min().item() <= vectors.max().item() <= limits.max:
            return pa.nulls(len(row_counts), pa.binary())
    dim = vectors.shape[1]
    records = np.empty(
        len(vectors), [("dim", "<i4"), ("components", layout.dtype, (dim,))]
    )
    records["dim"], records["components"] = dim, vectors
    return arrow.to_binary_array(records.view(np.uint8), row_counts * records.itemsize)


def transcode(slabs: DataFrame) -> DataFrame:
    """Convert the slabs of each ``file_path`` to the record layout given by ``new_layout``.

    Slabs already in that layout are unchanged. Floats cast to integers are truncated toward zero. Slabs
    with an out-of-range value get null ``data``, which makes the file sink reject the whole file.
    """
    label_cols = [name for name in slabs.columns if name not in ("layout", "data")]

    def transcode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in SlabMatrix.of(batches, "file_path", "new_layout"):
            target_layout = LAYOUTS[matrix.slabs["new_layout"][0].as_py()]
            data = (
                matrix.slabs["data"]
                if target_layout == matrix.layout
                else encode_slab_data(matrix.components(), target_layout, matrix.counts)
            )
            yield arrow.select_and_append(matrix.slabs, label_cols, data=data)

    converted = slabs.mapInArrow(
        transcode_batches, extend_schema_ddl(slabs, label_cols, "data binary")
    )
    return converted.withColumnRenamed("new_layout", "layout")


def repair_headers(slabs: DataFrame) -> DataFrame:
    """Overwrite each record header with the file's dimension, leaving the component bytes unchanged."""

    def repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in SlabMatrix.of(batches):
            data = arrow.to_binary_array(
                matrix.mended(), matrix.counts * matrix.records.shape[1]
            )
            yield arrow.select_and_append(matrix.slabs, label_cols, data=data)

    label_cols = slabs.drop("data").columns
    return slabs.mapInArrow(
        repair_batches, extend_schema_ddl(slabs, label_cols, "data binary")
    )


def encode(vectors: DataFrame, layout: str) -> DataFrame:
    """Encode rows of ``vec_id`` and ``embedding`` as slabs. Other columns are labels and must be non-null.

    Any row order produces valid slabs, but only consecutive rows share a slab. Out-of-range values
    are handled as in :func:`transcode`.
    """
    label_cols = [
        name for name in vectors.columns if name not in ("vec_id", "embedding")
    ]

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vec_ids = batch["vec_id"].to_numpy()
            dims = (
                pc.list_value_length(batch["embedding"])
                .fill_null(0)
                .to_numpy()
                .astype(np.int64)
            )
            run_starts = arrow.mark_run_starts(batch, label_cols) | _mark_slab_starts(
                4 * dims
            )
            run_starts[1:] |= (np.diff(vec_ids) != 1) | (np.diff(dims) != 0)
            data = [
                encode_slab_data(
                    arrow.to_matrix(run["embedding"]),
                    LAYOUTS[layout],
                    np.array([len(run)]),
                )
                for run in arrow.split_runs(batch, run_starts)
            ]
            start_indices = np.flatnonzero(run_starts)
            columns = {
                "dim": dims[start_indices],
                "first_row": vec_ids[start_indices],
                "data": pa.concat_arrays(data),
            }
            yield arrow.select_and_append(batch, label_cols, start_indices, **columns)

    encoded = vectors.mapInArrow(
        encode_batches,
        extend_schema_ddl(
            vectors, label_cols, "dim bigint, first_row bigint, data binary"
        ),
    )
    return encoded.selectExpr("*", f"'{layout}' AS layout")
