"""Conversions between Arrow columns and NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.Table | pa.RecordBatch


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema Spark expects. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def to_matrix(list_column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    min_length, max_length = (
        pc.min_max(pc.list_value_length(list_column)).as_py().values()
    )
    if min_length != max_length:
        raise ValueError(
            f"Vectors that belong together have from {min_length} to {max_length} components"
        )
    return (
        _combine_chunks(pc.list_flatten(list_column))
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_column), -1)
    )


def to_padded_matrix(
    list_column: ArrowColumn, width: int, fill_value: float
) -> np.ndarray:
    """Convert a column of lists with at most ``width`` elements to a right-padded matrix."""
    values = _combine_chunks(pc.list_flatten(list_column)).to_numpy(
        zero_copy_only=False
    )
    matrix = np.full((len(list_column), width), fill_value, values.dtype)
    matrix[np.arange(width) < pc.list_value_length(list_column).to_numpy()[:, None]] = (
        values
    )
    return matrix


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert a matrix to a column with one list per row, keeping only the elements selected by ``mask`` if given."""
    if mask is None:
        lengths = np.full(len(matrix), matrix.shape[1])
        values = matrix.ravel()
    else:
        lengths, values = mask.sum(axis=1), matrix[mask]
    return pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()].astype(np.int32), values)


def concat_binary_values(column: ArrowColumn) -> np.ndarray:
    """Return the concatenated values of a binary column as a zero-copy byte array."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)
    return np.frombuffer(data_buffer, np.uint8)[
        offsets[column.offset] : offsets[column.offset + len(column)]
    ]


def to_binary_array(data: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.Array:
    """Split the bytes of ``data`` into a binary column whose values have the given lengths."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def select_and_append(
    rows: ArrowRows,
    names: Sequence[str],
    row_indices: np.ndarray | None = None,
    **columns: Any,
) -> pa.RecordBatch:
    """Select the ``names`` columns of ``rows``, at ``row_indices`` if given, and append ``columns``."""
    selected = {
        name: _combine_chunks(
            rows[name] if row_indices is None else rows[name].take(row_indices)
        )
        for name in names
    }
    return pa.RecordBatch.from_pydict({**selected, **columns})


def labelled(rows: ArrowRows, names: Sequence[str], **columns: Any) -> pa.RecordBatch:
    """Build a batch from ``columns``, prefixing every row with the ``names`` values of the first input row."""
    num_rows = len(next(iter(columns.values())))
    return select_and_append(rows, names, np.zeros(num_rows, np.int64), **columns)


def mark_run_starts(rows: ArrowRows, names: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row and each row where one of the non-null ``names`` columns changes value."""
    is_run_start = np.arange(len(rows)) == 0
    for name in names:
        column = _combine_chunks(rows[name])
        is_run_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_run_start


def split_runs(rows: ArrowRows, is_run_start: np.ndarray) -> Iterator[ArrowRows]:
    """Split ``rows`` into slices, starting a new one wherever ``is_run_start`` is true."""
    bounds = np.r_[np.flatnonzero(is_run_start), len(rows)]
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield rows.slice(start, end - start)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def groups(table: pa.Table, key: str) -> Iterator[tuple[Any, pa.Table]]:
    """Group by the non-null ``key`` column into (value, rows) pairs, preserving row order within each group."""
    encoded = _combine_chunks(table[key]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    if np.any(codes[1:] < codes[:-1]):
        order = np.argsort(codes, kind="stable")
        table, codes = table.take(order), codes[order]
    return zip(
        encoded.dictionary.to_pylist(),
        split_runs(table, np.diff(codes, prepend=-1) != 0),
    )


def slice_by_bytes(rows: ArrowRows, max_bytes: int) -> Iterator[ArrowRows]:
    """Yield consecutive zero-copy slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from slice_by_bytes(rows.slice(0, len(rows) // 2), max_bytes)
        yield from slice_by_bytes(rows.slice(len(rows) // 2), max_bytes)
    else:
        yield rows


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_bytes``, splitting large batches."""
    buffered, buffered_bytes = [], 0
    for batch in (
        chunk
        for input_batch in batches
        for chunk in slice_by_bytes(input_batch, target_bytes // 2)
    ):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def flat_map_rows(
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> Callable:
    """Build a ``mapInArrow`` function that applies ``func`` row by row, for rows that represent a file or slab."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(batch.slice(row_index, 1))

    return map_batches
