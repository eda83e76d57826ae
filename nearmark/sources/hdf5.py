"""Parallel scan of HDF5 arrays by row range. Requires the optional h5py package on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import extend_schema_ddl
from nearmark.sources.layouts import LAYOUTS, ROW_BYTES
from nearmark.sources.slabs import SLAB_BYTES, encode_slab_data
from nearmark.storage import Folder

ARRAY_METADATA_SCHEMA = (
    "container string, array_name string, n_rows bigint, dim bigint, chunk_rows bigint"
)
PADDING_ID = -1


@contextmanager
def _container(folder: Folder, path: str) -> Iterator[Mapping]:
    try:
        import h5py
    except ImportError as error:
        raise ImportError(
            "Reading HDF5 files needs h5py on every executor: pip install 'nearmark[hdf5]'"
        ) from error
    with folder.fs.open_input_file(f"{folder.path}/{path}") as file, h5py.File(
        file, "r"
    ) as container:
        yield container


def list_arrays(paths: DataFrame, folder: Folder) -> DataFrame:
    """List the numeric 2D arrays of each ``file_path`` in ``folder``, with their shape and rows per chunk."""
    schema = arrow.ddl_to_arrow_schema(ARRAY_METADATA_SCHEMA)

    def read_metadata(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        path = row["file_path"][0].as_py()
        with _container(folder, path) as container:
            arrays = {
                name: item
                for name, item in container.items()
                if getattr(item, "ndim", 0) == 2
            }
            rows = [
                (path, name, *array.shape, (getattr(array, "chunks", None) or [1])[0])
                for name, array in arrays.items()
                if array.dtype.kind in "iuf"
            ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return paths.select("file_path").mapInArrow(
        arrow.flat_map_rows(read_metadata), ARRAY_METADATA_SCHEMA
    )


def plan_row_ranges(arrays: DataFrame) -> DataFrame:
    """Explode array metadata, which must include the target ``layout``, into one row per slab with its ``first_row``.

    Slabs align with chunk boundaries so that no chunk is decompressed twice, unless a chunk is larger than a slab.
    """
    max_rows = f"greatest(1, {SLAB_BYTES} DIV {ROW_BYTES})"
    slab_rows_sql = f"IF(chunk_rows > {max_rows}, {max_rows}, {max_rows} - {max_rows} % chunk_rows) AS slab_rows"
    with_slab_rows = arrays.where("n_rows > 0 AND dim > 0").selectExpr(
        "* EXCEPT (chunk_rows)", slab_rows_sql
    )
    return with_slab_rows.selectExpr(
        "*", "explode(sequence(0L, n_rows - 1, slab_rows)) AS first_row"
    )


def _cast_to_ids(matrix: np.ndarray) -> np.ndarray:
    """Truncate values to int32, replacing non-finite and out-of-range values with ``PADDING_ID``."""
    values = matrix.astype(np.float64)
    return np.where(
        (values > -(2**31) - 1) & (values < 2**31), values, PADDING_ID
    ).astype(np.int32)


def _read_slab_data(container: Mapping, piece: dict) -> pa.Array:
    row_slice = slice(
        piece["first_row"],
        min(piece["first_row"] + piece["slab_rows"], piece["n_rows"]),
    )
    matrix = container[piece["array_name"]][row_slice, : piece["dim"]]
    with np.errstate(over="ignore"):
        vectors = _cast_to_ids(matrix) if piece["layout"] == "ivecs" else matrix
        return encode_slab_data(
            vectors, LAYOUTS[piece["layout"]], np.array([len(matrix)])
        )


def fetch(ranges: DataFrame, folder: Folder) -> DataFrame:
    """Read each range from :func:`plan_row_ranges` as a slab of its first ``dim`` columns, without repartitioning.

    Array rows are already dense and numbered, so they are encoded directly to slab bytes without becoming Spark rows.
    """
    labels = ranges.drop("container", "array_name", "slab_rows").columns

    def read_slabs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in arrow.split_runs(
                batch, arrow.mark_run_starts(batch, ["container"])
            ):
                with _container(folder, run["container"][0].as_py()) as container:
                    for index, row_range in enumerate(run.to_pylist()):
                        yield arrow.select_and_append(
                            run,
                            labels,
                            np.array([index]),
                            data=_read_slab_data(container, row_range),
                        )

    return ranges.mapInArrow(
        read_slabs, extend_schema_ddl(ranges, labels, "data binary")
    )
