"""Reader for files in a folder on shared storage."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearmark.functions import arrow
from nearmark.functions.checksums import shift_crcs
from nearmark.functions.sql import extend_schema_ddl, with_columns
from nearmark.runtime import pin, repartition_for_expansion, task_slots
from nearmark.sources.layouts import HEAD_BYTES, SLAB_LAYOUTS
from nearmark.sources.slabs import SLAB_BYTES
from nearmark.sources.store import REQUEST_COLUMNS, build_whole_file_requests
from nearmark.storage import (
    DATASET_RECORD,
    GENERATION_NAME_PATTERN,
    SHARD_MANIFEST,
    DatasetFolder,
    Folder,
    VectorFile,
)

LISTING_SCHEMA = (
    "file_path string, modified_at timestamp, file_bytes bigint, head binary, "
    "signature string, job string, commit string"
)
NAMES_PER_BATCH = 10_000
LOCATION_COLUMNS = ("part_path", "part_offset", "slab_bytes")
LOCATION_SCHEMA = "part_path string, part_offset bigint, slab_bytes bigint"


def _build_listing_row(folder: Folder, path: str) -> dict:
    """Build a file's listing row. Incomplete sharded files get an empty header, so they always fail validation."""
    file = VectorFile(folder, path)
    parts, manifest = file.parts(), file.manifest()
    size = sum(part.size for part in parts)
    is_complete = manifest.get("file_bytes") == size
    dataset, _, name = path.rpartition("/")
    head = b""
    if parts and (is_complete or not file.is_sharded()):
        with folder.fs.open_input_file(parts[0].path) as stream:
            head = stream.read(HEAD_BYTES)
    return {
        "file_path": path,
        "modified_at": max((part.mtime for part in parts), default=None),
        "file_bytes": size,
        "head": head,
        "signature": manifest.get("signature") if is_complete else None,
        "job": manifest.get("job") if is_complete or file.is_own() else None,
        "commit": DatasetFolder(folder, dataset).state(name),
    }


def _walk_files(folder: Folder, path: str) -> Iterator[str]:
    """Yield logical file paths at or below ``path``, skipping hidden files and unpublished shards. Opens no files."""
    if folder.fs.get_file_info(f"{folder.path}/{path}").is_file or folder.holds(
        f"{path}/{SHARD_MANIFEST}"
    ):
        yield path
        return
    for entry in (folder / path).entries():
        if not entry.base_name.startswith(
            (".", DATASET_RECORD)
        ) and not GENERATION_NAME_PATTERN.fullmatch(entry.base_name):
            child_path = f"{path}/{entry.base_name}"
            yield from (
                [child_path] if entry.is_file else _walk_files(folder, child_path)
            )


def _split_request(folder: Folder, request: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a request into one row per slab, with the slab's ``first_row`` and storage location."""
    path, layout, dim, n_rows = (request[name][0].as_py() for name in REQUEST_COLUMNS)
    header_bytes = SLAB_LAYOUTS[layout].file_header
    stride = SLAB_LAYOUTS[layout].row_bytes(dim)
    rows_per_slab = max(1, SLAB_BYTES // stride)
    rows_planned = 0
    for part in VectorFile(folder, path).parts():
        part_rows = min((part.size - header_bytes) // stride, n_rows - rows_planned)
        starts = np.arange(0, part_rows, rows_per_slab)
        yield arrow.labelled(
            request,
            request.column_names,
            first_row=rows_planned + starts,
            part_path=pa.repeat(part.path, len(starts)),
            part_offset=header_bytes + starts * stride,
            slab_bytes=np.minimum(rows_per_slab, part_rows - starts) * stride,
        )
        rows_planned += part_rows
    if rows_planned < n_rows:
        raise OSError(f"{path} holds {rows_planned} rows, not {n_rows}")


def _read_slab(
    folder: Folder, labels: list[str], placed: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    path, offset, size = (placed[name][0].as_py() for name in LOCATION_COLUMNS)
    with folder.fs.open_input_file(path) as stream:
        data = stream.read_at(size, offset)
    if len(data) < size:
        raise OSError(f"{path} ends before byte {offset + size}")
    yield arrow.select_and_append(placed, labels, data=pa.array([data], pa.binary()))


def _compute_range_crc(
    folder: Folder, path: str | None, offset: int | None, size: int | None
) -> int | None:
    if None in (path, offset, size):
        return None
    try:
        with folder.fs.open_input_file(path) as stream:
            return (
                zlib.crc32(stream.read_at(size, offset))
                if offset + size <= stream.size()
                else None
            )
    except FileNotFoundError:
        return None


def read_checksums(ranges: DataFrame, folder: Folder) -> DataFrame:
    """Checksum byte ranges, given their ``LOCATION_COLUMNS`` and ``end_byte`` in the file, without a shuffle.

    Replaces ``part_path``, ``part_offset`` and ``end_byte`` with ``found_crc`` (null if any bytes are missing) and
    ``share``, the range's contribution to the file's CRC.
    """
    labels = ranges.drop("part_path", "part_offset", "end_byte").columns

    def compute_checksums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = zip(*batch.select(LOCATION_COLUMNS).to_pydict().values())
            crcs = pa.array(
                [_compute_range_crc(folder, *location) for location in locations],
                pa.int64(),
            )
            shifted_crcs = shift_crcs(
                crcs.fill_null(0).to_numpy(), -batch["end_byte"].fill_null(0).to_numpy()
            )
            yield arrow.select_and_append(
                batch, labels, found_crc=crcs, share=shifted_crcs
            )

    return ranges.mapInArrow(
        compute_checksums,
        extend_schema_ddl(ranges, labels, "found_crc bigint, share bigint"),
    )


class FolderStore:
    """A :class:`~nearmark.sources.store.FileStore` backed by a file system.

    Each task seeks to its own row ranges, so file data is not shuffled. A folder of shards written by
    this library is treated as one logical file.
    """

    def __init__(
        self, spark: SparkSession, root: str | Folder, paths: list[str] | None = None
    ):
        """``paths`` limits the listing to these files and folders under ``root``."""
        self._spark, self._paths = spark, paths
        self.root = Folder.at(root)

    def files(self) -> DataFrame:
        """List the files. One task walks each top-level entry, then metadata reads are distributed across all tasks.

        ``signature`` and ``job`` are set for files that this library wrote with those values.
        """
        folder = self.root
        paths = self._paths
        if paths is None:
            paths = [
                entry.base_name
                for entry in folder.entries()
                if not entry.base_name.startswith(".")
            ]

        def list_paths(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for file_paths in batched(
                _walk_files(folder, row["path"][0].as_py()), NAMES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pydict({"file_path": file_paths})

        top_level_paths = self._spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        return self.look_up(
            top_level_paths.mapInArrow(
                arrow.flat_map_rows(list_paths), "file_path string"
            )
        )

    def look_up(self, files: DataFrame) -> DataFrame:
        """Return listing rows for the ``file_path`` values that exist, including hidden files."""
        folder = self.root
        schema = arrow.ddl_to_arrow_schema(LISTING_SCHEMA)

        def build_listing(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                existing_paths = filter(folder.holds, batch["file_path"].to_pylist())
                yield pa.RecordBatch.from_pylist(
                    [_build_listing_row(folder, path) for path in existing_paths],
                    schema,
                )

        repartitioned = files.select("file_path").repartition(
            task_slots(self._spark), "file_path"
        )
        return repartitioned.mapInArrow(build_listing, LISTING_SCHEMA).selectExpr(
            "*", "false AS ranged"
        )

    def ranges(self, requests: DataFrame) -> DataFrame:
        """Plan the slabs that :meth:`read` would return, with their storage locations instead of their data."""
        schema = extend_schema_ddl(
            requests, requests.columns, f"first_row bigint, {LOCATION_SCHEMA}"
        )
        return requests.mapInArrow(
            arrow.flat_map_rows(partial(_split_request, self.root)), schema
        )

    def fetch(self, ranges: DataFrame) -> DataFrame:
        """Read the data for each range without repartitioning."""
        labels = ranges.drop(*LOCATION_COLUMNS).columns
        read_slabs = arrow.flat_map_rows(partial(_read_slab, self.root, labels))
        return ranges.mapInArrow(
            read_slabs, extend_schema_ddl(ranges, labels, "data binary")
        )

    def read(self, requests: DataFrame, nbytes: int | None = None) -> DataFrame:
        return self.fetch(self._dealt_ranges(requests, nbytes))

    def checksum_shares(self, files: DataFrame) -> DataFrame:
        ranges = with_columns(
            self._dealt_ranges(build_whole_file_requests(files)),
            end_byte="first_row + slab_bytes",
        )
        return read_checksums(ranges, self.root).select("file_path", "share")

    def _dealt_ranges(
        self, requests: DataFrame, nbytes: int | None = None
    ) -> DataFrame:
        ranges = self.ranges(requests)
        if nbytes is None:
            checkpointed = pin(ranges, data_bytes="sum(slab_bytes)")
            ranges = checkpointed.frame
            nbytes = checkpointed.measures["data_bytes"]
        return repartition_for_expansion(ranges, nbytes)
