"""Find orphan files in an output folder that no reader needs anymore.

Jobs withdraw or supersede the output of earlier runs but never delete it. This module lists it for the owner to expire.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession

from nearmark.functions import arrow
from nearmark.runtime import task_slots
from nearmark.sinks.tables import list_current_versions
from nearmark.sources.layouts import RECORD_LAYOUTS
from nearmark.storage import GENERATION_NAME_PATTERN, WITHDRAWN_DIR, Folder, VectorFile

ENTRY_SCHEMA = "path string, kind string"
ORPHAN_SCHEMA = (
    f"{ENTRY_SCHEMA}, n_files bigint, stored_bytes bigint, modified_at timestamp"
)
STAGING_NAME_PATTERN = re.compile(
    rf"\.staging-{GENERATION_NAME_PATTERN.pattern}|\.manifest-[0-9a-f]{{32}}"
)
VERSION_NAME_PATTERN = re.compile(r"\d{12}-(snapshot|changes)-[0-9a-f]{12}")
PATHS_PER_BATCH = 10_000


def _classify_entries(root: Folder, path: str) -> Iterator[dict]:
    """Yield the orphans directly under ``path``, and the remaining subfolders to search with ``kind`` set to None."""
    folder = root / path if path else root
    parent, name = Folder.around(folder)
    entries = folder.entries()
    is_table = any(VERSION_NAME_PATTERN.fullmatch(entry.base_name) for entry in entries)
    current_versions = (
        {version.folder for version in list_current_versions(folder)}
        if is_table
        else set()
    )
    is_sharded = name.rpartition(".")[2].lower() in RECORD_LAYOUTS
    current_generation = (
        VectorFile(parent, name).manifest().get("generation") if is_sharded else None
    )

    def classify(entry: FileInfo) -> str | None:
        if STAGING_NAME_PATTERN.fullmatch(entry.base_name):
            return "staging"
        if (
            VERSION_NAME_PATTERN.fullmatch(entry.base_name)
            and folder / entry.base_name not in current_versions
        ):
            return "unused_version"
        if GENERATION_NAME_PATTERN.fullmatch(entry.base_name) and name == WITHDRAWN_DIR:
            return "withdrawn"
        if (
            GENERATION_NAME_PATTERN.fullmatch(entry.base_name)
            and is_sharded
            and entry.base_name != current_generation
        ):
            return "unused_shards"
        return None

    for entry in entries:
        if (kind := classify(entry)) or not entry.is_file:
            yield {
                "path": f"{path}/{entry.base_name}" if path else entry.base_name,
                "kind": kind,
            }


def _walk_orphans(root: Folder, entries: Iterable[dict]) -> Iterator[dict]:
    for entry in entries:
        yield from (
            [entry]
            if entry["kind"]
            else _walk_orphans(root, _classify_entries(root, entry["path"]))
        )


def _add_file_stats(root: Folder, orphan: dict) -> dict:
    info = root.fs.get_file_info(f"{root.path}/{orphan['path']}")
    entries = (
        [info]
        if info.is_file
        else [info, *root.fs.get_file_info(FileSelector(info.path, recursive=True))]
    )
    sizes = [entry.size for entry in entries if entry.is_file]
    latest_mtime = max((entry.mtime for entry in entries if entry.mtime), default=None)
    return {
        **orphan,
        "n_files": len(sizes),
        "stored_bytes": sum(sizes),
        "modified_at": latest_mtime,
    }


def find_orphan_files(spark: SparkSession, folder: str | Folder) -> DataFrame:
    """Return the ``path``, ``kind``, ``n_files``, ``stored_bytes`` and latest ``modified_at`` of each orphan.

    * 'withdrawn': files soft-deleted by one run.
    * 'unused_shards': a generation of a sharded file that is superseded or withdrawn, or was never published.
    * 'unused_version': a table version that predates the latest snapshot, or was never committed.
    * 'staging': temporary output left by a killed run.

    Only names generated by this library are listed, and no path is nested in another. In-progress writes look like
    those of a killed run, so call this only while nothing is writing to the folder. Each top-level entry is walked
    by a single task, and file stats are collected across all tasks. The folder is not modified.
    """
    root = Folder.at(folder)
    entry_schema = arrow.ddl_to_arrow_schema(ENTRY_SCHEMA)
    orphan_schema = arrow.ddl_to_arrow_schema(ORPHAN_SCHEMA)

    def list_orphans(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for orphans in batched(_walk_orphans(root, row.to_pylist()), PATHS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(orphans, entry_schema)

    def add_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_add_file_stats(root, orphan) for orphan in batch.to_pylist()],
                orphan_schema,
            )

    top_level_entries = spark.createDataFrame(
        pa.Table.from_pylist(list(_classify_entries(root, "")), entry_schema)
    )
    orphan_paths = top_level_entries.mapInArrow(
        arrow.flat_map_rows(list_orphans), ENTRY_SCHEMA
    ).repartition(task_slots(spark), "path")
    return orphan_paths.mapInArrow(add_stats, ORPHAN_SCHEMA)
