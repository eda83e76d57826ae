"""Jobs that load and inspect stored binary files. A row's id is its position in its file.

Unreadable files do not fail a scan. They are skipped and listed in a report in the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import with_columns
from nearmark.operators import inspection
from nearmark.operators.shard_folders import assign_shard_offsets
from nearmark.runtime import frees_scratch, output_folder, pin
from nearmark.sinks.reports import report
from nearmark.sources.blocks import BlockStore
from nearmark.sources.layouts import (
    LAYOUT_FROM_EXTENSION,
    RECORD_LAYOUTS,
    VECTOR_LAYOUTS,
    infer_file_shapes,
)
from nearmark.sources.slabs import decode, decode_neighbors
from nearmark.sources.store import REQUEST_COLUMNS, FileStore
from nearmark.storage import Folder


def select_readable_files(
    store: FileStore, folder: Folder, layout: str = LAYOUT_FROM_EXTENSION
) -> DataFrame:
    """Return a whole-file read request for each valid file, and report the rest in ``unreadable_files``."""
    files_df = pin(infer_file_shapes(store.files(), layout)).frame
    unreadable_df = files_df.where("problem IS NOT NULL").select("file_path", "problem")
    report(unreadable_df, folder, "unreadable_files")
    return files_df.where("problem IS NULL").select(*REQUEST_COLUMNS)


def read_shard_collections(
    spark: SparkSession, tables: str, folder: Folder
) -> DataFrame:
    """Read the slabs of each ``shards/NAME/`` collection, and report invalid collections in ``rejected_collections``.

    Each slab carries its ``folder`` (NAME) and ``first_id``, the id offset of its shard within the collection.
    """
    store = BlockStore.open(
        spark,
        tables,
        f"file_path LIKE 'shards/_%/%' AND file_path NOT LIKE '%/%/%/%' AND {LAYOUT_FROM_EXTENSION} IN {VECTOR_LAYOUTS}",
    )
    shards_df = pin(
        assign_shard_offsets(
            with_columns(
                infer_file_shapes(store.files()), folder="split_part(file_path, '/', 2)"
            )
        )
    ).frame
    rejected_df = (
        shards_df.where("problem IS NOT NULL").select("folder", "problem").distinct()
    )
    report(rejected_df, folder, "rejected_collections")
    return store.read(shards_df.where("problem IS NULL").drop("problem"))


def _read_slabs(
    spark: SparkSession, tables: str, output: str | None, layout: str
) -> DataFrame:
    store = BlockStore.open(spark, tables, f"{LAYOUT_FROM_EXTENSION} = '{layout}'")
    return store.read(
        select_readable_files(store, output_folder(spark, output, "scan"))
    )


@frees_scratch
def scan_fvecs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read the vectors of every valid fvecs file.

    A file is valid if its size is a multiple of the record size implied by its first header. Values are
    returned unchanged, including NaN.
    """
    return decode(_read_slabs(spark, tables, output, "fvecs"), ["file_path"])


@frees_scratch
def scan_bvecs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read the vectors of every valid bvecs file, as ``smallint`` because Spark's byte type is signed."""
    return decode(
        _read_slabs(spark, tables, output, "bvecs"), ["file_path"], "smallint"
    )


@frees_scratch
def scan_ivecs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read every valid ivecs file into one row per neighbour id, with its list position as ``rank``."""
    return decode_neighbors(_read_slabs(spark, tables, output, "ivecs"), ["file_path"])


@frees_scratch
def scan_shard_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Read the vector files in each ``shards/NAME/`` folder as one collection with consecutive ids.

    Shards are ordered by name. If any shard is invalid or has a mismatched shape, the whole folder is
    skipped and reported in ``rejected_collections``.
    """
    slabs_df = read_shard_collections(
        spark, tables, output_folder(spark, output, "scan")
    )
    vectors_df = decode(slabs_df, ["folder", "first_id", "file_path"])
    return vectors_df.selectExpr(
        "folder", "first_id + vec_id AS vec_id", "file_path", "embedding"
    )


@frees_scratch
def profile_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the format, element type, dimension, record size and row count of every stored file.

    Only fvecs, bvecs and ivecs files are profiled. ``error`` is 'unsupported' for other formats and 'corrupt'
    for files without a valid header. ``size_ok`` is false if there are trailing bytes after the last full record.
    """
    return inspection.profile(BlockStore.open(spark, tables))


@frees_scratch
def preview_vectors(spark: SparkSession, tables: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` vectors of every stored vector file in readable form, including truncated files."""
    return inspection.preview_records(
        BlockStore.open(spark, tables, f"{LAYOUT_FROM_EXTENSION} IN {RECORD_LAYOUTS}"),
        n_rows,
    )


@frees_scratch
def check_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Check every stored vector file for trailing bytes and corrupt record headers.

    Scans only check a file's first header, so use this job to detect corruption in later records. ``verdict``
    is 'unreadable', 'cut' (truncated), 'bad_headers' or 'ok'.
    """
    return inspection.check_record_headers(
        BlockStore.open(spark, tables, f"{LAYOUT_FROM_EXTENSION} IN {RECORD_LAYOUTS}")
    )
