"""Jobs that convert published dataset files to fvecs, bvecs and ivecs.

Each output keeps its source's relative path, with the new layout's extension appended. A rerun replaces all of the
job's outputs in its folder, so a deleted or unreadable source leaves no output file; see
:class:`~nearmark.sinks.ledger.OutputLedger`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import dataset_file_path, sanitize_name, sanitize_path
from nearmark.functions.sql import with_columns
from nearmark.operators.containers import missing_arrays, map_arrays_to_roles
from nearmark.operators.ordering import number_rows
from nearmark.operators.search import DEFAULT_K
from nearmark.plans.scans import read_shard_collections, select_readable_files
from nearmark.runtime import frees_scratch, output_folder, pin
from nearmark.sinks.ledger import OutputLedger
from nearmark.sinks.reports import report
from nearmark.sinks.vector_files import PLAIN, read_published_slabs
from nearmark.sources import text
from nearmark.sources.blocks import BlockStore
from nearmark.sources.layouts import LAYOUT_FROM_EXTENSION, VECTOR_LAYOUTS
from nearmark.sources.slabs import (
    decode,
    encode,
    repair_headers,
    split_records,
    transcode,
)
from nearmark.sources.store import FileStore
from nearmark.sources.tables import read_table

HAS_HEADER = f"{LAYOUT_FROM_EXTENSION} = 'vec'"


def _converted_path_sql(layout: str) -> str:
    return f"concat({sanitize_path('file_path')}, '.', {layout})"


def _open_ledger(
    spark: SparkSession, output: str | None, job_name: str
) -> OutputLedger:
    return OutputLedger(spark, output_folder(spark, output, "converted"), job_name)


def convert(
    store: FileStore,
    ledger: OutputLedger,
    new_layout: str,
    layout: str = LAYOUT_FROM_EXTENSION,
    limit: int | None = None,
) -> DataFrame:
    """Convert each readable file in a store, optionally limited to its first ``limit`` rows.

    ``layout`` and ``new_layout`` are SQL expressions. Returns the slabs of the written files, with ``file_path`` set
    to the source file's path.
    """
    read_requests = select_readable_files(store, ledger.folder, layout)
    if limit is not None:
        if limit < 1:
            raise ValueError(f"limit must be positive, not {limit}")
        read_requests = with_columns(read_requests, n_rows=f"least(n_rows, {limit})")
    slabs = transcode(with_columns(store.read(read_requests), new_layout=new_layout))
    written_files = ledger.replace(
        with_columns(slabs, source="file_path", file_path=_converted_path_sql("layout"))
    )
    return with_columns(
        read_published_slabs(written_files, ledger.folder), file_path="source"
    )


def _matrices_to_fvecs(
    spark: SparkSession, tables: str, output: str | None, layout: str, limit: int | None
) -> DataFrame:
    store = BlockStore.open(spark, tables, f"{LAYOUT_FROM_EXTENSION} = '{layout}'")
    return decode(
        convert(
            store,
            _open_ledger(spark, output, f"convert_{layout}"),
            "'fvecs'",
            limit=limit,
        ),
        ["file_path"],
    )


@frees_scratch
def convert_fbin(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Convert float matrices, including partial downloads, to fvecs and return the written vectors."""
    return _matrices_to_fvecs(spark, tables, output, "fbin", limit)


@frees_scratch
def convert_i8bin(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Convert int8 matrices, including partial downloads, to fvecs and return the written vectors."""
    return _matrices_to_fvecs(spark, tables, output, "i8bin", limit)


@frees_scratch
def convert_gt_bin(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert id matrices to ivecs, dropping any trailing distances, and return the written neighbor lists.

    A file is treated as an id matrix if it has the ibin extension, or is a recipe's ground truth and not already ivecs.
    """
    ibin_paths = (
        read_table(spark, tables, "stored_files")
        .where(f"{LAYOUT_FROM_EXTENSION} = 'ibin'")
        .select("file_path")
    )
    gt_paths = (
        read_table(spark, tables, "recipes")
        .selectExpr("gt_path AS file_path")
        .where(f"{LAYOUT_FROM_EXTENSION} != 'ivecs'")
    )
    store = BlockStore.open(spark, tables).only(ibin_paths.union(gt_paths))
    slabs = convert(
        store, _open_ledger(spark, output, "convert_gt_bin"), "'ivecs'", layout="'ibin'"
    )
    return decode(slabs, ["file_path"], "int").toDF(
        "file_path", "query_id", "neighbor_ids"
    )


@frees_scratch
def convert_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert bvecs files to fvecs and fvecs files to bvecs, and return the MD5 hash of each written record.

    An fvecs file that contains NaN or a value outside 0..255 is rejected entirely.
    """
    store = BlockStore.open(
        spark, tables, f"{LAYOUT_FROM_EXTENSION} IN {VECTOR_LAYOUTS}"
    )
    slabs = convert(
        store,
        _open_ledger(spark, output, "convert_vectors"),
        "IF(layout = 'fvecs', 'bvecs', 'fvecs')",
    )
    return split_records(slabs, ["file_path", "layout"]).selectExpr(
        "file_path", "vec_id", "layout", "md5(record) AS record_md5"
    )


@frees_scratch
def join_shard_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Concatenate each ``shards/NAME/`` folder into one plain file, for tools that cannot read shards.

    Shards are ordered by name, and corrupt record headers are repaired. Each task writes its own byte range of the
    file, so ``output`` must be on a mounted file system. A folder with an invalid shard or mismatched shard shapes is
    skipped and listed in the ``rejected_collections`` report. Returns each written record's offset and MD5 hash.
    """
    folder = output_folder(spark, output, "joined")
    file_name_expr = f"concat({sanitize_name('folder')}, '.', layout)"
    slabs = read_shard_collections(spark, tables, folder)
    output_slabs = with_columns(
        slabs, file_path=file_name_expr, first_row="first_id + first_row"
    ).drop("first_id", "n_rows")
    written_files = OutputLedger(spark, folder, "join_shard_files").replace(
        repair_headers(output_slabs), PLAIN
    )
    records = split_records(read_published_slabs(written_files, folder), ["folder"])
    return records.selectExpr(
        "folder",
        "vec_id AS record_no",
        "vec_id * length(record) AS byte_offset",
        "md5(record) AS record_md5",
    )


def convert_text(
    lines: DataFrame, ledger: OutputLedger, headed: bool, max_vectors: int | None = None
) -> DataFrame:
    """Convert word-vector text to fvecs, skipping malformed lines, and return the converted words and vectors."""
    word_vectors, unreadable_files = text.read_word_vectors(lines, headed, max_vectors)
    report(unreadable_files, ledger.folder, "unreadable_files")
    ledger.replace(
        with_columns(
            encode(word_vectors.drop("token"), "fvecs"),
            file_path=_converted_path_sql("layout"),
        )
    )
    return word_vectors


@frees_scratch
def convert_headed_text(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_vectors: int | None = None,
) -> DataFrame:
    """Convert ``.vec`` files, whose header line gives the vector count and dimension.

    Malformed lines are skipped and do not count toward the vector count. Returns the converted words and vectors.
    """
    lines = read_table(spark, tables, "text_lines").where(HAS_HEADER)
    return convert_text(
        lines,
        _open_ledger(spark, output, "convert_headed_text"),
        headed=True,
        max_vectors=max_vectors,
    )


@frees_scratch
def convert_plain_text(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert ``.txt`` files, inferring the dimension from the first line with at least three tokens.

    Malformed lines are skipped, so a bad first line can cause every vector in a file to be dropped; use
    :func:`infer_dimension` to detect this. Returns the converted words and vectors.
    """
    lines = read_table(spark, tables, "text_lines").where(
        f"{LAYOUT_FROM_EXTENSION} = 'txt'"
    )
    return convert_text(
        lines, _open_ledger(spark, output, "convert_plain_text"), headed=False
    )


@frees_scratch
def filter_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines that text conversion rejects, with the reason for each.

    ``reason`` is 'no_dimension' for every line of a file whose dimension cannot be determined, and
    otherwise 'token_count' or 'not_numeric'.
    """
    return text.find_rejected_lines(read_table(spark, tables, "text_lines"), HAS_HEADER)


@frees_scratch
def infer_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text file's inferred and most common dimension, to detect an unrepresentative first line.

    ``n_fitting`` counts the lines that match the inferred dimension.
    """
    return text.summarize_line_widths(read_table(spark, tables, "text_lines"))


def convert_containers(
    container_rows: DataFrame, ledger: OutputLedger, k: int = DEFAULT_K
) -> DataFrame:
    """Write each container's base vectors, queries and first ``k`` neighbors to a dataset folder.

    Missing arrays are listed in the ``missing_arrays`` report. Returns the converted rows.
    """
    report(missing_arrays(container_rows), ledger.folder, "missing_arrays")
    numbered_rows = pin(
        number_rows(
            map_arrays_to_roles(container_rows, k),
            ["container", "role"],
            "row_no",
            "vec_id",
        )
    ).frame
    key_columns = ["container", "role", "vec_id"]
    vector_slabs = encode(
        numbered_rows.where("role != 'groundtruth'").select(*key_columns, "embedding"),
        "fvecs",
    )
    gt_slabs = encode(
        numbered_rows.where("role = 'groundtruth'").selectExpr(
            *key_columns, "neighbor_ids AS embedding"
        ),
        "ivecs",
    )
    ledger.replace(
        with_columns(
            vector_slabs.union(gt_slabs),
            file_path=dataset_file_path("container", "role", "layout"),
        )
    )
    return numbered_rows.select(*key_columns, "embedding", "neighbor_ids")


@frees_scratch
def convert_hdf5_arrays(
    spark: SparkSession, tables: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Run :func:`convert_containers` on the stored rows of HDF5 arrays."""
    container_rows = read_table(spark, tables, "container_rows")
    return convert_containers(
        container_rows, _open_ledger(spark, output, "convert_hdf5_arrays"), k
    )
