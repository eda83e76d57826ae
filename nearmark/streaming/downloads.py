"""Streaming job that tracks the download progress of matrix files whose blocks may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearmark.functions.files import uint32_at
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.runtime import frees_scratch, output_folder, pin
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.layouts import (
    LAYOUT_FROM_EXTENSION,
    HEAD_BYTES,
    MATRIX_LAYOUTS,
    ROW_BYTES,
)
from nearmark.streaming.repeats import deduplicate_stream
from nearmark.streaming.running import run_available_now, read_table_stream

PROGRESS_SCHEMA = (
    "file_path string, n_blocks bigint, file_bytes bigint, claimed_rows bigint, dim bigint, present_rows bigint, "
    "complete boolean, openings array<struct<block_no: bigint, opening: binary>>"
)


def _progress(partial_progress: DataFrame) -> DataFrame:
    """Merge each file's counts and block prefixes (``openings``), and parse its header from the prefixes.

    An earlier block may arrive late, and a header can span up to ``HEAD_BYTES`` blocks, so only the
    prefixes of the first ``HEAD_BYTES`` non-empty blocks need to be retained.
    """
    counts = aggregate(
        partial_progress,
        ["file_path"],
        n_blocks="sum(n_blocks)",
        file_bytes="sum(file_bytes)",
    )
    prefixes = partial_progress.selectExpr("file_path", "inline(openings)").where(
        "length(opening) > 0"
    )
    ranked_prefixes = with_columns(
        prefixes, place=f"row_number() {over(['file_path'], 'block_no')}"
    )
    headers = aggregate(
        ranked_prefixes.where(f"place <= {HEAD_BYTES}"),
        ["file_path"],
        openings="sort_array(collect_list(struct(block_no, opening)))",
        head="listagg(opening) WITHIN GROUP (ORDER BY block_no)",
    )
    return with_columns(
        counts.join(headers.hint("merge"), "file_path", "left"),
        layout=LAYOUT_FROM_EXTENSION,
    ).selectExpr(
        "file_path",
        "n_blocks",
        "file_bytes",
        f"IF(length(head) >= {HEAD_BYTES}, {uint32_at('head', 0)}, NULL) AS claimed_rows",
        f"{uint32_at('head', 4)} AS dim",
        f"IF(dim > 0, least(claimed_rows, (file_bytes - {HEAD_BYTES}) DIV {ROW_BYTES}), NULL) AS present_rows",
        "coalesce(present_rows = claimed_rows, false) AS complete",
        "openings",
    )


def track_downloads(blocks: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Upsert into ``table`` the progress of every matrix file that has new blocks in a micro-batch."""
    block_summaries = blocks.where(
        f"{LAYOUT_FROM_EXTENSION} IN {MATRIX_LAYOUTS}"
    ).selectExpr(
        "file_path",
        "block_no",
        "length(payload) AS block_bytes",
        f"substring(payload, 1, {HEAD_BYTES}) AS opening",
    )
    partial_progress = deduplicate_stream(
        block_summaries, ["file_path"], "block_no"
    ).selectExpr(
        "file_path",
        "1L AS n_blocks",
        "bigint(block_bytes) AS file_bytes",
        "array(struct(block_no, opening)) AS openings",
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = pin(batch).frame
        existing_rows = table.read().join(
            new_rows.select("file_path").distinct(), "file_path", "left_semi"
        )
        table.upsert(
            _progress(existing_rows.select(*new_rows.columns).union(new_rows)), batch_id
        )

    return partial_progress.writeStream.foreachBatch(upsert_batch)


@frees_scratch
def stream_download_check(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the ``downloads`` table and return each file's declared and received row counts.

    A file is ``complete`` once it contains all the rows declared in its header. Duplicate blocks are
    counted once.
    """
    folder = output_folder(spark, output, "downloads")
    table = VersionedTable(spark, folder / "downloads", PROGRESS_SCHEMA, ["file_path"])
    run_available_now(
        spark,
        track_downloads(read_table_stream(spark, tables, "file_blocks", folder), table),
        folder,
    )
    return table.read().drop("openings")
