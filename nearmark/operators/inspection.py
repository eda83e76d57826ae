"""Profile, preview and validate the fvecs, bvecs and ivecs files in a store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import aggregate, first_matching_label, with_columns
from nearmark.runtime import pin
from nearmark.sources.layouts import ELEMENT_TYPE, RECORD_LAYOUTS, infer_file_shapes
from nearmark.sources.slabs import decode, split_records
from nearmark.sources.store import REQUEST_COLUMNS, FileStore

PREVIEW_COMPONENTS = 10


def profile(store: FileStore) -> DataFrame:
    """Return each file's format, element type, dimension, record size and row count, reading only its header."""
    checks = {
        "unsupported": f"layout NOT IN {RECORD_LAYOUTS}",
        "corrupt": "dim IS NULL",
    }
    return with_columns(
        infer_file_shapes(store.files()), error=first_matching_label(checks)
    ).selectExpr(
        "file_path",
        f"IF(layout IN {RECORD_LAYOUTS}, layout, NULL) AS format",
        f"IF(layout IN {RECORD_LAYOUTS}, {ELEMENT_TYPE}, NULL) AS dtype",
        "IF(error IS NULL, int(dim), NULL) AS dim",
        "IF(error IS NULL, n_rows, NULL) AS n_rows",
        "IF(error IS NULL, row_bytes, NULL) AS row_bytes",
        "file_bytes",
        "IF(error IS NULL, problem IS NULL, NULL) AS size_ok",
        "error",
    )


def _format_components_sql(components: list[float], layout: str) -> str:
    """Format a vector's leading components as text.

    Done in Python, which rounds a float's exact value; the JVM would round its shortest decimal form a second time.
    """
    formatted = [
        format(value, ".4f" if layout == "fvecs" else ".0f")
        for value in components[:PREVIEW_COMPONENTS]
    ]
    return f"[{', '.join(formatted)}{', ...' if len(components) > PREVIEW_COMPONENTS else ''}]"


def preview_records(store: FileStore, n_rows: int) -> DataFrame:
    """The first whole records of each file with a usable header as text, at most ten components each."""

    def format_previews(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            previews = map(
                _format_components_sql,
                batch["embedding"].to_pylist(),
                batch["layout"].to_pylist(),
            )
            yield arrow.select_and_append(
                batch, ["file_path", "vec_id"], preview=pa.array(previews, pa.string())
            )

    files = (
        infer_file_shapes(store.files())
        .where(f"layout IN {RECORD_LAYOUTS} AND n_rows > 0")
        .select(*REQUEST_COLUMNS)
    )
    slabs = store.read(with_columns(files, n_rows=f"least(n_rows, {n_rows})"))
    rows = decode(slabs, ["file_path", "layout"], "double")
    return rows.mapInArrow(
        format_previews, "file_path string, vec_id bigint, preview string"
    )


def check_record_headers(store: FileStore) -> DataFrame:
    """Compare each record's header with the first in its file, to detect corruption that a size check would miss."""
    files = pin(infer_file_shapes(store.files()).where(f"layout IN {RECORD_LAYOUTS}"))
    requests = files.frame.where("n_rows > 0").selectExpr(
        *REQUEST_COLUMNS, "substring(head, 1, 4) AS header"
    )
    corrupt_records = split_records(
        store.read(requests), ["file_path", "header"]
    ).where("substring(record, 1, 4) != header")
    corruption_stats = aggregate(
        corrupt_records,
        ["file_path"],
        n_damaged="count(*)",
        first_bad_row="min(vec_id)",
    )
    checks = {
        "unreadable": "dim IS NULL",
        "cut": "problem = 'cut'",
        "bad_headers": "n_damaged > 0",
    }
    return files.frame.join(
        files.as_lookup(corruption_stats), "file_path", "left"
    ).selectExpr(
        "file_path",
        "int(dim) AS dim",
        "n_rows",
        "file_bytes % row_bytes AS leftover_bytes",
        "IF(dim IS NULL, NULL, coalesce(n_damaged, 0)) AS bad_headers",
        "first_bad_row",
        first_matching_label(checks, "'ok'") + " AS verdict",
    )
