"""Treat the files in a folder as ordered shards of one collection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import first_matching_label, over
from nearmark.sources.store import REQUEST_COLUMNS


def assign_shard_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert file metadata with a ``folder`` column into read requests with a starting row id, ``first_id``.

    Shards are sorted by file name in code point order. If any shard is invalid, or their layouts or
    dimensions differ, all shards in the folder get a ``problem``, because every later id would be wrong.
    The windows only hold one small metadata row per file, never vector data.
    """
    folder_window = over(["folder"])
    problem_conditions = {
        "mixed_layouts": f"min(layout) {folder_window} != max(layout) {folder_window}",
        "mixed_dimensions": f"min(dim) {folder_window} != max(dim) {folder_window}",
    }
    first_id_expr = f"sum(n_rows) {over(['folder'], 'file_path')} - n_rows"
    problem_expr = f"coalesce(min(problem) {folder_window}, {first_matching_label(problem_conditions)})"
    return shards_df.selectExpr(
        "folder",
        *REQUEST_COLUMNS,
        f"{first_id_expr} AS first_id",
        f"{problem_expr} AS problem",
    )
