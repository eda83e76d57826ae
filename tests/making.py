"""Helpers for building small test tables and writing them as Parquet."""

from collections import defaultdict
from datetime import UTC, datetime
from itertools import count, cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
FLOATS = pa.list_(pa.float32())
HITS = pa.list_(pa.struct({"local_id": pa.int32(), "dist": pa.float32()}))
PATHS = dict.fromkeys(["base_path", "query_path", "learn_path", "gt_path"], TEXT)
COLUMNS = {
    "vector_sets": {
        "dataset": TEXT,
        "dim": pa.int32(),
        "elem_type": TEXT,
        "metric": TEXT,
    },
    "base_vectors": {
        "dataset": TEXT,
        "vec_id": LONG,
        "embedding": FLOATS,
        "written_at": TIME,
    },
    "query_vectors": {"dataset": TEXT, "query_id": LONG, "embedding": FLOATS},
    "learn_vectors": {"dataset": TEXT, "vec_id": LONG, "embedding": FLOATS},
    "embeddings": {"vec_id": LONG, "embedding": FLOATS},
    "candidate_pairs": {"dataset": TEXT, "query_id": LONG, "vec_id": LONG},
    "stored_files": {"file_path": TEXT, "ranged": pa.bool_(), "modified_at": TIME},
    "file_blocks": {"file_path": TEXT, "block_no": LONG, "payload": pa.binary()},
    "recipes": {
        "dataset": TEXT,
        "flow": TEXT,
        **PATHS,
        "parent": TEXT,
        "num_vectors": LONG,
        "num_queries": LONG,
    },
    "text_lines": {"file_path": TEXT, "line_no": LONG, "line_text": TEXT},
    "container_rows": {
        "container": TEXT,
        "array_name": TEXT,
        "row_no": LONG,
        "cells": pa.list_(pa.float64()),
    },
    "neighbor_lists": {
        "suite": TEXT,
        "query_id": LONG,
        "origin": TEXT,
        "neighbor_ids": pa.list_(LONG),
        "dists": FLOATS,
    },
    "shard_hits": {
        "suite": TEXT,
        "query_id": LONG,
        "shard_offset": LONG,
        "hits": HITS,
        "finished_at": TIME,
    },
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[table_name], row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def write_tables(folder, on_top_of=None, **rows):
    """Write every table to ``folder``, appending the given rows to those read from ``on_top_of``, if set."""
    Path(folder).mkdir(exist_ok=True)
    for table_name in COLUMNS:
        table = make_arrow_table(table_name, rows.get(table_name, []))
        if on_top_of:
            base_table = pq.read_table(
                on_top_of / f"{table_name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, f"{folder}/{table_name}.parquet", row_group_size=500)
    return str(folder)


def make_stored_file_rows(
    contents, ranged=(), times=None, sizes=(1, 2, 37, 0, 150), step=23
):
    """Build file listing and block rows. Blocks are unevenly sized, sparsely numbered, reversed and partly duplicated."""
    tables = defaultdict(list)
    for path, content in contents.items():
        tables["stored_files"].append(
            (path, path in ranged, (times or {}).get(path, NOON))
        )
        start = 0
        for block_no, size in zip(count(-50, step), cycle(sizes)):
            if start >= len(content):
                break
            tables["file_blocks"] += [
                (path, block_no, content[start : start + size])
            ] * (1 + block_no % 2)
            start += size
    tables["file_blocks"].reverse()
    return tables


def make_line_rows(lines_by_path):
    return [
        (path, 3000 * i - 7, line)
        for path, lines in lines_by_path.items()
        for i, line in enumerate(lines)
    ]


def snapshot(folder):
    """Map the relative path of every file under ``folder`` to its inode and modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


def frame(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of the named table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def vectors(spark, role, matrix, dataset="toy"):
    """Create a DataFrame of base or query vectors from a matrix, with IDs starting at 0."""
    return frame(
        spark,
        f"{role}_vectors",
        [(dataset, i, list(map(float, row))) for i, row in enumerate(matrix)],
    )


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)
