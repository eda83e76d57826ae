"""Tests that files are reassembled from blocks regardless of block size, numbering and duplicates."""

import numpy as np
import pytest

from nearmark.sources import blocks
from nearmark.sources.blocks import BlockStore
from nearmark.sources.layouts import infer_file_shapes
from nearmark.sources.slabs import decode
from nearmark.sources.store import REQUEST_COLUMNS
from tests.brute_force import file_bytes
from tests.comparing import assert_same_rows
from tests.making import frame, make_stored_file_rows

ROWS = np.random.default_rng(9).integers(0, 128, (60, 11))
CONTENTS = {
    f"it's ${{a}}.{layout}": file_bytes(ROWS, layout)
    for layout in ("fvecs", "bvecs", "fbin", "i8bin")
}


def assert_first_rows_are_read(spark, tables, n_rows):
    store = BlockStore(
        *(frame(spark, name, tables[name]) for name in ("stored_files", "file_blocks"))
    )
    requests_df = (
        infer_file_shapes(store.files())
        .where("problem IS NULL")
        .selectExpr(*REQUEST_COLUMNS[:-1], f"{n_rows}L AS n_rows")
    )
    expected = [
        (path, *row) for path in CONTENTS for row in enumerate(ROWS[:n_rows].tolist())
    ]
    assert_same_rows(decode(store.read(requests_df), ["file_path"]), expected)


@pytest.mark.parametrize(
    ("sizes", "step", "count"),
    [((1,), 1, 60), ((3,), 10**12, 60), ((48,), 64, 17), ((10_000,), 1, 1)],
    ids=["single bytes", "rows across many spans", "spans on row borders", "one block"],
)
def test_read_is_independent_of_block_boundaries(spark, sizes, step, count):
    assert_first_rows_are_read(
        spark, make_stored_file_rows(CONTENTS, sizes=sizes, step=step), count
    )


def test_reads_many_files_with_heavily_duplicated_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_LISTED_VALUES", 2)
    monkeypatch.setattr(blocks, "SPANS_WORTH_SKIPPING", 0)
    tables = make_stored_file_rows(CONTENTS)
    tables["file_blocks"] += tables["file_blocks"][-1:] * 2000
    assert_first_rows_are_read(spark, tables, 20)
