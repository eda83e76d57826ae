"""Tests for reading and writing files on disk. Corrupt inputs are synthetic."""

import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from nearmark import files
from nearmark.operators.search import PILOT_SIZE_SETTING
from nearmark.sinks import vector_files
from nearmark.sinks.vector_files import FORM_SETTING, FORMS, SHARD_SIZE_SETTING
from nearmark.storage import VectorFile
from tests.brute_force import read_file_bytes, file_bytes, read_file
from tests.comparing import assert_same_rows
from tests.making import write_file, snapshot, vectors

# Hand-encoded rows and bytes: a round-trip test would miss a bug shared by the reader and the writer.
KNOWN_BYTES = {
    "fvecs": (
        [[1.0, -2.0], [0.5, 0.0]],
        "02000000 0000803f 000000c0 02000000 0000003f 00000000",
    ),
    "bvecs": ([[0, 128, 255]], "03000000 0080ff"),
    "ivecs": ([[7, -1]], "02000000 07000000 ffffffff"),
    "fbin": ([[1.0, -2.0]], "01000000 02000000 0000803f 000000c0"),
    "i8bin": ([[-128, 127], [-1, 0]], "02000000 02000000 807fff00"),
    "ibin": ([[3, 1]], "01000000 02000000 03000000 01000000 0000803f 0000803f"),
}
WORD_VECTOR_BYTES = (
    b"3 2\na 1 2\nb 1\nc x 2\nnew york 3 4\nd 5e-1 -1\r\ne\xff nan 7\nf 8 9"
)


@pytest.mark.parametrize("layout", KNOWN_BYTES)
def test_reads_known_bytes(spark, tmp_path, layout):
    rows, hex_bytes = KNOWN_BYTES[layout]
    path = write_file(tmp_path / f"ä b.{layout.upper()}", bytes.fromhex(hex_bytes))
    assert_same_rows(files.read_vectors(spark, path), list(enumerate(rows)))


@pytest.mark.parametrize("layout", ["fvecs", "bvecs", "ivecs"])
def test_writes_known_bytes(spark, tmp_path, layout):
    rows, hex_bytes = KNOWN_BYTES[layout]
    files.write_vectors(vectors(spark, "base", rows), tmp_path / f"out.{layout}")
    assert (tmp_path / f"out.{layout}").read_bytes() == bytes.fromhex(hex_bytes)


def test_partial_download_is_readable_up_to_available_rows(spark, tmp_path):
    path = write_file(tmp_path / "slice", bytes.fromhex("e8030000 02000000 807fff00"))
    assert files.read_vectors(spark, path, "i8bin", limit=2).count() == 2
    for limit in (None, 3):
        with pytest.raises(ValueError, match="cut"):
            files.read_vectors(spark, path, "i8bin", limit)


@pytest.mark.parametrize(
    ("name", "content", "problem"),
    [("a.fvecs", b"", "bad_header"), ("a.npy", b"12345678", "unknown_layout")],
)
def test_invalid_files_raise(spark, tmp_path, name, content, problem):
    with pytest.raises(ValueError, match=problem):
        files.read_vectors(spark, write_file(tmp_path / name, content))


def test_limit_applies_to_shards_in_file_name_order(spark, tmp_path):
    for name, rows in {
        "10.bvecs": [[1], [2]],
        "2.bvecs": [[3], [4]],
        "3.bvecs": [[5]],
    }.items():
        write_file(tmp_path / "shards" / name, file_bytes(rows, "bvecs"))
    write_file(tmp_path / "shards/_DONE", b"")
    files.convert_file(spark, tmp_path / "shards", tmp_path / "head.fvecs", limit=3)
    assert read_file(tmp_path / "head.fvecs").tolist() == [[1], [2], [3]]


@pytest.mark.parametrize("form", FORMS)
def test_converts_file_larger_than_shard_size_to_configured_form(
    spark, tmp_path, configure, form
):
    configure({SHARD_SIZE_SETTING: 1 << 20, FORM_SETTING: form})
    rows = np.random.default_rng(10).integers(0, 256, (2500, 1000))
    files.convert_file(
        spark,
        write_file(tmp_path / "large.fbin", file_bytes(rows, "fbin")),
        tmp_path / "bytes.bvecs",
    )
    files.convert_file(
        spark, tmp_path / "bytes.bvecs", tmp_path / "head.fvecs", limit=2200
    )
    assert (tmp_path / "bytes.bvecs").is_dir() == (form == "shards")
    assert read_file_bytes(tmp_path / "head.fvecs") == file_bytes(rows[:2200], "fvecs")


def test_header_counts_only_valid_lines(spark, tmp_path):
    expected = [(0, "a", [1, 2]), (1, "d", [0.5, -1]), (2, "e�", [math.nan, 7])]
    assert_same_rows(
        files.read_vectors(
            spark, write_file(tmp_path / "words.vec", WORD_VECTOR_BYTES)
        ),
        expected,
    )


def test_text_ids_are_independent_of_input_partitioning(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    source = write_file(
        tmp_path / "words.txt",
        "".join(f"w{n} {n} 0\n" + "\n" * (n % 5) for n in range(200)).encode(),
    )
    files.convert_file(spark, source, tmp_path / "words.fvecs", limit=150)
    assert read_file(tmp_path / "words.fvecs")[:, 0].tolist() == list(range(150))


def test_text_paths_are_not_globbed_and_hidden_files_are_rejected(spark, tmp_path):
    write_file(tmp_path / "w1 a.txt", b"other 3 4")
    assert_same_rows(
        files.read_vectors(spark, write_file(tmp_path / "w[1] {a}*.txt", b"a 1 2")),
        [(0, "a", [1, 2])],
    )
    with pytest.raises(ValueError, match="rename"):
        files.read_vectors(spark, write_file(tmp_path / "_w.txt", b"a 1 2"))


def test_numpy_sampler_reproduces_known_split(spark, tmp_path):
    source = write_file(
        tmp_path / "all.bvecs", file_bytes(np.arange(10)[:, None], "bvecs")
    )
    targets = tmp_path / "base.bvecs", tmp_path / "query.fvecs"
    files.hold_out_queries(spark, source, *targets, num_queries=3, sampler="numpy")
    assert [read_file(path)[:, 0].tolist() for path in targets] == [
        [1, 2, 3, 4, 5, 7, 8],
        [0, 6, 9],
    ]
    with pytest.raises(ValueError, match="between 1 and 9"):
        files.hold_out_queries(spark, source, *targets, num_queries=10)


@pytest.mark.parametrize("k", [4, 300])
def test_pilot_search_preserves_ground_truth_with_ties_negative_scores_or_too_few_rows(
    spark, tmp_path, configure, k
):
    configure({PILOT_SIZE_SETTING: 0})
    rows = np.random.default_rng(11).integers(-3, 4, (200, 3))
    base_path = write_file(tmp_path / "b.i8bin", file_bytes(rows, "i8bin"))
    query_path = tmp_path / "q.fvecs"
    files.write_ground_truth(
        spark,
        base_path,
        write_file(query_path, file_bytes(rows[:9], "fvecs")),
        tmp_path / "t.ivecs",
        k,
        "ip",
    )
    ranked_ids = np.argsort(-rows[:9] @ rows.T, axis=1, kind="stable")
    assert (
        read_file(tmp_path / "t.ivecs")[:, :200].tolist() == ranked_ids[:, :k].tolist()
    )


@pytest.fixture(params=FORMS)
def form(request, configure):
    """Configure each output form in turn, with Arrow batches and shards of only a few rows."""
    configure(
        {
            FORM_SETTING: request.param,
            SHARD_SIZE_SETTING: 400,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    return request.param


def test_overwrite_adds_no_files_and_smaller_output_leaves_no_empty_shards(
    spark, tmp_path, form
):
    rows = np.arange(300).reshape(100, 3)
    target = tmp_path / "out.fvecs"
    listings = []
    for count in (100, 100, 1):
        files.write_vectors(vectors(spark, "base", rows[:count]).repartition(3), target)
        assert read_file_bytes(target) == file_bytes(
            rows[:count], "fvecs"
        ) and target.is_dir() == (form == "shards")
        listings.append(set(snapshot(tmp_path)))
    assert listings[0] == listings[1] and all(
        (tmp_path / name).stat().st_size for name in listings[2]
    )
    assert_same_rows(files.read_vectors(spark, target), [(0, [0, 1, 2])])


def test_existing_target_in_other_form_is_rejected_and_unchanged(spark, tmp_path, form):
    write_file(
        tmp_path / ("out.fvecs/something-else" if form == "plain" else "out.fvecs"),
        b"keep",
    )
    before = snapshot(tmp_path)
    with pytest.raises(ValueError, match="exists_in_other_form"):
        files.write_vectors(vectors(spark, "base", [[1, 2]]), tmp_path / "out.fvecs")
    assert snapshot(tmp_path) == before


def test_duplicate_id_does_not_mask_missing_id(spark, tmp_path):
    df = vectors(spark, "base", [[1], [2], [3], [4]]).selectExpr(
        "IF(vec_id = 1, 2, vec_id) AS vec_id", "embedding"
    )
    with pytest.raises(ValueError, match="rows_missing_or_repeated"):
        files.write_vectors(df, tmp_path / "out.fvecs")


@pytest.mark.parametrize(
    ("rows", "keep", "problem"),
    [
        ([[1], [256]], "true", "value_out_of_range"),
        ([[1], [2, 3]], "true", "unequal_or_empty_rows"),
        ([[1], [2], [3]], "vec_id != 1", "rows_missing_or_repeated"),
        ([[1], [2]], "vec_id != 0", "rows_missing_or_repeated"),
    ],
)
def test_rejected_export_preserves_existing_file(spark, tmp_path, rows, keep, problem):
    target = write_file(tmp_path / "out.bvecs", b"older")
    before = snapshot(tmp_path)
    with pytest.raises(ValueError, match=problem):
        files.write_vectors(vectors(spark, "base", rows).where(keep), target)
    assert snapshot(tmp_path) == before


def fail_after_first_attempt(func):
    """Wrap ``func`` so that each task's first attempt fails after completing its work."""

    def flaky(*args):
        result = func(*args)
        if TaskContext.get().attemptNumber() == 0:
            list(result)
            raise OSError("attempt lost, on purpose")
        return result

    return flaky


def test_write_and_commit_task_retries_are_idempotent(
    spark, tmp_path, form, monkeypatch
):
    monkeypatch.setattr(
        vector_files, "_receipts", fail_after_first_attempt(vector_files._receipts)
    )
    monkeypatch.setattr(
        vector_files, "_publish", fail_after_first_attempt(vector_files._publish)
    )
    rows = np.arange(300).reshape(100, 3)
    files.write_vectors(vectors(spark, "base", rows), tmp_path / "out.fvecs")
    assert read_file_bytes(tmp_path / "out.fvecs") == file_bytes(rows, "fvecs")
    assert {path.name for path in tmp_path.iterdir()} <= {
        "out.fvecs",
        ".out.fvecs.manifest",
    }
    assert files.read_vectors(spark, tmp_path / "out.fvecs").count() == 100


def with_missing_staged_file(publish):
    def truncate_and_publish(writer, batches):
        batches = list(batches)
        staged_paths = sorted(
            path
            for path in Path(writer.folder.path).rglob("*")
            if writer.generation in path.parent.name
        )
        if batches and staged_paths:
            os.truncate(staged_paths[-1], 0)
        return publish(writer, batches)

    return truncate_and_publish


@pytest.mark.parametrize("mishap", ["lost", "stopped"])
def test_failed_overwrite_raises_and_keeps_existing_file_readable(
    spark, tmp_path, form, monkeypatch, mishap
):
    def raise_os_error(*args):
        raise OSError("stopped, on purpose")

    rows = np.arange(300).reshape(100, 3)
    target = tmp_path / "out.fvecs"
    files.write_vectors(vectors(spark, "base", rows), target)
    with monkeypatch.context() as patch, pytest.raises(PythonException, match=mishap):
        if mishap == "lost":
            patch.setattr(
                vector_files,
                "_publish",
                with_missing_staged_file(vector_files._publish),
            )
        else:
            patch.setattr(VectorFile, "_write_manifest", raise_os_error)
        files.write_vectors(vectors(spark, "base", -rows), target)
    assert_same_rows(files.read_vectors(spark, target), list(enumerate(rows.tolist())))
