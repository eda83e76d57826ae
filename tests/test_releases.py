"""Tests for dataset releases and their rerun behavior. File corruption is simulated."""

import zlib

import pytest

from nearmark.plans import releases, releases_sql
from nearmark.sinks.reports import read_report
from nearmark.sinks.vector_files import FORM_SETTING, StagedFiles
from tests.brute_force import file_bytes
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.making import write_file, snapshot, make_stored_file_rows, write_tables
from tests.test_commits import verify_dataset_record
from tests.test_outputs import POINTS, make_dataset_files, find_rewritten_files, stop

pytestmark = pytest.mark.usefixtures("interpreted")


def publish(spark, tmp_path, source_files):
    tables = write_tables(
        tmp_path / f"tables-{len(list(tmp_path.iterdir()))}",
        **make_stored_file_rows(source_files),
    )
    return collect_rows(releases.publish_datasets(spark, tables, tmp_path / "out"))


def read_released_files(tmp_path):
    """Return the contents of every file listed in a dataset record, asserting that no other vector files exist."""
    output_dir = tmp_path / "out"
    paths = [
        record.parent / name
        for record in output_dir.glob("*/_DATASET.json")
        for name in verify_dataset_record(record.parent)
    ]
    assert set(paths) == set(output_dir.glob("*/*vecs"))
    return {
        f"datasets/{path.relative_to(output_dir)}": path.read_bytes() for path in paths
    }


def test_sql_checksums_match_zlib(tables, expected):
    assert_same_rows(
        run_sql(tables, releases_sql.RELEASED_FILES), expected.publish_datasets()
    )


def test_releases_only_files_of_valid_datasets_and_preserves_names_and_bytes(
    spark, tmp_path, configure
):
    configure({FORM_SETTING: "shards"})
    base_bytes = bytes.fromhex("01000000 0000c07f 63000000 000080ff")
    included_files = {
        "datasets/Ünï/._base.fvecs": base_bytes,
        "datasets/Ünï/._learn.fvecs": b"123456789",
        f"datasets/bare/{'n' * 240}_base.bvecs": file_bytes(POINTS, "bvecs"),
        f"datasets/bare/{'n' * 240}_learn.bvecs": b"",
    }
    excluded_files = {
        f"datasets/bare/{'n' * 240}_learn.fvecs": base_bytes,
        "datasets/Ünï/z_base.fvecs": base_bytes,
        "datasets/cut/x_base.fvecs": base_bytes[:-1],
        f"datasets/long/{'n' * 250}_base.fvecs": base_bytes,
    }
    rows = publish(spark, tmp_path, included_files | excluded_files)
    assert (
        read_released_files(tmp_path) == included_files
        and ("Ünï", "learn", "._learn.fvecs", 9, 3421780262) in rows
    )
    assert sorted(row[-2:] for row in rows) == sorted(
        (len(data), zlib.crc32(data)) for data in included_files.values()
    )
    expected_rejections = [
        ("cut", ["base_corrupt"]),
        ("long", ["impossible_file_name"]),
    ]
    assert_same_rows(
        read_report(spark, tmp_path / "out", "held_back_datasets"), expected_rejections
    )
    before = snapshot(tmp_path / "out")
    assert_same_rows(publish(spark, tmp_path, included_files | excluded_files), rows)
    assert snapshot(tmp_path / "out") == before


def test_rerun_applies_source_changes_and_repairs_corruption_after_interruption(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    old_files = make_dataset_files("same", "changed", "gone", "failing", "rotten")
    publish(
        spark, tmp_path, old_files | {"datasets/changed/x_learn.fvecs": b"soon gone"}
    )
    write_file(output_dir / "rotten/x_base.fvecs", file_bytes(POINTS + 1, "fvecs"))
    write_file(output_dir / "rotten/x_query.fvecs", b"cut")
    (output_dir / "rotten/x_groundtruth.ivecs").unlink()
    corrupt_df = (
        releases.verify_committed_files(spark, output_dir)
        .where("finding != 'ok'")
        .orderBy("file_name")
    )
    assert [(row.folder, row.finding) for row in corrupt_df.collect()] == [
        ("rotten", "wrong_checksum"),
        ("rotten", "missing"),
        ("rotten", "wrong_size"),
    ]

    valid_files = make_dataset_files("same", "changed", "rotten")
    valid_files["datasets/changed/x_base.fvecs"] = file_bytes(-POINTS, "fvecs")
    new_files = (
        valid_files
        | make_dataset_files("failing")
        | {"datasets/failing/x_query.fvecs": b"cut"}
    )
    before = snapshot(output_dir)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StagedFiles, "publish", stop)
        publish(spark, tmp_path, new_files)
    expected_findings = {
        ("same", "ok"),
        ("changed", "unfinished"),
        ("rotten", "unfinished"),
    }
    assert (
        set(
            collect_rows(
                releases.verify_committed_files(spark, output_dir).select(
                    "folder", "finding"
                )
            )
        )
        == expected_findings
    )

    assert (
        len(publish(spark, tmp_path, new_files)) == 9
        and read_released_files(tmp_path) == valid_files
    )
    repaired_paths = {
        path.removeprefix("datasets/") for path in make_dataset_files("rotten")
    }
    assert find_rewritten_files(before, output_dir) == {
        "changed/x_base.fvecs",
        *repaired_paths,
    }


def test_corrupt_copy_rejects_its_entire_dataset_but_not_others(
    spark, tmp_path, monkeypatch, cramped
):
    original_copies = releases._copies

    def corrupt_copies(store, files_df):
        corrupt_data_expr = "IF(file_path = 'bad/x_query.fvecs', binary(repeat('x', length(data))), data) AS data"
        return original_copies(store, files_df).selectExpr(
            "* EXCEPT (data)", corrupt_data_expr
        )

    monkeypatch.setattr(releases, "_copies", corrupt_copies)
    assert {
        row[0] for row in publish(spark, tmp_path, make_dataset_files("good", "bad"))
    } == {"good"}
    assert read_released_files(tmp_path) == make_dataset_files("good")
    assert collect_rows(read_report(spark, tmp_path / "out", "refused_datasets")) == [
        ("bad",)
    ]
