"""Tests for reruns with changed inputs and for interrupted commits. All corruption is simulated."""

import json
import zlib
from contextlib import suppress
from itertools import count

import pytest
from pyarrow import fs

from nearmark.plans import builds, conversions, exports, refreshes, validation
from nearmark.sinks.benchmarks import BenchmarkFolder
from nearmark.sinks.ledger import OutputLedger
from nearmark.sinks.reports import read_report
from nearmark.sinks.vector_files import FORM_SETTING, FORMS
from nearmark.sources.folders import FolderStore
from nearmark.storage import DatasetFolder, Folder, VectorFile
from tests.brute_force import read_file_bytes, file_bytes
from tests.comparing import assert_same_rows, collect_rows
from tests.making import write_file, make_stored_file_rows, write_tables
from tests.test_outputs import POINTS, stop, list_visible_files

pytestmark = pytest.mark.usefixtures("interpreted")

SOURCES = {
    "small.fvecs": file_bytes(POINTS[:12], "fvecs"),
    "large.bvecs": file_bytes(POINTS[:20], "bvecs"),
    "query.fvecs": file_bytes(POINTS[:2], "fvecs"),
    "truth.ivecs": file_bytes([[0], [1]], "ivecs"),
}
OLD_RECIPES = [
    ("moved", "split", "small.fvecs", "query.fvecs"),
    (
        "thinned",
        "published",
        "small.fvecs",
        "query.fvecs",
        "small.fvecs",
        "truth.ivecs",
    ),
    ("dropped", "split", "small.fvecs", "query.fvecs"),
]
NEW_RECIPES = [
    ("moved", "split", "large.bvecs", "query.fvecs"),
    ("thinned", "published", "small.fvecs", "query.fvecs", None, "truth.ivecs"),
]


def findings(spark, folder):
    result = validation.validate_datasets(
        FolderStore(spark, folder), Folder.at(folder.with_name("findings"))
    )
    return {
        row.dataset: (row.n_base, *row.errors, *row.warnings)
        for row in result.frame.collect()
    }


def verify_dataset_record(folder):
    """Check the file sizes and checksums in a dataset's commit record and return the file names."""
    entries = json.loads((folder / "_DATASET.json").read_text())["files"]
    for entry in entries:
        content = read_file_bytes(folder / entry["file_name"])
        assert (entry["file_bytes"], entry["crc32"]) == (
            len(content),
            zlib.crc32(content),
        )
    return [entry["file_name"] for entry in entries]


@pytest.mark.parametrize("form", FORMS)
def test_rebuild_removes_stale_files_even_after_interruption(
    spark, tmp_path, configure, monkeypatch, form
):
    configure({FORM_SETTING: form})
    old_tables = write_tables(
        tmp_path / "old", recipes=OLD_RECIPES, **make_stored_file_rows(SOURCES)
    )
    new_tables = write_tables(
        tmp_path / "new", recipes=NEW_RECIPES, **make_stored_file_rows(SOURCES)
    )
    output = tmp_path / "out"
    builds.build_all_datasets(spark, old_tables, output, k=3)
    notes_path = write_file(output / "moved/notes.txt", b"not ours")
    assert "thinned_learn.fvecs" in verify_dataset_record(output / "thinned")

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BenchmarkFolder, "write_ground_truth", stop)
        builds.build_all_datasets(spark, new_tables, output, k=3)
    assert findings(spark, output) == {
        "moved": (20, "unfinished", "gt_missing"),
        "thinned": (12,),
        "dropped": (12,),
    }

    builds.build_all_datasets(spark, new_tables, output, prune=True, k=3)
    assert findings(spark, output) == {"moved": (20,), "thinned": (12,)}
    assert verify_dataset_record(output / "moved") == [
        "moved_base.bvecs",
        "moved_groundtruth.ivecs",
        "moved_query.fvecs",
    ]
    assert (
        len(verify_dataset_record(output / "thinned")) == 3
        and read_file_bytes(notes_path) == b"not ours"
    )
    assert not VectorFile(Folder.at(output), "thinned/thinned_learn.fvecs").parts()
    assert collect_rows(read_report(spark, output, "withdrawn_datasets")) == [
        ("dropped",)
    ]


def test_external_change_is_detected_and_refresh_updates_commit_record(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", recipes=OLD_RECIPES[:1], **make_stored_file_rows(SOURCES)
    )
    output = tmp_path / "out"
    builds.build_all_datasets(spark, tables_dir, output, k=3)
    write_file(output / "moved/moved_groundtruth.ivecs", b"cut")
    assert findings(spark, output) == {
        "moved": (12, "gt_corrupt", "changed_since_commit")
    }
    target = BenchmarkFolder(spark, Folder.at(output))
    refreshes.refresh(target.store, target, k=5)
    assert (
        len(verify_dataset_record(output / "moved")) == 3
        and DatasetFolder(target.folder, "moved").state() == "committed"
    )


@pytest.mark.parametrize("form", FORMS)
def test_export_withdraws_only_its_own_stale_files(spark, tmp_path, configure, form):
    configure({FORM_SETTING: form})
    vector_sets = [(name, 2, "uint8", None) for name in ("kept", "spoilt", "gone")]
    output = tmp_path / "out"
    old_tables = write_tables(
        tmp_path / "old",
        vector_sets=vector_sets,
        base_vectors=[(name, 0, [1, 2]) for name, *_ in vector_sets],
    )
    new_tables = write_tables(
        tmp_path / "new",
        vector_sets=vector_sets,
        base_vectors=[("kept", 0, [1, 2]), ("spoilt", 0, [1])],
    )
    exports.write_fvecs(spark, old_tables, output)
    exports.write_bvecs(spark, old_tables, output)
    write_file(output / "foreign.fvecs", file_bytes([[1]], "fvecs"))
    exports.write_fvecs(spark, new_tables, output)

    files_df = FolderStore(spark, output).files().where("file_path LIKE '%vecs'")
    expected_files = {
        "kept.fvecs",
        "foreign.fvecs",
        "kept.bvecs",
        "spoilt.bvecs",
        "gone.bvecs",
    }
    assert {row.file_path for row in files_df.collect()} == expected_files
    assert_same_rows(
        read_report(spark, output, "withdrawn_files"),
        [("gone.fvecs", 12), ("spoilt.fvecs", 12)],
    )


def test_empty_inputs_leave_an_empty_ledger(spark, tmp_path):
    populated_tables = write_tables(
        tmp_path / "full",
        neighbor_lists=[("suite", 0, "published", [1])],
        **make_stored_file_rows(SOURCES),
    )
    for tables_dir, n_files in (
        (populated_tables, 4),
        (write_tables(tmp_path / "empty"), 0),
    ):
        exports.write_ivecs(spark, tables_dir, tmp_path / "out")
        conversions.convert_vectors(spark, tables_dir, tmp_path / "out")
        assert len(list_visible_files(tmp_path / "out")) == n_files
    assert (
        OutputLedger(spark, Folder.at(tmp_path / "out"), "write_ivecs")
        .entries()
        .isEmpty()
    )
    assert len(list((tmp_path / "out").glob(".withdrawn/*/*vecs"))) == 4


class CrashingFileSystem:
    """Local file system that fails all renames after ``max_renames``. Every reader-visible commit step is a rename."""

    def __init__(self, max_renames):
        self._local = fs.LocalFileSystem()
        self._allowed = iter(range(max_renames))

    def __getattr__(self, name):
        return getattr(self._local, name)

    def move(self, source, target):
        if next(self._allowed, None) is None:
            raise KeyboardInterrupt
        self._local.move(source, target)


def commit_version(path, version, file_names, max_renames=1000):
    """Commit files with ``version`` as their content and signature, staging only those not yet published."""
    root = Folder(f"file:{path}")
    planned = dict.fromkeys(file_names, version)
    vars(root)["_opened"] = CrashingFileSystem(max_renames), str(path)
    dataset = DatasetFolder(root, "set")
    content = version.encode()
    dataset.begin(planned, "job", f"{version}-{max_renames}")
    for name in file_names:
        if not (file := VectorFile(root, f"set/{name}")).is_finished():
            manifest = {
                "generation": version,
                "signature": version,
                "file_bytes": 3,
                "crc32": zlib.crc32(content),
            }
            file.publish_plain(write_file(path / ".staged", content), manifest)
    dataset.commit(planned, "job")


def test_interrupted_commit_never_mixes_versions_and_next_commit_recovers(tmp_path):
    files_by_version = {
        "old": ["a_base.fvecs", "a_learn.fvecs", "a_query.fvecs"],
        "new": ["a_base.bvecs", "a_query.fvecs"],
    }
    for max_renames in count():
        root, is_committed = tmp_path / str(max_renames), False
        commit_version(root, "old", files_by_version["old"])
        with suppress(KeyboardInterrupt):
            commit_version(root, "new", files_by_version["new"], max_renames)
            is_committed = True
        version_by_file = {
            path.name: path.read_text() for path in root.glob("set/*vecs")
        }
        assert len(set(version_by_file.values())) <= 1
        if DatasetFolder(Folder(f"file:{root}"), "set").state() != "unfinished":
            assert (
                verify_dataset_record(root / "set")
                == sorted(version_by_file)
                == files_by_version["new" if is_committed else "old"]
            )
        commit_version(root, "3rd", ["a_base.fvecs"])
        assert (
            verify_dataset_record(root / "set")
            == [path.name for path in root.glob("set/*vecs")]
            == ["a_base.fvecs"]
        )
        if is_committed:
            break
    assert max_renames > 10
