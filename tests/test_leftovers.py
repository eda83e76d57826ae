"""Tests for finding orphan files in an output folder. Files left by killed runs are simulated."""

import shutil

import pytest

from nearmark import files
from nearmark.cli import main
from nearmark.sinks.leftovers import find_orphan_files
from nearmark.sinks.tables import VersionedTable
from nearmark.sinks.vector_files import FORM_SETTING, SHARDS
from nearmark.storage import Folder, VectorFile, new_generation_name
from tests.brute_force import file_bytes, read_file
from tests.making import write_file, snapshot

pytestmark = pytest.mark.usefixtures("interpreted")


def test_finds_orphan_files_and_output_is_readable_without_them(
    spark, tmp_path, configure
):
    output_dir = tmp_path / "out"
    withdrawn_generation = new_generation_name()
    aborted_generation = new_generation_name()
    sources = [
        write_file(tmp_path / f"{value}.fvecs", file_bytes([[value, value]], "fvecs"))
        for value in (1, 2)
    ]
    files.convert_file(spark, sources[0], str(output_dir / "gone.fvecs"))
    VectorFile(Folder.at(output_dir), "gone.fvecs").withdraw(withdrawn_generation)
    configure({FORM_SETTING: SHARDS})
    files.convert_file(spark, sources[0], str(output_dir / "set/base.fvecs"))
    superseded_generation = VectorFile(
        Folder.at(output_dir), "set/base.fvecs"
    ).manifest()["generation"]
    files.convert_file(spark, sources[1], str(output_dir / "set/base.fvecs"))

    table = VersionedTable(spark, output_dir / "_tables/numbers", "id bigint", ["id"])
    table.replace(spark.range(0, 1, 1, 1))
    old_version = table.versions()[0].folder.uri.rpartition("/")[2]
    table.replace(spark.range(1, 2, 1, 1))
    table.upsert(spark.range(2, 3, 1, 1))
    write_file(
        output_dir / "_tables/numbers/000000000003-snapshot-0123456789ab/part.parquet",
        b"cut",
    )
    write_file(output_dir / f"set/.staging-{aborted_generation}/part", b"12345")
    for name in (
        f"members/{new_generation_name()}/part.parquet",
        ".staging-of-a-stranger/notes",
        "2024-snapshot/notes",
    ):
        write_file(output_dir / name, b"in use")

    before = snapshot(output_dir)
    orphans = {row.path: row for row in find_orphan_files(spark, output_dir).collect()}
    assert snapshot(output_dir) == before
    assert {path: row.kind for path, row in orphans.items()} == {
        f".withdrawn/{withdrawn_generation}": "withdrawn",
        f"set/base.fvecs/{superseded_generation}": "unused_shards",
        f"set/.staging-{aborted_generation}": "staging",
        f"_tables/numbers/{old_version}": "unused_version",
        "_tables/numbers/000000000003-snapshot-0123456789ab": "unused_version",
    }
    for path, row in orphans.items():
        sizes = [
            file.stat().st_size
            for file in (output_dir / path).rglob("*")
            if file.is_file()
        ]
        assert (row.n_files, row.stored_bytes) == (
            len(sizes),
            sum(sizes),
        ) and row.modified_at

    orphan_paths = {str(output_dir / path) for path in orphans}
    cleaned_dir = tmp_path / "rest"
    shutil.copytree(
        output_dir,
        cleaned_dir,
        ignore=lambda folder, names: [
            name for name in names if f"{folder}/{name}" in orphan_paths
        ],
    )
    assert read_file(cleaned_dir / "set/base.fvecs").tolist() == [[2, 2]]
    assert {
        row.id
        for row in VersionedTable(spark, cleaned_dir / "_tables/numbers", keys=["id"])
        .read()
        .collect()
    } == {1, 2}


def test_empty_folder_has_no_orphan_files(spark, tmp_path):
    (tmp_path / "out").mkdir()
    assert (
        main(["leftovers", str(tmp_path / "out"), "--save", str(tmp_path / "found")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "found")).isEmpty()
