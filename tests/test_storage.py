from contextlib import suppress

import pytest
from pyarrow import fs

from nearmark import storage
from nearmark.storage import Folder, VectorFile
from tests.making import write_file


@pytest.mark.parametrize(
    "location", ["/data/a b%20", "file:/data/a b%20/", "file:///data/a b%20"]
)
def test_local_paths_are_not_url_decoded(spark, location):
    folder = Folder.at(location) / "ä"
    assert folder.path == "/data/a b%20/ä" and folder.uri.startswith("file:")


def test_paths_without_scheme_resolve_to_default_filesystem(spark, configure):
    configure({"fs.defaultFS": "hdfs://namenode:8020/"})
    assert Folder.at("/data/out").uri == "hdfs://namenode:8020/data/out"
    assert (
        Folder.at("out").uri
        == f"hdfs://namenode:8020/user/{spark.sparkContext.sparkUser()}/out"
    )
    assert Folder.at("file:/data").is_mounted and not Folder.at("/data").is_mounted


@pytest.mark.parametrize(
    ("location", "opened", "root", "path"),
    [
        ("s3a://bucket/a b/c", "s3://bucket/", "bucket", "bucket/a b/c"),
        ("hdfs://namenode:8020/a b", "hdfs://namenode:8020/", "/", "/a b"),
        ("hdfs:///a", "hdfs:///", "/", "/a"),
    ],
)
def test_only_scheme_and_authority_of_remote_uri_are_parsed(
    monkeypatch, location, opened, root, path
):
    class FakeFileSystem:
        @staticmethod
        def from_uri(uri):
            assert uri == opened
            return fs.LocalFileSystem(), root

    monkeypatch.setattr(storage.arrow_fs, "FileSystem", FakeFileSystem)
    assert Folder.at(location).path == path


@pytest.mark.parametrize("manifests_written", [0, 1, 2])
def test_retried_commit_publishes_complete_content(
    tmp_path, monkeypatch, manifests_written
):
    file = VectorFile(Folder(f"file:{tmp_path}"), "out.bvecs")
    manifest = {"generation": "g", "file_bytes": 6}
    write_file(tmp_path / "out.bvecs", b"old")
    staged_path = write_file(tmp_path / "staged", b"abcdef")
    original_write = file._write_manifest
    allowed_writes = iter(range(manifests_written))

    def write_or_fail(fields):
        next(allowed_writes)
        original_write(fields)

    with monkeypatch.context() as patch, suppress(StopIteration):
        patch.setattr(file, "_write_manifest", write_or_fail)
        file.publish_plain(staged_path, manifest)
    assert (tmp_path / "out.bvecs").read_bytes() == (
        b"abcdef" if manifests_written else b"old"
    )
    if manifests_written:
        # A retried writer stages only its own byte range.
        write_file(tmp_path / "staged", b"\0\0\0def")
    file.publish_plain(staged_path, manifest)
    assert (tmp_path / "out.bvecs").read_bytes() == b"abcdef" and file.is_finished()
