"""Folders, vector files and datasets on shared storage accessible to all executors."""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs as arrow_fs
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import SparkSession

SHARD_NAME_PATTERN = re.compile(r"part-\d{8}\.[fbi]vecs", re.IGNORECASE)
GENERATION_NAME_PATTERN = re.compile(r"generation-[0-9a-f]{32}")
SHARD_MANIFEST = "_MANIFEST"
DATASET_RECORD = "_DATASET.json"
WITHDRAWN_DIR = ".withdrawn"
MAX_FILE_NAME_BYTES = 255
COMMITTED = "committed"
UNFINISHED = "unfinished"
CHANGED = "changed"


def _qualify_path(path: str) -> str:
    """Resolve a path without a scheme to the URI that Spark would use."""
    spark = SparkSession.active()
    default_fs = spark.conf.get(
        "fs.defaultFS", None
    ) or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(path)
    return default_fs.removesuffix("/") + posixpath.join(
        "/user", spark.sparkContext.sparkUser(), path
    )


@dataclass(frozen=True)
class Folder:
    """A location that both Spark and ``pyarrow.fs`` can open."""

    uri: str

    @classmethod
    def at(cls, location: str | os.PathLike | Folder) -> Folder:
        """Create a folder from a URI or path. As in Spark, a path without a scheme uses the default file system."""
        if isinstance(location, Folder):
            return location
        uri = os.fspath(location)
        if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", uri):
            uri = _qualify_path(uri)
        return cls(uri.rstrip("/"))

    @classmethod
    def around(cls, location: str | os.PathLike) -> tuple[Folder, str]:
        """Split ``location`` into its parent folder and base name."""
        parent, _, name = cls.at(location).uri.rpartition("/")
        return cls(parent), name

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    @cached_property
    def _opened(self) -> tuple[arrow_fs.FileSystem, str]:
        if self.is_mounted:
            return arrow_fs.LocalFileSystem(), "/" + self.uri.removeprefix(
                "file:"
            ).lstrip("/")
        # As in Hadoop, paths are not percent-encoded, so parse only the scheme and authority as a URI.
        base_uri, raw_path = re.fullmatch(
            r"([^/]*(?://[^/]*)?)(.*)", self.uri, re.DOTALL
        ).groups()
        fs, root = arrow_fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", base_uri) + "/"
        )
        return fs, root.rstrip("/") + raw_path

    @property
    def fs(self) -> arrow_fs.FileSystem:
        return self._opened[0]

    @property
    def path(self) -> str:
        return self._opened[1]

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted file system, where multiple tasks can write to the same file."""
        return self.uri.startswith("file:")

    def entries(self) -> list[FileInfo]:
        """List the folder's direct children sorted by name. A missing folder yields an empty list."""
        children = self.fs.get_file_info(FileSelector(self.path, allow_not_found=True))
        return sorted(children, key=lambda entry: entry.path)

    def holds(self, name: str) -> bool:
        return self.fs.get_file_info(f"{self.path}/{name}").type != FileType.NotFound

    def touch(self, name: str) -> None:
        self.fs.create_dir(self.path)
        self.fs.open_output_stream(f"{self.path}/{name}").close()


def shard_name(file_path: str, shard_index: int) -> str:
    """Return a shard's file name, zero-padded so that names sort in index order."""
    return f"part-{shard_index:08d}{posixpath.splitext(file_path)[1]}"


def new_generation_name() -> str:
    """Generate a unique name for the output of a single write."""
    return f"generation-{uuid.uuid4().hex}"


def _read_json(fs: arrow_fs.FileSystem, path: str) -> dict:
    try:
        with fs.open_input_file(path) as stream:
            fields = json.loads(stream.read())
    except (FileNotFoundError, NotADirectoryError, ValueError):
        return {}
    return fields if isinstance(fields, dict) else {}


def _write_json_atomically(fs: arrow_fs.FileSystem, path: str, fields: dict) -> None:
    temp_path = f"{posixpath.dirname(path)}/.manifest-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(json.dumps(fields, sort_keys=True).encode())
    fs.move(temp_path, path)


def _move_to_withdrawn(root: Folder, path: str, generation: str) -> None:
    target_path = (
        f"{root.path}/{WITHDRAWN_DIR}/{generation}{path.removeprefix(root.path)}"
    )
    root.fs.create_dir(posixpath.dirname(target_path))
    root.fs.move(path, target_path)


class VectorFile:
    """A logical file, stored as a plain file or as a folder of shard generations, with shards concatenated in name order.

    Files written by this library have a manifest with their size, their CRC-32, and either a signature
    of their inputs or the name of the job that maintains them. A plain file's manifest is a hidden sidecar
    file. A sharded file's manifest also names the active generation, so replacing the manifest swaps the
    entire content atomically.
    """

    def __init__(self, folder: Folder, relative_path: str):
        self.fs = folder.fs
        self.path = f"{folder.path}/{relative_path}"
        self._folder = folder

    def is_sharded(self) -> bool:
        return self.fs.get_file_info(self.path).type == FileType.Directory

    def is_plain(self) -> bool:
        return self.fs.get_file_info(self.path).is_file

    def _shards(self, generation: str) -> list[FileInfo]:
        entries = self.fs.get_file_info(
            FileSelector(posixpath.join(self.path, generation), allow_not_found=True)
        )
        shards = (
            entry for entry in entries if SHARD_NAME_PATTERN.fullmatch(entry.base_name)
        )
        return sorted(shards, key=lambda shard: shard.path)

    def parts(self) -> list[FileInfo]:
        """Return the physical files that make up this file, in order."""
        info = self.fs.get_file_info(self.path)
        if info.type != FileType.Directory:
            return [info] if info.is_file else []
        return self._shards(self.manifest().get("generation", ""))

    def _manifest_path(self) -> str:
        if self.is_sharded():
            return f"{self.path}/{SHARD_MANIFEST}"
        parent, name = posixpath.split(self.path)
        if len(f".{name}.manifest".encode()) > MAX_FILE_NAME_BYTES:
            name = hashlib.sha256(name.encode()).hexdigest()
        return f"{parent}/.{name}.manifest"

    def manifest(self) -> dict:
        """Return the manifest, or an empty dict if it is missing or invalid."""
        return _read_json(self.fs, self._manifest_path())

    def _write_manifest(self, manifest: dict) -> None:
        _write_json_atomically(self.fs, self._manifest_path(), manifest)

    def has_size(self, file_bytes: int | None) -> bool:
        parts = self.parts()
        return bool(parts) and file_bytes == sum(part.size for part in parts)

    def is_finished(self) -> bool:
        """Return whether this library wrote the file and the write completed."""
        return self.has_size(self.manifest().get("file_bytes"))

    def is_own(self) -> bool:
        """Return whether the file is finished, or was moved into place by a write that stopped before finalizing the manifest."""
        return (
            self.is_finished()
            or self.manifest().get("written_at", -1)
            == self.fs.get_file_info(self.path).mtime_ns
        )

    def publish_plain(self, staged_path: str, manifest: dict) -> None:
        """Publish the fully written file at ``staged_path`` with a single rename.

        A failure at any step leaves either the old or the new content readable. The call is idempotent,
        even if a straggler task has since restaged parts of the file: a retry detects the earlier rename
        from the manifest and ignores those parts.
        """

        def build_pending_manifest(path: str) -> dict:
            return {
                **manifest,
                "file_bytes": None,
                "written_at": self.fs.get_file_info(path).mtime_ns,
            }

        self.fs.create_dir(posixpath.dirname(self.path))
        if self.manifest() not in (manifest, build_pending_manifest(self.path)):
            if self.fs.get_file_info(staged_path).size != manifest["file_bytes"]:
                raise FileNotFoundError(f"The staged content of {self.path} is lost")
            self._write_manifest(build_pending_manifest(staged_path))
            self.fs.move(staged_path, self.path)
        self._write_manifest(manifest)

    def publish_shards(self, manifest: dict) -> None:
        """Switch to the fully written shards of the manifest's ``generation``, unless the content is unchanged."""
        if (
            sum(shard.size for shard in self._shards(manifest["generation"]))
            != manifest["file_bytes"]
        ):
            raise FileNotFoundError(f"A staged shard of {self.path} is lost")
        if (
            self.manifest() | {"generation": manifest["generation"]} != manifest
            or not self.is_finished()
        ):
            self._write_manifest(manifest)

    def withdraw(self, generation: str) -> None:
        """Soft-delete the file by moving it (if sharded, its manifest) to a hidden folder. No-op unless this library wrote it."""
        if self.is_own():
            manifest_path = self._manifest_path()
            for path in (
                [manifest_path] if self.is_sharded() else [self.path, manifest_path]
            ):
                _move_to_withdrawn(self._folder, path, generation)


class DatasetFolder:
    """A dataset's folder, with a commit record that lists all of its files.

    The record is JSON with the ``job`` that wrote it and the ``files``, each with its ``file_name``, ``file_bytes``
    and ``crc32``. It lists no files while an update is in progress. Only files that this library wrote with a
    signature belong to the dataset; anything else in the folder is ignored.
    """

    def __init__(self, root: Folder, name: str):
        self.name = name
        self._root = root
        self._folder = root / name
        self._record_path = f"{root.path}/{name}/{DATASET_RECORD}"

    def _file(self, name: str) -> VectorFile:
        return VectorFile(self._root, f"{self.name}/{name}")

    def record(self) -> dict:
        return _read_json(self._root.fs, self._record_path)

    def _write_record(self, record: dict) -> None:
        if record != self.record():
            self._root.fs.create_dir(self._folder.path)
            _write_json_atomically(self._root.fs, self._record_path, record)

    def _record_of(self, file_names: Iterable[str], job: str) -> dict:
        manifests = {name: self._file(name).manifest() for name in sorted(file_names)}
        files = [
            {
                "file_name": name,
                "file_bytes": manifest.get("file_bytes"),
                "crc32": manifest.get("crc32"),
            }
            for name, manifest in manifests.items()
        ]
        return {"job": job, "files": files}

    def _signatures(self) -> dict[str, str | None]:
        """Map each existing dataset file to its signature, or to None if its write has not finished."""
        files = {
            entry.base_name: self._file(entry.base_name)
            for entry in self._folder.entries()
        }
        signatures = {
            name: file.manifest().get("signature")
            for name, file in files.items()
            if file.is_own()
        }
        return {
            name: signature if files[name].is_finished() else None
            for name, signature in signatures.items()
            if signature
        }

    def state(self, *required_files: str) -> str | None:
        """Return the commit state, checking that the record matches file sizes and manifests and lists ``required_files``.

        Returns None if the folder has no commit record, for example because another tool wrote it.
        """
        if not self._folder.holds(DATASET_RECORD):
            return None
        recorded_files = {
            entry["file_name"]: entry for entry in self.record().get("files") or ()
        }
        if not recorded_files:
            return UNFINISHED
        for name, entry in recorded_files.items():
            file = self._file(name)
            if (
                not file.has_size(entry["file_bytes"])
                or file.manifest().get("crc32", entry["crc32"]) != entry["crc32"]
            ):
                return CHANGED
        return COMMITTED if recorded_files.keys() >= set(required_files) else CHANGED

    def begin(
        self, planned_signatures: Mapping[str, str | None], job: str, generation: str
    ) -> None:
        """Mark the dataset as unfinished and soft-delete stale files, unless ``planned_signatures`` is already committed."""
        current_signatures = self._signatures()
        stale_files = [
            name
            for name, signature in current_signatures.items()
            if not signature or signature != planned_signatures.get(name)
        ]
        if (
            stale_files
            or current_signatures != planned_signatures
            or self.record() != self._record_of(planned_signatures, job)
        ):
            self._write_record({"job": job, "files": None})
            for name in stale_files:
                self._file(name).withdraw(generation)

    def commit(self, planned_signatures: Mapping[str, str], job: str) -> None:
        """Write the commit record. The dataset's files must all be finished and match ``planned_signatures`` exactly."""
        if self._signatures() != planned_signatures:
            raise FileNotFoundError(
                f"{self._folder.uri} does not hold the files that were planned for it"
            )
        self._write_record(self._record_of(planned_signatures, job))

    def amend(self, name: str) -> None:
        """Upsert a newly published file into the commit record. No-op if the record is missing or unfinished."""
        record = self.record()
        if record.get("files"):
            entries = [
                *record["files"],
                *self._record_of([name], record["job"])["files"],
            ]
            latest_entries = {entry["file_name"]: entry for entry in entries}
            self._write_record(
                {
                    **record,
                    "files": [
                        latest_entries[file_name]
                        for file_name in sorted(latest_entries)
                    ],
                }
            )

    def retract(self, generation: str) -> None:
        """Soft-delete the dataset's files first, then its commit record."""
        if self.state() or self._signatures():
            self.begin({}, self.record().get("job"), generation)
            _move_to_withdrawn(self._root, self._record_path, generation)
