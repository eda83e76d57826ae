"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from nearmark.functions.sql import over, with_columns
from nearmark.runtime import empty_dataframe
from nearmark.storage import Folder

COMMIT_MARKER = "_COMMITTED"
BASIS_MARKER = "_BASIS_"
UPSERTS_PER_SNAPSHOT = 16


class Version(NamedTuple):
    """A committed table version."""

    number: int
    is_snapshot: bool
    folder: Folder


def list_current_versions(folder: Folder) -> list[Version]:
    """Return the latest committed snapshot in a table's folder and the deltas committed after it, oldest first."""
    versions = []
    for entry in reversed(folder.entries()):
        number, kind, *_ = [*entry.base_name.split("-"), None]
        if number.isdigit() and folder.holds(f"{entry.base_name}/{COMMIT_MARKER}"):
            versions.append(
                Version(int(number), kind == "snapshot", folder / entry.base_name)
            )
            if versions[-1].is_snapshot:
                break
    return versions[::-1]


class VersionedTable:
    """A single-writer table stored as numbered Parquet folders.

    Each version is a full snapshot or a delta of changed rows, and becomes visible once its commit
    marker exists. Nothing is overwritten, so an interrupted write does not affect readers. Folders
    older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Folder,
        schema: str | None = None,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self.folder = Folder.at(folder)
        self._schema = schema
        self._keys = list(keys)

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current table state, oldest first."""
        return list_current_versions(self.folder)

    def latest(self) -> int:
        """Return the latest committed version number, or -1 if the table has never been written."""
        return max((version.number for version in self.versions()), default=-1)

    def read(self) -> DataFrame:
        """Read the current rows. An unwritten table with a declared schema returns an empty DataFrame."""
        version_uris = [version.folder.uri for version in self.versions()]
        if not version_uris and self._schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.uri}")
        if not version_uris:
            return empty_dataframe(self._spark, self._schema)
        reader = (
            self._spark.read
            if self._schema is None
            else self._spark.read.schema(self._schema)
        )
        rows = reader.parquet(*version_uris)
        return (
            rows
            if len(version_uris) == 1
            else self._newest(rows, "_metadata.file_path")
        )

    def _newest(self, rows: DataFrame, age: str) -> DataFrame:
        ranked = with_columns(
            rows.selectExpr("*", f"{age} AS age"),
            age=f"row_number() {over(self._keys, 'age DESC')}",
        )
        return ranked.where("age = 1").drop("age")

    def insist_on(self, fingerprint: str) -> None:
        """Record the input ``fingerprint`` of an incrementally built table, and raise if it later changes."""
        marker = f"{BASIS_MARKER}{fingerprint}"
        existing = [
            entry.base_name
            for entry in self.folder.entries()
            if entry.base_name.startswith(BASIS_MARKER)
        ]
        if not existing:
            self.folder.touch(marker)
        elif existing != [marker]:
            raise ValueError(
                f"{self.folder.uri} was begun with other inputs or settings; use a new folder"
            )

    def holds_exactly(self, rows: DataFrame) -> bool:
        """Return whether the table has been written and contains exactly these rows."""
        if not self.versions():
            return False
        stored = self.read()
        return (
            stored.dtypes == rows.dtypes
            and stored.exceptAll(rows).union(rows.exceptAll(stored)).isEmpty()
        )

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back. ``options`` are passed to Spark's writer."""
        snapshot = self._commit(
            rows.write.partitionBy(*partition_by).options(**options),
            self.latest() + 1,
            "snapshot",
        )
        return (
            self._spark.read.schema(rows.schema)
            .parquet(snapshot.uri)
            .select(*rows.columns)
        )

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same keys.

        An already committed version ``number`` is skipped, so a streaming query that passes its
        batch IDs applies each batch exactly once.
        """
        version_count = len(self.versions())
        latest = self.latest()
        number = latest + 1 if number is None else number
        if number <= latest:
            # Evaluate the batch anyway: stateful streaming operators only commit their state when it is computed.
            rows.write.save(format="noop", mode="append")
            return
        if 0 < version_count <= UPSERTS_PER_SNAPSHOT:
            self._commit(rows.write, number, "changes")
            return
        if version_count:
            combined = (
                self.read()
                .selectExpr("*", "0 AS is_new")
                .unionByName(rows.selectExpr("*", "1 AS is_new"))
            )
            rows = self._newest(combined, "is_new").drop("is_new")
        self._commit(rows.write, number, "snapshot")

    def _commit(self, writer: DataFrameWriter, number: int, kind: str) -> Folder:
        version_folder = self.folder / f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer.parquet(version_folder.uri)
        version_folder.touch(COMMIT_MARKER)
        return version_folder
