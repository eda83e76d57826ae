"""Parallel, atomic export of fvecs, bvecs and ivecs files.

``spark.nearmark.fileForm`` selects the output form for all files, regardless of size. 'plain' produces a single
regular file in which each task writes its own byte ranges; it requires a mounted file system and is the default there.
'shards' produces a folder of part files that concatenate to the full file, and is the default on HDFS and object stores.

Files are written to a hidden staging location, and each slab produces a write result with its checksum. The results
are then repartitioned so that other tasks read every range back. A file can only be published if all of its ranges
are present and match their checksums. This detects data lost by storage and mounts not actually shared by executors.
"""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nearmark.functions import arrow
from nearmark.functions.checksums import finalize_crc
from nearmark.functions.sql import (
    aggregate,
    first_matching_label,
    extend_schema_ddl,
    with_columns,
)
from nearmark.runtime import CheckpointedFrame, for_each_row, pin, task_slots
from nearmark.sinks.reports import write_report_if_nonempty
from nearmark.sources.folders import LOCATION_SCHEMA, FolderStore, read_checksums
from nearmark.sources.layouts import ROW_BYTES, SLAB_LAYOUTS
from nearmark.storage import Folder, VectorFile, new_generation_name, shard_name

FORM_SETTING = "spark.nearmark.fileForm"
PLAIN, SHARDS = FORMS = ("plain", "shards")
SHARD_SIZE_SETTING = "spark.nearmark.shardBytes"
DEFAULT_SHARD_BYTES = 64 << 20

WRITE_RESULT_SCHEMA = f"{LOCATION_SCHEMA}, written_crc bigint"
CHECKSUM_MISMATCH = "staged_bytes_differ"
# Content metadata computed during a write. The fingerprint is a 64-bit hash of all slab checksums.
CONTENT_COLUMNS = ("file_bytes", "crc32", "fingerprint")


def _receipts(
    slabs: pa.RecordBatch,
    labels: list[str],
    path: str | None,
    offsets: list[int | None],
) -> pa.RecordBatch:
    """Build a write result per slab with its size, checksum and location (null if the file exists in the other form).

    The label columns are copied with a take, so the input batch and its data can be freed.
    """
    return arrow.select_and_append(
        slabs,
        labels,
        pa.array(range(len(slabs))),
        part_path=pa.array([path] * len(slabs), pa.string()),
        part_offset=pa.array(offsets, pa.int64()),
        slab_bytes=pc.binary_length(slabs["data"]).cast(pa.int64()),
        written_crc=pa.array(
            [zlib.crc32(data.as_buffer()) for data in slabs["data"].fill_null(b"")],
            pa.int64(),
        ),
    )


def _group_consecutive_batches(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Group consecutive slabs by ``keys``, yielding each group's key values and batches."""
    runs = (
        run
        for batch in batches
        for run in arrow.split_runs(batch, arrow.mark_run_starts(batch, keys))
    )
    return groupby(runs, lambda run: [run[key][0].as_py() for key in keys])


@dataclass(frozen=True)
class _PlainFileWriter:
    """Writer in which each task writes its slabs at their offsets in a staged file, without a shuffle."""

    folder: Folder
    generation: str

    @property
    def _staging(self) -> str:
        return f"{self.folder.path}/.staging-{self.generation}"

    def _staged(self, file_path: str) -> str:
        return f"{self._staging}/{hashlib.sha256(file_path.encode()).hexdigest()}"

    def prepare(self, slabs: DataFrame) -> DataFrame:
        self.folder.fs.create_dir(self._staging)
        return slabs

    def stage(
        self, labels: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (file_path,), runs in _group_consecutive_batches(batches, "file_path"):
            if VectorFile(self.folder, file_path).is_sharded():
                yield from (
                    _receipts(run, labels, None, [None] * len(run)) for run in runs
                )
                continue
            staged_path = self._staged(file_path)
            with open(
                os.open(staged_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as stream:
                for run in runs:
                    positions = zip(
                        *run.select(["layout", "dim", "first_row"]).to_pydict().values()
                    )
                    offsets = [
                        max(row, 0) * SLAB_LAYOUTS[layout].row_bytes(dim)
                        for layout, dim, row in positions
                    ]
                    for offset, data in zip(offsets, run["data"].fill_null(b"")):
                        stream.seek(offset)
                        stream.write(data.as_buffer())
                    yield _receipts(run, labels, staged_path, offsets)

    def publish(self, file_path: str, manifest: dict) -> None:
        VectorFile(self.folder, file_path).publish_plain(
            self._staged(file_path), manifest
        )

    def clean_up(self, files: DataFrame | None) -> None:
        self.folder.fs.delete_dir(self._staging)


@dataclass(frozen=True)
class _ShardedFileWriter:
    """Writer in which a single task writes each shard to a new generation, alongside the published one."""

    folder: Folder
    generation: str

    def prepare(self, slabs: DataFrame) -> DataFrame:
        if "shard" in slabs.columns:
            return slabs
        sharded = with_columns(slabs, shard=shard_number_sql(slabs.sparkSession))
        return sharded.repartition("file_path", "shard").sortWithinPartitions(
            "file_path", "shard", "first_row"
        )

    def stage(
        self, labels: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (file_path, shard), runs in _group_consecutive_batches(
            batches, "file_path", "shard"
        ):
            file = VectorFile(self.folder, file_path)
            if file.is_plain():
                yield from (
                    _receipts(run, labels, None, [None] * len(run)) for run in runs
                )
                continue
            shard_dir = f"{file.path}/{self.generation}"
            temp_path = f"{shard_dir}/.attempt-{uuid.uuid4().hex}"
            part_path = f"{shard_dir}/{shard_name(file_path, shard)}"
            file.fs.create_dir(shard_dir)
            with file.fs.open_output_stream(temp_path) as stream:
                for run in runs:
                    data = run["data"].fill_null(b"")
                    sizes = pc.binary_length(data).to_numpy()
                    offsets = stream.tell() + sizes.cumsum() - sizes
                    stream.write(arrow.concat_binary_values(data))
                    yield _receipts(run, labels, part_path, offsets.tolist())
            file.fs.move(temp_path, part_path)

    def publish(self, file_path: str, manifest: dict) -> None:
        VectorFile(self.folder, file_path).publish_shards(manifest)

    def _discard_if_unused(self, file_path: str) -> None:
        file = VectorFile(self.folder, file_path)
        if file.manifest().get("generation") != self.generation and self.folder.holds(
            f"{file_path}/{self.generation}"
        ):
            file.fs.delete_dir(f"{file.path}/{self.generation}")

    def clean_up(self, files: DataFrame | None) -> None:
        if files is not None:
            for_each_row(
                files.select("file_path"),
                lambda file: self._discard_if_unused(file["file_path"]),
            )


def _writer(
    spark: SparkSession, folder: Folder, form: str | None
) -> _PlainFileWriter | _ShardedFileWriter:
    form = form or spark.conf.get(FORM_SETTING, PLAIN if folder.is_mounted else SHARDS)
    if form not in FORMS:
        raise ValueError(f"The form of files must be one of {FORMS}, not {form!r}")
    if form == PLAIN and not folder.is_mounted:
        raise ValueError(
            f"Plain files need a file system that all executors have mounted, which {folder.uri} is not"
        )
    return (_PlainFileWriter if form == PLAIN else _ShardedFileWriter)(
        folder, new_generation_name()
    )


def _validate_staged_files(write_results: DataFrame, labels: list[str]) -> DataFrame:
    """Return each file's ``CONTENT_COLUMNS``, with a ``problem`` if its slabs are incomplete or fail verification.

    The slabs cover a file if every start or end row number, except 0 and the last, occurs an even number of times and
    their lengths sum to the row count. This is a plain aggregate, so no single task has to collect a file's slabs.
    """
    slabs = with_columns(
        write_results, end_row=f"first_row + slab_bytes DIV {ROW_BYTES}"
    )
    total_rows = "max(n_rows)" if "n_rows" in write_results.columns else "max(end_row)"
    boundaries_match = f"bit_xor(xxhash64(first_row) ^ xxhash64(end_row)) = xxhash64(0L) ^ xxhash64(bigint({total_rows}))"
    failure_conditions = {
        "exists_in_other_form": "NOT every(is_staged)",
        "value_out_of_range": "count(slab_bytes) < count(*)",
        "unequal_or_empty_rows": "min(dim) < 1 OR min(dim) < max(dim)",
        "rows_missing_or_repeated": f"NOT ({boundaries_match} AND sum(end_row - first_row) = {total_rows})",
        CHECKSUM_MISMATCH: "NOT every(found_crc <=> written_crc)",
    }
    files = aggregate(
        slabs,
        ["file_path"],
        problem=first_matching_label(failure_conditions),
        **{name: f"max({name})" for name in labels if name != "file_path"},
        n_rows="sum(end_row - first_row)",
        file_bytes="sum(slab_bytes)",
        shares="bit_xor(share)",
        fingerprint="bit_xor(xxhash64(first_row, written_crc))",
    )
    return files.withColumn("crc32", finalize_crc("shares", "file_bytes")).select(
        *labels, "n_rows", "problem", *CONTENT_COLUMNS
    )


def _publish(
    writer: _PlainFileWriter | _ShardedFileWriter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            manifest = {
                name: file.get(name) for name in (*CONTENT_COLUMNS, "signature", "job")
            }
            writer.publish(
                file["file_path"], {**manifest, "generation": writer.generation}
            )
        yield batch


def shard_number_sql(spark: SparkSession, row_bytes: str = ROW_BYTES) -> str:
    """Return a SQL expression that assigns each slab to the shard containing its first byte."""
    return f"first_row * {row_bytes} DIV {int(spark.conf.get(SHARD_SIZE_SETTING, str(DEFAULT_SHARD_BYTES)))}"


@dataclass(frozen=True)
class StagedFiles:
    """Files that have been written and read back but are not yet visible to readers.

    ``files`` has one row per file with its labels, ``n_rows``, ``CONTENT_COLUMNS`` and ``problem``. The ``refused``
    metric counts the files that failed validation.
    """

    files: CheckpointedFrame
    _writer: _PlainFileWriter | _ShardedFileWriter

    @property
    def sound(self) -> DataFrame:
        return self.files.frame.where("problem IS NULL")

    def insist_on_intact(self) -> None:
        """Raise on a checksum mismatch. Unlike other problems, this indicates a storage failure, not bad source data."""
        if corrupt_path := self.files.measures["damaged"]:
            raise OSError(
                f"{corrupt_path} is refused: {self._writer.folder.uri} does not give back what was written"
            )

    def insist_on_all(self) -> None:
        """Raise if any file failed validation."""
        self.insist_on_intact()
        if rejected_count := self.files.measures["refused"]:
            raise ValueError(
                f"{rejected_count} files were refused, such as {self.files.measures['example']}"
            )

    def publish(self, only: DataFrame | None = None, job: str | None = None) -> None:
        """Publish valid files one by one, replacing their old content. ``only`` restricts this by ``file_path``."""
        selected = (
            self.sound
            if only is None
            else self.sound.join(only, "file_path", "left_semi")
        )
        selected = selected.withColumn("job", lit(job).cast("string"))
        selected.mapInArrow(
            partial(_publish, self._writer), selected.schema
        ).write.save(format="noop", mode="append")


@contextmanager
def staged_files(
    slabs: DataFrame, folder: Folder, form: str | None = None
) -> Iterator[StagedFiles]:
    """Stage slabs for their target ``file_path`` in ``folder``. Unpublished files are discarded on exit.

    ``form`` overrides the session setting. Additional columns must be constant within a file. Two are special:
    ``n_rows`` is the expected row count, and ``signature`` is stored in the file's manifest. Slabs that are already
    partitioned and sorted by a ``shard`` column skip the shuffle for sharded output.
    """
    slab_labels = [name for name in slabs.columns if name not in ("data", "shard")]
    file_labels = [name for name in slab_labels if name not in ("first_row", "n_rows")]
    writer = _writer(slabs.sparkSession, folder, form)
    files = None
    stage = partial(writer.stage, slab_labels)
    write_results = writer.prepare(slabs).mapInArrow(
        stage, extend_schema_ddl(slabs, slab_labels, WRITE_RESULT_SCHEMA)
    )
    try:
        repartitioned = write_results.repartition(
            task_slots(slabs.sparkSession), "file_path", "first_row"
        )
        end_byte = f"first_row * {ROW_BYTES} + slab_bytes"
        ranges = with_columns(
            repartitioned, is_staged="part_path IS NOT NULL", end_byte=end_byte
        )
        files = pin(
            _validate_staged_files(read_checksums(ranges, folder), file_labels),
            refused="count(problem)",
            example="min(concat(file_path, ': ', problem))",
            damaged=f"min(IF(problem = '{CHECKSUM_MISMATCH}', file_path, NULL))",
            file_bytes="sum(IF(problem IS NULL, file_bytes, 0))",
        )
        yield StagedFiles(files, writer)
    finally:
        writer.clean_up(files and files.frame)


def write_files(
    slabs: DataFrame, folder: Folder, form: str | None = None
) -> CheckpointedFrame:
    """Stage and publish all files. If any file fails validation, raise without publishing anything."""
    with staged_files(slabs, folder, form) as staged:
        staged.insist_on_all()
        staged.publish()
    return staged.files


def withdraw(files: DataFrame, folder: Folder) -> None:
    """Unpublish stale output at each ``file_path`` so that it is not mistaken for this run's output.

    Only files with this library's manifest are affected. Nothing is deleted: files are kept under
    ``.withdrawn`` in ``folder`` for their owner to restore or expire.
    """
    generation = new_generation_name()
    for_each_row(
        files.select("file_path"),
        lambda file: VectorFile(folder, file["file_path"]).withdraw(generation),
    )


def report_rejected_files(write_result: CheckpointedFrame, folder: Folder) -> None:
    """Write the files that failed validation to the ``refused_files`` report."""
    rejected = write_result.where(
        "problem IS NOT NULL", write_result.measures["refused"]
    )
    write_report_if_nonempty(
        rejected,
        folder,
        "refused_files",
        *rejected.frame.drop("layout", "dim", "n_rows", *CONTENT_COLUMNS).columns,
    )


def write_or_report(
    slabs: DataFrame, folder: Folder, form: str | None = None
) -> CheckpointedFrame:
    """Publish valid files. Report rejected files and unpublish their previous versions."""
    with staged_files(slabs, folder, form) as staged:
        staged.insist_on_intact()
        if staged.files.measures["refused"]:
            withdraw(
                staged.files.frame.where("problem != 'exists_in_other_form'"), folder
            )
        staged.publish()
    report_rejected_files(staged.files, folder)
    return staged.files


def read_published_slabs(write_result: CheckpointedFrame, folder: Folder) -> DataFrame:
    """Read back the slabs of the files published by a write, with their label columns."""
    published = write_result.frame.where("problem IS NULL").drop(
        "problem", *CONTENT_COLUMNS
    )
    return FolderStore(published.sparkSession, folder).read(
        published, write_result.measures["file_bytes"]
    )
