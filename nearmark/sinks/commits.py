"""A dataset-level commit protocol that keeps the files in each folder mutually consistent.

A job first plans the complete set of files for each dataset, each with a signature of its inputs. It then

1. **begins**: every dataset that differs from its plan is marked unfinished, and its files that are outdated or no
   longer planned are withdrawn (soft-deleted);
2. publishes the missing files, in as many steps as it needs;
3. **finishes**: a commit record listing every file, with its size and checksum, replaces the marker.

If the job fails at any point, each folder holds the old set, the new set, or a subset of either marked as unfinished.
As a result, even tools that ignore the commit record never pair a base with ground truth from another build.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearmark.functions import arrow
from nearmark.functions.files import sanitize_name
from nearmark.functions.sql import aggregate
from nearmark.runtime import CheckpointedFrame, for_each_row, pin
from nearmark.sinks.reports import write_report_if_nonempty
from nearmark.sinks.vector_files import staged_files
from nearmark.storage import DatasetFolder, Folder, new_generation_name

DATASET_RECORD_SCHEMA = (
    "folder string, job string, state string, "
    "files array<struct<file_name: string, file_bytes: bigint, crc32: bigint>>"
)


def read_dataset_records(spark: SparkSession, root: Folder) -> DataFrame:
    """Read the ``job``, ``state`` and ``files`` of every ``folder`` under ``root`` that has a commit record."""
    schema = arrow.ddl_to_arrow_schema(DATASET_RECORD_SCHEMA)

    def read_record(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        dataset = DatasetFolder(root, row["folder"][0].as_py())
        if state := dataset.state():
            yield pa.RecordBatch.from_pylist(
                [{**dataset.record(), "folder": dataset.name, "state": state}], schema
            )

    names = [
        entry.base_name
        for entry in root.entries()
        if not entry.is_file and not entry.base_name.startswith(".")
    ]
    folders = spark.createDataFrame(pa.table({"folder": pa.array(names, pa.string())}))
    return folders.mapInArrow(arrow.flat_map_rows(read_record), DATASET_RECORD_SCHEMA)


def amend(files: DataFrame, root: Folder) -> None:
    """Add one newly published ``file_path`` per dataset to its commit record, if it has a finished one."""

    def add_to_record(row: dict) -> None:
        folder, _, name = row["file_path"].rpartition("/")
        DatasetFolder(root, folder).amend(name)

    for_each_row(files.select("file_path"), add_to_record)


class DatasetCommit:
    """Commits the changes from one run of ``job`` to the datasets under ``root``. Assumes a single writer.

    A plan has the ``dataset``, ``file_path`` and ``signature`` of every file. A null signature withdraws the existing
    file unconditionally, and a dataset with only null paths has all its files withdrawn. Each step is an idempotent
    Spark job over all datasets.
    """

    def __init__(self, root: Folder, job: str):
        self._root = root
        self._job = job
        self._generation = new_generation_name()

    def begin(self, plan: DataFrame, slabs: DataFrame | None = None) -> None:
        """Start the commit; call this before publishing any file. Datasets already committed as planned are skipped.

        The files in ``slabs``, which must be valid, are staged first and published right after the commit begins. This
        keeps the old datasets intact for as long as possible, and leaves them unchanged if the write fails.
        """
        if slabs is not None:
            with staged_files(slabs, self._root) as staged:
                staged.insist_on_all()
                self.begin(plan)
                staged.publish()
            return
        job, generation = self._job, self._generation
        self._for_each_dataset(
            plan,
            lambda dataset, signatures: (
                dataset.begin(signatures, job, generation)
                if signatures
                else dataset.retract(generation)
            ),
        )

    def finish(
        self, plan: DataFrame, write_results: CheckpointedFrame | None = None
    ) -> None:
        """Commit every dataset that has files. Each must exist as planned, unless rejected in ``write_results``."""
        job = self._job
        files = plan.where("file_path IS NOT NULL")
        if write_results and write_results.measures["refused"]:
            files = files.join(
                write_results.as_lookup().where("problem IS NOT NULL"),
                "file_path",
                "left_anti",
            )
        self._for_each_dataset(
            files, lambda dataset, signatures: dataset.commit(signatures, job)
        )

    def retract_all_but(self, plan: DataFrame) -> None:
        """Withdraw the job's datasets that are not in ``plan`` and list them in the ``withdrawn_datasets`` report."""
        records = read_dataset_records(plan.sparkSession, self._root)
        planned_folders = plan.selectExpr(f"{sanitize_name('dataset')} AS folder").hint(
            "merge"
        )
        stale_folders = pin(
            records.where(records.job == self._job)
            .select("folder")
            .join(planned_folders, "folder", "left_anti")
        )
        root, generation = self._root, self._generation
        if stale_folders.rows:
            for_each_row(
                stale_folders.frame,
                lambda row: DatasetFolder(root, row["folder"]).retract(generation),
            )
        write_report_if_nonempty(stale_folders, root, "withdrawn_datasets")

    def _for_each_dataset(
        self, plan: DataFrame, action: Callable[[DatasetFolder, dict], None]
    ) -> None:
        root = self._root
        file_expr = "IF(file_path IS NULL, NULL, struct(substring_index(file_path, '/', -1), signature))"
        planned_files = plan.selectExpr(
            f"{sanitize_name('dataset')} AS folder", f"{file_expr} AS file"
        )
        datasets = aggregate(
            planned_files, ["folder"], files="map_from_entries(collect_list(file))"
        )
        for_each_row(
            datasets,
            lambda row: action(DatasetFolder(root, row["folder"]), dict(row["files"])),
        )
