"""Track a job's output files so that reruns fully overwrite them and leave no stale files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sinks.reports import REPORTS_DIR, write_report_if_nonempty
from nearmark.sinks.vector_files import report_rejected_files, staged_files, withdraw
from nearmark.sources.folders import FolderStore
from nearmark.storage import Folder


class OutputLedger:
    """Tracks the files that ``job`` owns in an output folder, which may be shared with other jobs and tools.

    Ownership is recorded as the job name in each file's manifest. The manifest is written when the file is published,
    so the ledger stays consistent if a run fails, and excludes files that another writer has since overwritten.
    """

    def __init__(self, spark: SparkSession, folder: Folder, job: str):
        self._spark = spark
        self.folder = folder
        self._job = job

    def _tops(self) -> list[str]:
        names = (entry.base_name for entry in self.folder.entries())
        return [
            name for name in names if not name.startswith(".") and name != REPORTS_DIR
        ]

    def entries(self) -> DataFrame:
        """Return the ``file_path``, ``file_bytes`` and ``modified_at`` of the job's files."""
        listing = FolderStore(self._spark, self.folder, self._tops()).files()
        return listing.where(listing.job == self._job).select(
            "file_path", "file_bytes", "modified_at"
        )

    def replace(self, slabs: DataFrame, form: str | None = None) -> CheckpointedFrame:
        """Replace all of the job's files with those in ``slabs``; see :func:`~nearmark.sinks.vector_files.staged_files`.

        Stale files are withdrawn after staging and before publishing. A file is stale if its source was deleted, now
        yields no rows or has changed layout. These are listed in the ``withdrawn_files`` report, and files that cannot
        be written in ``refused_files``. Returns one row per staged file.
        """
        is_first_run = not self._tops()
        with staged_files(slabs, self.folder, form) as staged:
            staged.insist_on_intact()
            if not is_first_run:
                self._withdraw_all_but(staged.files.as_lookup(staged.sound))
            staged.publish(job=self._job)
        report_rejected_files(staged.files, self.folder)
        return staged.files

    def _withdraw_all_but(self, current_files: DataFrame) -> None:
        stale_files = pin(
            self.entries()
            .join(current_files, "file_path", "left_anti")
            .drop("modified_at")
        )
        if stale_files.rows:
            withdraw(stale_files.frame, self.folder)
        write_report_if_nonempty(stale_files, self.folder, "withdrawn_files")
