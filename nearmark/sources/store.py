"""The interface that jobs use to read from a binary file store."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from nearmark.sources.layouts import RAW_LAYOUT

REQUEST_COLUMNS = ("file_path", "layout", "dim", "n_rows")


def build_whole_file_requests(files: DataFrame) -> DataFrame:
    """Build requests to read all ``file_bytes`` of each file as raw bytes, regardless of format."""
    return files.selectExpr(
        "* EXCEPT (file_bytes)",
        f"'{RAW_LAYOUT}' AS layout",
        "1L AS dim",
        "file_bytes AS n_rows",
    )


class FileStore(Protocol):
    """A store of files that are addressed by relative path and read in parallel regardless of size."""

    def files(self) -> DataFrame:
        """Return one row per file: ``file_path``, ``ranged``, ``modified_at``, ``file_bytes``, ``head`` and ``commit``.

        ``head`` is the first eight bytes, or the whole file if it is shorter. ``commit`` is the commit state of
        the file's dataset, if known; see :meth:`~nearmark.storage.DatasetFolder.state`.
        """

    def read(self, requests: DataFrame, nbytes: int | None = None) -> DataFrame:
        """Read the first ``n_rows`` rows of each requested file as slabs.

        Each request is a distinct row with ``file_path``, ``layout``, ``dim`` and ``n_rows``. Its
        slabs have all of its columns, plus ``first_row`` and ``data``. ``nbytes`` is an optional
        estimate of the total size, which can save the store from computing it.
        """

    def checksum_shares(self, files: DataFrame) -> DataFrame:
        """Return ``file_path`` and a partial checksum, ``share``, for each byte range.

        The ranges cover each distinct ``file_path`` up to its ``file_bytes``. File contents are
        not shuffled. See :mod:`~nearmark.functions.checksums`.
        """
