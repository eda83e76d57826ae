"""Sources of downloaded publisher data for builds, backed by tables or by files in a folder."""

from __future__ import annotations

import logging
import posixpath
import re
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from nearmark.functions.sql import with_columns
from nearmark.runtime import empty_dataframe
from nearmark.sources.blocks import BlockStore
from nearmark.sources.folders import FolderStore
from nearmark.sources.store import FileStore
from nearmark.sources.tables import SCHEMAS, read_table
from nearmark.sources.text import is_hidden, read_lines
from nearmark.storage import Folder

log = logging.getLogger(__name__)

MAX_SOURCE_FILES = 100_000
SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"


class DownloadSource(Protocol):
    """Interface for reading downloads. Both methods take recipe rows whose ``file_path`` names the files to read."""

    def binary(self, recipes: DataFrame) -> FileStore: ...

    def lines(self, recipes: DataFrame) -> DataFrame: ...


class TableDownloadSource:
    """Downloads stored in the ``stored_files``, ``file_blocks`` and ``text_lines`` tables."""

    def __init__(self, spark: SparkSession, tables: str):
        self._spark, self._tables = spark, tables

    def binary(self, recipes: DataFrame) -> FileStore:
        return BlockStore.open(self._spark, self._tables).only(recipes)

    def lines(self, recipes: DataFrame) -> DataFrame:
        return read_table(self._spark, self._tables, "text_lines").join(
            recipes, "file_path", "left_semi"
        )


class FolderDownloadSource:
    """Downloads stored as files under ``root``. A build's paths are collected to the driver for Spark's readers."""

    def __init__(self, spark: SparkSession, root: str | Folder):
        self._spark, self._root = spark, Folder.at(root)

    def _present(self, recipes: DataFrame) -> list[str]:
        paths = [
            row.file_path
            for row in recipes.select("file_path").distinct().take(MAX_SOURCE_FILES + 1)
        ]
        if len(paths) > MAX_SOURCE_FILES:
            raise ValueError(
                f"The recipes name more than {MAX_SOURCE_FILES} files; divide them over several builds"
            )
        return sorted(path for path in paths if path and self._root.holds(path))

    def binary(self, recipes: DataFrame) -> FileStore:
        return FolderStore(self._spark, self._root, self._present(recipes))

    def lines(self, recipes: DataFrame) -> DataFrame:
        existing_paths = self._present(recipes)
        for path in filter(is_hidden, existing_paths):
            log.warning(
                "%s counts as missing: Spark skips names that start with '_' or '.'",
                path,
            )
        uris = {
            path: (self._root / path).uri
            for path in existing_paths
            if not is_hidden(path)
        }
        if not uris:
            return empty_dataframe(self._spark, SCHEMAS["text_lines"])
        # Spark reports each line's file as a percent-encoded URI, so normalize both join keys to plain paths.
        normalized_paths = [
            posixpath.normpath(re.sub(SCHEME_AND_HOST_PATTERN, "", uri))
            for uri in uris.values()
        ]
        path_sql = f"url_decode(replace(regexp_replace(file_path, '{SCHEME_AND_HOST_PATTERN}', ''), '+', '%2B'))"
        path_lookup = self._spark.createDataFrame(
            pa.table({"place": normalized_paths, "name": list(uris)})
        )
        lines = with_columns(
            read_lines(
                self._spark, *dict(zip(normalized_paths, uris.values())).values()
            ),
            place=path_sql,
        )
        return lines.join(broadcast(path_lookup), "place").selectExpr(
            "name AS file_path", "line_no", "line_text"
        )
