"""The first step of a text build: conversion to fvecs, persisted so that a restart does not parse the text again."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from nearmark.functions.files import sanitize_name, signature
from nearmark.functions.sql import aggregate, with_columns
from nearmark.runtime import CheckpointedFrame, Scratch, pin
from nearmark.sinks.benchmarks import OUTPUT_KEYS, BenchmarkFolder
from nearmark.sinks.tables import VersionedTable
from nearmark.sinks.vector_files import write_files
from nearmark.sources import text
from nearmark.sources.downloads import DownloadSource
from nearmark.sources.folders import FolderStore
from nearmark.sources.slabs import encode

CONVERTED_FOLDER = "_converted"
WORDS_SCHEMA = "dataset string, signature string, source_id bigint, token string"


class ConvertedTexts:
    """Stores each text recipe's vectors in ``_converted/NAME.fvecs`` and its words in ``_tables/words``.

    ``required_sources`` holds the recipes' rows from :func:`~nearmark.operators.recipes.list_required_sources`.
    Text lines have no modification time, so their checksum determines whether a conversion is up to date.
    """

    def __init__(
        self,
        required_sources: CheckpointedFrame,
        downloads: DownloadSource,
        target: BenchmarkFolder,
    ):
        self._spark = required_sources.frame.sparkSession
        self._needs = required_sources
        self._downloads = downloads
        self._target = target
        key_columns = ["source_id", "dataset", "signature"]
        self._words = VersionedTable(
            self._spark, target.folder / "_tables/words", WORDS_SCHEMA, key_columns
        )

    def __len__(self) -> int:
        return self._needs.rows

    @cached_property
    def _conversions(self) -> CheckpointedFrame:
        required_sources = self._needs
        checksum_expr = "sum(CAST(xxhash64(line_no, line_text) AS decimal(20)))"
        checksums = aggregate(
            self._downloads.lines(required_sources.as_lookup()),
            ["file_path"],
            checksum=checksum_expr,
        )
        conversions = with_columns(
            required_sources.frame.join(
                required_sources.as_lookup(checksums), "file_path", "left"
            ),
            text_path="file_path",
            signature=signature("flow", "file_path", "row_limit", "checksum"),
            file_path=f"concat('{CONVERTED_FOLDER}/', {sanitize_name('dataset')}, '.fvecs')",
        )
        return pin(conversions.drop("checksum"))

    def convert(self) -> None:
        """Convert the text files that have no completed conversion.

        The fvecs file is written last, so it also marks the words as committed.
        """
        if not self:
            return
        pending = self._target.unfinished(self._conversions)
        # The parsed lines are as large as the source text, so release them before the build continues.
        with Scratch():
            if pending.rows and (parsed := self._parse(pending)).rows:
                outputs = pending.as_lookup().select("dataset", *OUTPUT_KEYS)
                words = parsed.frame.join(outputs, "dataset")
                self._words.upsert(
                    words.selectExpr(
                        "dataset", "signature", "vec_id AS source_id", "token"
                    )
                )
                write_files(
                    encode(parsed.frame.drop("token"), "fvecs").join(
                        outputs, "dataset"
                    ),
                    self._target.folder,
                )

    def _parse(self, pending: CheckpointedFrame) -> CheckpointedFrame:
        jobs = pending.as_lookup().selectExpr(
            "dataset", "flow", "text_path AS file_path", "row_limit AS max_vectors"
        )
        lines = pin(text.parse_lines(self._downloads.lines(jobs))).frame
        first_lines = text.summarize_first_lines(lines).join(jobs, "file_path")
        shapes = pin(
            text.infer_text_shapes(
                first_lines, headed="flow = 'headed_text'", max_vectors="max_vectors"
            )
        )
        return pin(text.extract_word_vectors(lines, shapes, ["dataset"]))

    def as_sources(self) -> DataFrame:
        """Return the required sources pointing at the converted files, with their file metadata and ``version``."""
        listing = pin(
            FolderStore(self._spark, self._target.folder, [CONVERTED_FOLDER])
            .files()
            .drop("job")
        ).as_lookup()
        sources = self._conversions.frame.drop("text_path").join(
            listing, OUTPUT_KEYS, "left"
        )
        return sources.withColumnRenamed("signature", "version")

    def words(self) -> DataFrame:
        """Return the ``dataset``, ``source_id`` and ``token`` of every converted vector."""
        return self._words.read().join(
            self._conversions.as_lookup(), ["dataset", "signature"], "left_semi"
        )
