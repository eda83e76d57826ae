"""Compute and verify whole-file checksums by combining partial checksums of the byte ranges each task reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.checksums import finalize_crc
from nearmark.functions.sql import aggregate, first_matching_label
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sources.folders import FolderStore
from nearmark.sources.store import FileStore


def with_checksums(store: FileStore, files: CheckpointedFrame) -> DataFrame:
    """Add each file's ``crc32``. ``files`` must have a unique ``file_path`` and its ``file_bytes``."""
    partial_crcs = store.checksum_shares(files.frame.select("file_path", "file_bytes"))
    combined_crcs = files.as_lookup(
        aggregate(partial_crcs, ["file_path"], shares="bit_xor(share)")
    )
    joined = files.frame.join(combined_crcs, "file_path", "left")
    return joined.select(
        *files.frame.columns, finalize_crc("shares", "file_bytes").alias("crc32")
    )


def verify_checksums(store: FolderStore, expected: CheckpointedFrame) -> DataFrame:
    """Check stored files against the expected ``file_bytes`` and ``crc32`` of each unique ``file_path``.

    Adds a ``finding`` of 'missing', 'wrong_size', 'wrong_checksum' or 'ok', and the ``stored_signature`` of
    completely written files. Files of the expected size are read in full.
    """
    stored_files = store.look_up(expected.frame).selectExpr(
        "file_path", "file_bytes AS stored_bytes", "signature AS stored_signature"
    )
    with_sizes = pin(
        expected.frame.join(expected.as_lookup(stored_files), "file_path", "left")
    )
    checksums = with_checksums(
        store,
        pin(
            with_sizes.frame.where("file_bytes = stored_bytes").select(
                "file_path", "file_bytes"
            )
        ),
    )
    joined = with_sizes.frame.join(
        with_sizes.as_lookup(checksums.selectExpr("file_path", "crc32 AS stored_crc")),
        "file_path",
        "left",
    )
    checks = {
        "missing": "stored_bytes IS NULL",
        "wrong_size": "stored_bytes != file_bytes",
        "wrong_checksum": "NOT stored_crc <=> crc32",
    }
    return joined.selectExpr(
        *expected.frame.columns,
        "stored_signature",
        first_matching_label(checks, "'ok'") + " AS finding",
    )
