"""Tests for byte-range checksums and storage failures during writes. All corruption is simulated."""

import json
import os
import zlib
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearmark import files
from nearmark.functions.checksums import CRC_PERIOD, shift_crcs
from nearmark.sinks import vector_files
from nearmark.sinks.vector_files import FORM_SETTING, FORMS, SHARD_SIZE_SETTING
from tests.brute_force import read_file_bytes, file_bytes
from tests.making import vectors

ROWS = np.arange(300).reshape(100, 3)


@given(st.binary(max_size=3000), st.lists(st.integers(0, 3000), max_size=6))
def test_partial_crcs_combine_to_file_checksum_for_any_split(content, split_offsets):
    bounds = [
        0,
        *sorted(min(offset, len(content)) for offset in split_offsets),
        len(content),
    ]
    crcs = np.array([zlib.crc32(content[start:end]) for start, end in pairwise(bounds)])
    combined = np.bitwise_xor.reduce(
        shift_crcs(crcs, -np.array(bounds[1:])), keepdims=True
    )
    assert shift_crcs(combined, np.array([len(content)])).tolist() == [
        zlib.crc32(content)
    ]


def test_shift_crcs_handles_large_offsets():
    head, tail = b"123456789", bytes(20_000_000)
    assert zlib.crc32(head) == 3421780262
    shifted = shift_crcs(
        np.array([3421780262] * 2),
        np.array([len(tail), len(tail) + 2**25 * CRC_PERIOD]),
    )
    assert (shifted ^ zlib.crc32(tail)).tolist() == [zlib.crc32(head + tail)] * 2


@pytest.fixture(params=FORMS)
def form(request, configure):
    configure(
        {
            FORM_SETTING: request.param,
            SHARD_SIZE_SETTING: 400,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    return request.param


def test_manifest_contains_whole_file_checksum(spark, tmp_path, form):
    files.write_vectors(vectors(spark, "base", ROWS), tmp_path / "out.fvecs")
    manifest_path = tmp_path / (
        "out.fvecs/_MANIFEST" if form == "shards" else ".out.fvecs.manifest"
    )
    assert json.loads(manifest_path.read_text())["crc32"] == zlib.crc32(
        file_bytes(ROWS, "fvecs")
    )


def zero_the_first_record(path):
    with open(path, "r+b") as stream:
        stream.write(bytes(16))


def cut_the_last_byte(path):
    os.truncate(path, os.path.getsize(path) - 1)


@pytest.mark.parametrize(
    "damage", [zero_the_first_record, cut_the_last_byte, os.remove]
)
def test_rejects_corrupt_staged_file_and_preserves_existing_file(
    spark, tmp_path, form, monkeypatch, damage
):
    target = tmp_path / "out.fvecs"
    original_read_checksums = vector_files.read_checksums

    def corrupt_then_read_checksums(ranges, folder):
        staged_df = ranges.checkpoint()
        damage(staged_df.where("first_row = 0").first().part_path)
        return original_read_checksums(staged_df, folder)

    files.write_vectors(vectors(spark, "base", ROWS), target)
    monkeypatch.setattr(vector_files, "read_checksums", corrupt_then_read_checksums)
    with pytest.raises(OSError, match="out.fvecs is refused"):
        files.write_vectors(vectors(spark, "base", ROWS + 1), target)
    assert read_file_bytes(target) == file_bytes(ROWS, "fvecs") and not list(
        tmp_path.glob(".staging*")
    )
