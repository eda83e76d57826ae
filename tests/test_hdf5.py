"""Tests for the HDF5 source. A dict of arrays mocks the HDF5 file so that most tests run without h5py."""

import re
import sys
from contextlib import nullcontext

import numpy as np
import pytest

from nearmark import files
from nearmark.sinks import vector_files
from nearmark.sinks.reports import read_report
from nearmark.sinks.vector_files import FORM_SETTING, FORMS, SHARD_SIZE_SETTING
from nearmark.sources import hdf5
from nearmark.storage import Folder
from tests.brute_force import read_file
from tests.comparing import assert_same_rows, collect_rows
from tests.test_commits import verify_dataset_record

TRAIN = np.arange(60, dtype=">f4").reshape(20, 3)
NEIGHBORS = np.array([[4, -1, 2], [0, 1, 3]], "<i4")


@pytest.fixture
def container(monkeypatch):
    arrays = {"train": TRAIN, "neighbors": NEIGHBORS, "test": np.arange(6), "group": {}}
    monkeypatch.setattr(hdf5, "_container", lambda folder, path: nullcontext(arrays))
    monkeypatch.setattr(hdf5, "SLAB_BYTES", 7 * 16)
    return arrays


@pytest.mark.parametrize("form", FORMS)
def test_converts_arrays_to_dataset_folder_without_shuffling_or_materializing_vectors(
    spark, tmp_path, configure, monkeypatch, capsys, container, form
):
    configure({FORM_SETTING: form, SHARD_SIZE_SETTING: 200})
    original_pin = vector_files.pin
    for module in (files, vector_files):
        monkeypatch.setattr(
            module,
            "pin",
            lambda df, **metrics: df.explain("formatted")
            or original_pin(df, **metrics),
        )
    files.convert_hdf5(spark, tmp_path / "toy.hdf5", tmp_path / "toy", k=2)
    assert read_file(tmp_path / "toy/toy_base.fvecs").tolist() == TRAIN.tolist()
    assert (
        read_file(tmp_path / "toy/toy_groundtruth.ivecs").tolist()
        == NEIGHBORS[:, :2].tolist()
    )
    assert collect_rows(read_report(spark, tmp_path, "missing_arrays")) == [
        ("toy", "test")
    ]
    plans = capsys.readouterr().out
    materialized_cols = " ".join(
        re.findall(r"\) (?:Exchange\nInput|AdaptiveSparkPlan\nOutput) (.*)", plans)
    )
    assert (
        "data#" in plans
        and "first_row#" in materialized_cols
        and not re.search("data#|embedding#|cells#", materialized_cols)
    )


def test_downcasts_other_dtypes_and_removes_output_of_deleted_array(
    spark, tmp_path, container
):
    container["neighbors"] = np.array([[2.9, -0.9, np.nan, 2.0**31, -(2.0**31)]])
    container["test"] = np.array([[0.1, 1e300, 3]])
    files.convert_hdf5(spark, tmp_path / "toy.hdf5", tmp_path / "toy")
    assert read_file(tmp_path / "toy/toy_groundtruth.ivecs").tolist() == [
        [2, 0, -1, -1, -(2**31)]
    ]
    assert read_file(tmp_path / "toy/toy_query.fvecs").tolist() == [
        [np.float32(0.1), np.inf, 3]
    ]
    del container["neighbors"]
    files.convert_hdf5(spark, tmp_path / "toy.hdf5", tmp_path / "toy")
    file_names = sorted(path.name for path in tmp_path.glob("toy/*vecs"))
    assert (
        verify_dataset_record(tmp_path / "toy")
        == file_names
        == ["toy_base.fvecs", "toy_query.fvecs"]
    )


def test_reads_single_array_as_dataframe(spark, tmp_path, container):
    assert_same_rows(
        files.read_hdf5(spark, tmp_path / "toy.hdf5"), list(enumerate(TRAIN.tolist()))
    )
    with pytest.raises(ValueError, match="two-dimensional array 'test'"):
        files.read_hdf5(spark, tmp_path / "toy.hdf5", "test")


def test_row_ranges_align_with_chunk_boundaries(spark, container):
    arrays_df = spark.sql(
        "SELECT 'fvecs' AS layout, 3L AS dim, 15L AS n_rows, explode(array(1L, 3L, 9L)) AS chunk_rows"
    )
    starts_df = hdf5.plan_row_ranges(
        arrays_df.selectExpr("*", "chunk_rows AS chunk")
    ).select("chunk", "first_row")
    assert_same_rows(
        starts_df,
        [
            (chunk, row)
            for chunk, step in [(1, 7), (3, 6), (9, 7)]
            for row in range(0, 15, step)
        ],
    )


def test_converts_real_file_with_chunking_and_compression(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    with h5py.File(tmp_path / "toy.hdf5", "w") as file:
        file.create_dataset("train", data=TRAIN, chunks=(6, 2), compression="gzip")
        file["test"], file["neighbors"] = TRAIN[:2], NEIGHBORS
    files.convert_hdf5(spark, tmp_path / "toy.hdf5", tmp_path / "toy")
    written = [
        read_file(tmp_path / "toy" / name).tolist()
        for name in verify_dataset_record(tmp_path / "toy")
    ]
    assert written == [TRAIN.tolist(), NEIGHBORS.tolist(), TRAIN[:2].tolist()]


def test_missing_h5py_raises_descriptive_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "h5py", None)
    with pytest.raises(ImportError, match="needs h5py"), hdf5._container(
        Folder("file:/data"), "toy.hdf5"
    ):
        pass
