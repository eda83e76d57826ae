"""Tests for the CLI commands, run against plain files in a local directory."""

import json
import os

import numpy as np
import pytest

from nearmark.cli import main
from tests.brute_force import drawn, file_bytes, neighbors, read_file
from tests.making import write_file

pytestmark = pytest.mark.usefixtures("interpreted")

POINTS = np.random.default_rng(8).integers(0, 200, (40, 4))


def run(*args):
    return main([str(arg) for arg in args])


def test_convert_holdout_verify_and_refresh(spark, tmp_path, capsys):
    source_path = write_file(tmp_path / "download", file_bytes(POINTS, "fbin"))
    corpus_path = tmp_path / "all.bvecs"
    base_path, query_path, gt_path = (
        tmp_path / f"sets/toy/toy_{name}"
        for name in ("base.bvecs", "query.bvecs", "groundtruth.ivecs")
    )
    assert run("convert", source_path, corpus_path, "--layout", "fbin") == 0
    assert (
        run(
            "holdout",
            corpus_path,
            base_path,
            query_path,
            "--count",
            5,
            "--truth",
            gt_path,
            "-k",
            3,
        )
        == 0
    )
    assert read_file(query_path).tolist() == POINTS[drawn(range(40), 5)].tolist()
    expected_ids = [
        vec_id
        for _, _, vec_id, _ in neighbors(read_file(base_path), read_file(query_path), 3)
    ]
    assert read_file(gt_path).ravel().tolist() == expected_ids

    # Simulate an incorrect, stale ground truth file.
    write_file(gt_path, file_bytes([[0, 1, 2]] * 5, "ivecs"))
    os.utime(gt_path, (1, 1))
    assert run("verify", tmp_path / "sets", "--audit") == 1
    assert "gt_mismatch" in capsys.readouterr().out
    assert run("refresh", tmp_path / "sets", "-k", 3) == 0
    assert read_file(gt_path).ravel().tolist() == expected_ids
    assert run("verify", tmp_path / "sets") == 0


def test_build_from_plain_files(spark, tmp_path, capsys):
    write_file(tmp_path / "downloads/all.fvecs", file_bytes(POINTS, "fvecs"))
    write_file(
        tmp_path / "downloads/wörter [1]+.vec",
        "\n".join(
            ["40 4", *(f"w {' '.join(map(str, row))}" for row in POINTS)]
        ).encode(),
    )
    recipes = [
        {
            "dataset": "binary",
            "flow": "corpus",
            "base_path": "all.fvecs",
            "num_queries": 5,
        },
        {
            "dataset": "text",
            "flow": "headed_text",
            "base_path": "wörter [1]+.vec",
            "num_queries": 5,
        },
        {"dataset": "absent", "flow": "corpus", "base_path": "absent.fvecs"},
    ]
    recipes_path = write_file(
        tmp_path / "recipes.jsonl", "\n".join(map(json.dumps, recipes)).encode()
    )
    assert (
        run(
            "build",
            tmp_path / "downloads",
            tmp_path / "sets",
            "--recipes",
            recipes_path,
        )
        == 1
    )
    assert capsys.readouterr().out.count("built") == 2
    ground_truths = [
        read_file(tmp_path / f"sets/{name}/{name}_groundtruth.ivecs").tolist()
        for name in ("binary", "text")
    ]
    assert ground_truths[0] == ground_truths[1] and len(ground_truths[0]) == 5


def test_release_and_verify_checksums(spark, tmp_path, capsys):
    write_file(tmp_path / "sets/toy/toy_base.fvecs", file_bytes(POINTS, "fvecs"))
    assert run("checksums", tmp_path / "sets") == 1
    assert (
        run("release", tmp_path / "sets", tmp_path / "public")
        == run("checksums", tmp_path / "public")
        == 0
    )
    # Simulate corruption that leaves the file size unchanged.
    write_file(
        tmp_path / "public/toy/toy_base.fvecs", file_bytes(POINTS[::-1], "fvecs")
    )
    assert (
        run("checksums", tmp_path / "public") == 1
        and "wrong_checksum" in capsys.readouterr().out
    )


def test_inspect_shows_shape_and_first_rows(spark, tmp_path, capsys):
    assert (
        run(
            "inspect",
            write_file(tmp_path / "a.fvecs", file_bytes([[0.03125, -2]], "fvecs")),
            "--rows",
            1,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "float32" in stdout and "[0.0312, -2.0000]" in stdout


def test_run_saves_job_result(spark, tables, tmp_path):
    assert (
        run(
            "run",
            "plans.validation.check_shapes",
            tables,
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert "verdict" in spark.read.parquet(str(tmp_path / "result")).columns


def test_empty_catalog_and_missing_file_fail(spark, tmp_path):
    assert run("verify", tmp_path) == 1
    assert run("convert", tmp_path / "absent.fbin", tmp_path / "out.fvecs") == 2


def test_verify_accepts_catalog_and_saves_all_rows(spark, tmp_path):
    write_file(tmp_path / "sets/vectors.fbin", file_bytes(POINTS, "fbin"))
    write_file(tmp_path / "sets/idx", file_bytes([[39]] * 40, "ibin"))
    paths = {
        "base_path": "vectors.fbin",
        "query_path": "vectors.fbin",
        "gt_path": "idx",
    }
    catalog_path = write_file(
        tmp_path / "catalog.jsonl",
        "\n".join(
            json.dumps({"dataset": f"d{n}", **paths}) for n in range(250)
        ).encode(),
    )
    assert (
        run(
            "verify",
            tmp_path / "sets",
            "--catalog",
            catalog_path,
            "--save",
            tmp_path / "result",
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .where("status = 'OK' AND n_base = 40")
        .count()
        == 250
    )
