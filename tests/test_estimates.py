"""Tests for distance quantiles and metric identification on adversarial datasets."""

import numpy as np

from nearmark.plans import profiles, validation
from tests import laws
from tests.brute_force import Tables, top_k_rows, file_bytes
from tests.comparing import collect_rows
from tests.making import make_stored_file_rows, write_tables


def test_quantiles_of_tied_and_concentrated_distances(spark, tmp_path):
    rng = np.random.default_rng(13)
    points = rng.normal(size=(1500, 5)).astype(np.float32)
    datasets = {
        "atoms": (
            np.where(np.arange(1500)[:, None] % 3 > 0, points[0], points),
            points[:2],
        ),
        "far": (points, 1e6 + points[:3]),
        "lattice": (
            10000 + rng.integers(0, 3, (1500, 5)) / 8,
            np.full((4, 5), 10000.125),
        ),
        "zeros": (np.zeros((600, 5)), np.zeros((2, 5))),
    }
    base_rows, query_rows = (
        [
            (name, *row)
            for name, matrices in datasets.items()
            for row in enumerate(matrices[i].tolist())
        ]
        for i in (0, 1)
    )
    tables_dir = write_tables(
        tmp_path,
        vector_sets=[(name, 5, "float32") for name in datasets],
        base_vectors=base_rows,
        query_vectors=query_rows,
    )
    laws.distance_quantiles(
        Tables(tables_dir), collect_rows(profiles.distance_quantiles(spark, tables_dir))
    )


def test_identifies_ground_truth_metric_or_reports_none(spark, tmp_path):
    rng = np.random.default_rng(14)
    points = (rng.normal(size=(330, 6)) * rng.uniform(0.1, 5, (330, 1))).astype(
        np.float32
    )
    unit_vectors = (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32)
    contents = {}
    for name, (rows, metric) in {
        "product": (points, "ip"),
        "unit": (unit_vectors, "cosine"),
        "arbitrary": (points, None),
    }.items():
        ground_truth = [
            sorted(top_k_rows(rows[30:], query, 5, metric)) if metric else range(5)
            for query in rows[:30]
        ]
        matrices = {
            "base.fvecs": rows[30:],
            "query.fvecs": rows[:30],
            "groundtruth.ivecs": ground_truth,
        }
        contents |= {
            f"datasets/{name}/x_{suffix}": file_bytes(matrix, suffix[-5:])
            for suffix, matrix in matrices.items()
        }
    results = validation.identify_ground_truth_metric(
        spark, write_tables(tmp_path, **make_stored_file_rows(contents))
    ).collect()
    assert {row.dataset: row.verdict for row in results} == {
        "product": "ip",
        "unit": "l2",
        "arbitrary": "none",
    }
    assert sorted(row.dataset for row in results if row.is_best) == [
        "product",
        "unit",
        "unit",
        "unit",
    ]
    assert {row.n_queries for row in results} == {30}
