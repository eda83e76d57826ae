"""Tests for dense indexing and seeded sampling, using ID distributions that break naive bucketing."""

import numpy as np
import pytest

from nearmark.operators import file_holdout, ordering
from nearmark.operators.sampling import sample_ids
from nearmark.sources.slabs import decode, encode
from tests.brute_force import drawn
from tests.comparing import assert_same_rows, collect_rows
from tests.making import frame, vectors

SPARSE_IDS = sorted(
    {
        *np.random.default_rng(5).integers(-(2**63), 2**63 - 1, 300).tolist(),
        -(2**63),
        2**63 - 1,
        -1,
        0,
    }
)


def make_ids_df(spark, ids_by_dataset):
    return frame(
        spark,
        "base_vectors",
        [(name, vec_id) for name, ids in ids_by_dataset.items() for vec_id in ids] * 2,
    )


@pytest.mark.parametrize("largest_window", [1 << 20, 100])
def test_index_is_dense_and_ordered_for_any_ids(spark, monkeypatch, largest_window):
    monkeypatch.setattr(ordering, "LARGEST_WINDOW_ROWS", largest_window)
    ids_by_dataset = {
        "scattered": SPARSE_IDS,
        "dense": range(5_000_000_000, 5_000_009_000),
        "one": [4],
    }
    df = make_ids_df(spark, ids_by_dataset).select("dataset", "vec_id")
    index = ordering.DenseIdIndex(df, ["dataset"], "vec_id")
    expected = [
        (name, vec_id, position)
        for name, ids in ids_by_dataset.items()
        for position, vec_id in enumerate(ids)
    ]
    assert_same_rows(index.place(df, "place"), expected)
    assert_same_rows(index.ids("position").drop("total"), expected)


def test_heavily_duplicated_row_is_indexed_once(spark):
    df = spark.range(100_000).selectExpr(
        "'toy' AS dataset", "IF(id < 3, id, 7) AS vec_id"
    )
    index = ordering.DenseIdIndex(df, ["dataset"], "vec_id")
    assert index.thinned(df).count() == 4
    assert_same_rows(
        index.place(df, "place").drop("dataset"), [(0, 0), (1, 1), (2, 2), (7, 3)]
    )


def test_first_rows_per_group_keeps_small_groups_and_rejects_zero_count(spark):
    df = make_ids_df(spark, {"long": [9, 5, 70_000, 2], "short": [1]}).select(
        "dataset", "vec_id"
    )
    assert_same_rows(
        ordering.first_rows_per_group(df, ["dataset"], "vec_id", 2),
        [("long", 2), ("long", 5), ("short", 1)],
    )
    with pytest.raises(ValueError):
        ordering.first_rows_per_group(df, ["dataset"], "vec_id", 0)


@pytest.mark.parametrize("size", [7, 1500])
def test_sample_selects_ids_with_smallest_hashes(spark, size):
    ids_by_dataset = {"scattered": SPARSE_IDS, "dense": range(9000)}
    sample_df = sample_ids(
        make_ids_df(spark, ids_by_dataset), ["dataset"], "vec_id", size, seed=7
    )
    assert_same_rows(
        sample_df,
        [
            (name, vec_id)
            for name, ids in ids_by_dataset.items()
            for vec_id in drawn(ids, size, 7)
        ],
    )


def test_file_holdout_reindexes_across_spans(spark, monkeypatch):
    monkeypatch.setattr(file_holdout, "SPAN_ROWS", 16)
    holdout = file_holdout.FileHoldout(
        spark.sql("SELECT 'toy' AS dataset, 200L AS n_rows, 9L AS n_held"), 200, 9
    )
    slabs_df = encode(
        vectors(spark, "base", np.arange(200)[:, None]).drop("written_at"), "bvecs"
    )
    ids_by_role = {
        "query": drawn(range(200), 9),
        "base": sorted(set(range(200)) - set(drawn(range(200), 9))),
    }
    expected = [
        (role, position, [source_id])
        for role, ids in ids_by_role.items()
        for position, source_id in enumerate(ids)
    ]
    assert_same_rows(decode(holdout.split(slabs_df), ["role"]), expected)
    for role, id_mapping_df in (
        ("query", holdout.query_origins()),
        ("base", holdout.base_origins()),
    ):
        assert sorted(collect_rows(id_mapping_df.drop("dataset"))) == list(
            enumerate(ids_by_role[role])
        )
