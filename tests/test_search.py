"""Tests for exact and approximate nearest neighbor search on synthetic data."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from nearmark.operators import search, side_input
from nearmark.operators.pruned_search import PrunedSearch, pruned_lists
from nearmark.operators.search import (
    PILOT_SIZE_SETTING,
    SizedQueries,
    nearest_lists,
    explode_neighbors,
)
from nearmark.operators.side_input import BLOCK_SIZE_SETTING
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from tests.brute_force import neighbors
from tests.comparing import assert_same_rows
from tests.making import vectors

PLANE_POINTS = [(0, 0), (1, 0), (0, 2), (3, 0), (3, 4), (-1, 0)]


def collect_neighbor_ids(neighbors_df):
    return [row.neighbor_ids for row in neighbors_df.orderBy("query_id").collect()]


def test_ties_break_by_smaller_id_and_lists_are_capped_at_base_size(spark):
    neighbors_df = nearest_lists(
        vectors(spark, "base", PLANE_POINTS),
        vectors(spark, "query", [(0, 0), (3, 3), (1, 0)]),
        k=8,
    )
    assert collect_neighbor_ids(neighbors_df) == [
        [0, 1, 5, 2, 3, 4],
        [4, 3, 2, 1, 0, 5],
        [1, 0, 3, 5, 2, 4],
    ]


def test_returns_smallest_ids_when_all_rows_tie(spark):
    base_df = vectors(spark, "base", np.arange(300)[:, None])
    neighbors_df = nearest_lists(
        base_df.coalesce(1), vectors(spark, "query", [[0]] + [[1]] * 9), 3, "ip"
    )
    assert collect_neighbor_ids(neighbors_df) == [[0, 1, 2]] + [[299, 298, 297]] * 9


def test_inner_product_ranks_by_descending_score(spark):
    neighbors_df = nearest_lists(
        vectors(spark, "base", PLANE_POINTS), vectors(spark, "query", [(1, 0)]), 3, "ip"
    )
    assert collect_neighbor_ids(neighbors_df) == [[3, 4, 1]]


@pytest.mark.parametrize("tiled", [False, True])
def test_result_is_independent_of_base_and_query_partitioning(spark, configure, tiled):
    configure(
        {BLOCK_SIZE_SETTING: 9000, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    rng = np.random.default_rng(2)
    points = 10000 + rng.integers(0, 4, (900, 3)) / 8
    points[::3] = 10000
    base_df = vectors(spark, "base", points)
    neighbors_df = nearest_lists(
        base_df.union(base_df).repartition(7),
        vectors(spark, "query", points[:60]),
        25,
        tiled=tiled,
    )
    assert_same_rows(
        explode_neighbors(neighbors_df).drop("dataset"),
        list(neighbors(points, points[:60], 25)),
    )


def test_incremental_search_matches_full_search_with_overlapping_rows(spark):
    points = np.random.default_rng(3).integers(0, 5, (200, 4))
    base_df = vectors(spark, "base", points)
    queries = SizedQueries(vectors(spark, "query", points[:5]), 20)
    merged_df = queries.nearest(
        base_df.where("vec_id >= 80"),
        known=queries.nearest(base_df.where("vec_id < 120")),
    )
    assert_same_rows(
        explode_neighbors(merged_df).drop("dataset"),
        list(neighbors(points, points[:5], 20)),
    )


@pytest.mark.parametrize("settings", [{"k": 0}, {"metric": "manhattan"}])
def test_invalid_settings_are_rejected(spark, settings):
    with pytest.raises(ValueError):
        SizedQueries(vectors(spark, "query", PLANE_POINTS), **settings)


def make_point_cloud(kind, size):
    """Generate points around a few low-dimensional clusters, or Gaussian noise that an index cannot prune."""
    rng = np.random.default_rng(4)
    if kind == "noise":
        return rng.normal(size=(size, 40)).astype(np.float32)
    latent = (
        rng.normal(size=(size, 4))
        + 4 * rng.normal(size=(6, 4))[rng.integers(0, 6, size)]
    )
    return (latent @ rng.normal(size=(4, 16))).astype(np.float32)


def test_pruned_search_is_exact_with_ties_far_from_origin_and_cells_smaller_than_k(
    spark,
):
    lattice = 10000 + np.random.default_rng(5).integers(0, 7, (1500, 3))
    datasets = {
        "clusters": make_point_cloud("clusters", 1500),
        "noise": make_point_cloud("noise", 700),
        "lattice": lattice,
        "few": lattice[:310],
    }
    base_df, queries_df = (
        reduce(
            DataFrame.union,
            [
                vectors(spark, role, points[row_slice], name)
                for name, points in datasets.items()
            ],
        )
        for role, row_slice in (("base", slice(300, None)), ("query", slice(300)))
    )
    expected = [
        (name, *row)
        for name, points in datasets.items()
        for row in neighbors(points[300:], points[:300], 30)
    ]
    assert_same_rows(
        explode_neighbors(pruned_lists(base_df, queries_df, 30, cell_rows=40)), expected
    )


def test_pruned_search_splits_cells_recursively_and_skips_most_pairs(spark):
    points = make_point_cloud("clusters", 20_300)
    base_df = vectors(spark, "base", points[300:]).coalesce(4)
    queries_df = vectors(spark, "query", points[:300]).coalesce(1)
    pruned_search = PrunedSearch(base_df, queries_df, 5, cell_rows=64, most_children=8)
    assert_same_rows(
        explode_neighbors(pruned_search.lists()).drop("dataset"),
        list(neighbors(points[300:], points[:300], 5)),
    )
    cost = pruned_search.cost().first()
    assert pruned_search.tree.depth >= 3 and len(pruned_search.tree.tiers) == 1
    assert cost.n_cells > 8 * 8 and cost.largest_cell <= 2 * 64
    assert (
        cost.all_pairs == 20_000 * 300 and cost.pairs_compared < 0.03 * cost.all_pairs
    )


def test_tree_above_broadcast_limit_is_exact_with_identical_vectors_and_duplicate_rows(
    spark, configure
):
    configure({BROADCAST_LIMIT_SETTING: 700})
    points = make_point_cloud("clusters", 3000)
    points[::3] = 0
    base_df = vectors(spark, "base", points).coalesce(2)
    query_points = np.vstack([points[:40], points[:5] + 1000])
    queries_df = vectors(spark, "query", query_points).coalesce(1)
    pruned_search = PrunedSearch(
        base_df.union(base_df), queries_df, 9, cell_rows=200, most_children=6
    )
    assert len(pruned_search.tree.tiers) > 1
    assert_same_rows(
        explode_neighbors(pruned_search.lists()).drop("dataset"),
        list(neighbors(points, query_points, 9)),
    )


@pytest.mark.parametrize("tiled", [False, True])
def test_shuffled_hits_scale_with_sqrt_of_task_count_after_pilot_search(
    spark, configure, monkeypatch, tiled
):
    configure({PILOT_SIZE_SETTING: 0, BLOCK_SIZE_SETTING: 20_000})
    monkeypatch.setattr(side_input, "TASKS_PER_SLOT", 0)
    monkeypatch.setattr(side_input, "LARGEST_TASK_BYTES", 20_000)
    points = np.random.default_rng(7).integers(0, 60, (36 * 400, 4))
    original_merge = search.merge_lists
    hit_counts = {}

    def count_hits_and_merge(partial_df, by):
        checkpointed_df = partial_df.checkpoint()
        hit_counts[num_tasks] = (
            hit_counts.get(num_tasks, 0)
            + checkpointed_df.selectExpr("sum(size(dists))").first()[0]
        )
        return original_merge(checkpointed_df, by)

    monkeypatch.setattr(search, "merge_lists", count_hits_and_merge)
    queries = SizedQueries(
        vectors(spark, "query", points[:30]).coalesce(1), 10, tiled=tiled
    )
    for num_tasks in (4, 36):
        base_df = vectors(spark, "base", points[: 400 * num_tasks]).repartition(
            num_tasks, "vec_id"
        )
        neighbors_df = queries.after_pilot(base_df, 20_000 * num_tasks).nearest(base_df)
        assert_same_rows(
            explode_neighbors(neighbors_df).drop("dataset"),
            list(neighbors(points[: 400 * num_tasks], points[:30], 10)),
        )
    assert hit_counts[36] < 4 * hit_counts[4] and hit_counts[36] < 0.4 * 36 * 30 * 10
