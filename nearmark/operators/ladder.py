"""Compute ground truth for nested prefix subsets of the base, at the cost of one search of the whole base.

Each segment between subset boundaries is searched once, and its neighbours are reused for every subset
that contains it. The base is searched in place with its original ids; only the neighbours are mapped to positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.ordering import DenseIdIndex
from nearmark.operators.search import QUERY, nearest_lists, explode_neighbors
from nearmark.runtime import pin

SUBSET_KEYS = ["dataset", "subset_size"]
# Segment r (the 1-based ``rung`` column) covers positions [SUBSET_BOUNDARIES[r - 1], SUBSET_BOUNDARIES[r]).
SUBSET_BOUNDARIES = (0, *(10**exponent for exponent in range(2, 19)))


def _neighbors_by_subset(
    base: DataFrame, queries: DataFrame, id_positions: DataFrame, k: int
) -> DataFrame:
    boundary_ids = aggregate(
        id_positions.where(f"position IN {SUBSET_BOUNDARIES}"),
        ["dataset"],
        first_ids="collect_list(vec_id)",
    )
    boundary_lookup = pin(boundary_ids).as_lookup()
    inputs = (
        with_columns(
            base.join(boundary_lookup, "dataset"),
            rung="size(filter(first_ids, id -> id <= vec_id))",
        ),
        queries.join(boundary_lookup, "dataset").selectExpr(
            "*", "explode(sequence(1, size(first_ids))) AS rung"
        ),
    )
    keyed_inputs = (
        with_columns(df, stretch="concat(rung, ':', dataset)") for df in inputs
    )
    return explode_neighbors(
        nearest_lists(*keyed_inputs, k, within="stretch", by=[*QUERY, "rung"])
    )


def nearest_lists_by_subset(base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's nearest neighbours, as positions, in the first 100, 1,000, ... rows and the full base."""
    id_positions = DenseIdIndex(base, ["dataset"], "vec_id").ids("position")
    neighbors = pin(
        _neighbors_by_subset(base, queries, id_positions, k).withColumnRenamed(
            "neighbor_id", "vec_id"
        )
    )
    subset_sizes_expr = f"filter(array{SUBSET_BOUNDARIES}, (size, place) -> place >= rung AND size < total)"
    candidates = id_positions.join(
        neighbors.as_lookup(), ["vec_id", "dataset"]
    ).selectExpr(
        "*", f"explode(array_append({subset_sizes_expr}, total)) AS subset_size"
    )
    top_k_expr = f"slice(sort_array(collect_list(struct(dist, position))), 1, {k})"
    lists = aggregate(candidates, [*SUBSET_KEYS, "query_id"], best=top_k_expr)
    return lists.selectExpr(
        *SUBSET_KEYS, "query_id", "best.position AS neighbor_ids", "best.dist AS dists"
    )
