"""Merge, truncate, compare, validate and score externally generated neighbour lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nearmark.functions.sql import (
    aggregate,
    all_matching_labels,
    collect_sorted_list,
    over,
    with_columns,
)
from nearmark.functions.vectors import INFINITY
from nearmark.operators.search import DEFAULT_K

QUERY_KEYS = ["suite", "query_id"]
LIST_KEYS = [*QUERY_KEYS, "origin"]

# Maps a shard's hits to global ids, dropping padding and hits without a finite distance.
GLOBAL_HITS_EXPR = f"""transform(filter(hits, hit -> hit.local_id >= 0 AND abs(hit.dist) < {INFINITY}),
                            hit -> struct(hit.dist AS dist, shard_offset + hit.local_id AS neighbor_id))"""


def to_global_hits(shard_hits: DataFrame) -> DataFrame:
    """Return one row per valid shard hit, with its global ``neighbor_id`` and its ``dist``."""
    return shard_hits.selectExpr(*QUERY_KEYS, f"inline({GLOBAL_HITS_EXPR})")


def top_k_hits(hits: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank each query's ``k`` nearest ids, keeping the smallest distance for duplicate ids."""
    deduplicated = aggregate(hits, [*QUERY_KEYS, "neighbor_id"], dist="min(dist)")
    ranked = with_columns(
        deduplicated, rank=f"row_number() {over(QUERY_KEYS[::-1], 'dist, neighbor_id')}"
    )
    return ranked.where(f"rank <= {k}").select(
        *QUERY_KEYS, "rank", "neighbor_id", "dist"
    )


def truncate_lists(lists: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Deduplicate lists by key, keep the first ``k`` entries of each unchanged, and count the dropped ids."""
    truncated = lists.selectExpr(
        *LIST_KEYS,
        f"slice(neighbor_ids, 1, {k}) AS neighbor_ids",
        f"slice(dists, 1, {k}) AS dists",
        f"greatest(array_size(neighbor_ids) - {k}, 0) AS n_dropped",
    )
    return truncated.dropDuplicates(LIST_KEYS)


def compare_origins(lists: DataFrame, left: str, right: str) -> DataFrame:
    """Compare the sets of neighbour ids from two origins for each query."""
    id_sets = with_columns(
        lists.where(f"origin IN ('{left}', '{right}')"),
        ids="array_except(neighbor_ids, array(NULL))",
    )
    pivoted = aggregate(
        id_sets,
        QUERY_KEYS,
        left_ids=f"any_value(ids) FILTER (WHERE origin = '{left}')",
        right_ids=f"any_value(ids) FILTER (WHERE origin = '{right}')",
    )
    return with_columns(
        pivoted,
        n_common="coalesce(array_size(array_intersect(left_ids, right_ids)), 0)",
    ).selectExpr(
        *QUERY_KEYS,
        "array_size(left_ids) + array_size(right_ids) = 2 * n_common AS same_set",
        "n_common",
        f"coalesce(array_size(left_ids), 0) - n_common AS n_only_{left}",
        f"coalesce(array_size(right_ids), 0) - n_common AS n_only_{right}",
    )


def findings(lists: DataFrame) -> DataFrame:
    """Return one row for each validation check that a list fails."""
    bad_distance_expr = (
        f"exists(dists, dist -> dist IS NULL OR dist < 0 OR dist >= {INFINITY})"
    )
    checks = {
        "no_ids": "coalesce(array_size(neighbor_ids), 0) = 0",
        "null_id": "exists(neighbor_ids, id -> id IS NULL)",
        "negative_id": "array_min(neighbor_ids) < 0",
        "repeated_id": "array_size(array_distinct(real_ids)) < array_size(real_ids)",
        "length_mismatch": "array_size(neighbor_ids) != array_size(dists)",
        "bad_distance": "has_bad_distance",
        "not_ascending": "NOT has_bad_distance AND dists != sort_array(dists)",
    }
    prepared = with_columns(
        lists,
        real_ids="filter(neighbor_ids, id -> id >= 0)",
        has_bad_distance=bad_distance_expr,
    )
    return prepared.selectExpr(
        *LIST_KEYS, f"explode({all_matching_labels(checks)}) AS finding"
    ).distinct()


def recall(
    results: DataFrame, ground_truth: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute recall@k per suite and ``k``: the fraction of the true top ``k`` in the ranked results' top ``k``."""
    result_lists = aggregate(
        results, QUERY_KEYS, answer=collect_sorted_list("neighbor_id", "rank")
    )
    expected = truncate_lists(ground_truth, max(k_values)).select(
        *QUERY_KEYS, "neighbor_ids"
    )
    lists_by_k = expected.join(result_lists, QUERY_KEYS, "left").selectExpr(
        "*", f"explode(array({', '.join(map(str, k_values))})) AS k"
    )
    counts = aggregate(
        with_columns(
            lists_by_k,
            wanted="array_distinct(filter(slice(neighbor_ids, 1, k), id -> id >= 0))",
        ),
        ["suite", "k"],
        n_queries="count_if(array_size(wanted) > 0)",
        n_wanted="coalesce(sum(array_size(wanted)), 0)",
        n_found="coalesce(sum(array_size(array_intersect(wanted, slice(answer, 1, k)))), 0)",
    )
    return with_columns(counts, recall="try_divide(n_found, n_wanted)")
