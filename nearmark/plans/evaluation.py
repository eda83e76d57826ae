"""Jobs that score, merge and evaluate the results of other searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearmark.operators import index_sweep, neighbor_lists, pairs
from nearmark.operators.search import DEFAULT_K, nearest_lists
from nearmark.plans.inputs import read_distinct_vectors, read_usable_vectors
from nearmark.runtime import frees_scratch
from nearmark.sources.tables import read_table


def _read_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "candidate_pairs").distinct()


def _score_usable_candidates(spark: SparkSession, tables: str) -> DataFrame:
    return pairs.score_pairs(
        _read_candidates(spark, tables),
        read_usable_vectors(spark, tables, "base"),
        read_usable_vectors(spark, tables, "query"),
    )


@frees_scratch
def squared_l2(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the squared L2 distance of every candidate pair whose query and base rows both exist.

    The distance is null if either vector is empty or non-finite, or if their lengths differ. The
    declared dimension is ignored.
    """
    base = read_table(spark, tables, "base_vectors")
    queries = read_table(spark, tables, "query_vectors")
    return pairs.score_pairs(_read_candidates(spark, tables), base, queries)


@frees_scratch
def rank_neighbors(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """Rerank each query's candidates by exact distance and collect the top ``k`` into one row.

    Pairs with an unusable or unknown vector are dropped; ``n_candidates`` counts the remaining pairs.
    """
    return pairs.rerank(_score_usable_candidates(spark, tables), k)


@frees_scratch
def recall_of_candidates(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Compute the tie-aware recall at ``k`` of each query's candidates.

    A candidate counts as a match if it is no farther than the true ``k``-th neighbor. Queries without
    candidates have recall 0.
    """
    ground_truth = nearest_lists(
        read_usable_vectors(spark, tables, "base"),
        read_distinct_vectors(spark, tables, "query"),
        k,
    )
    return pairs.candidate_recall(_score_usable_candidates(spark, tables), ground_truth)


@frees_scratch
def merge_topk(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """Merge per-shard results into each query's top ``k`` hits, using global ids.

    Padding and hits without a finite distance are ignored. An id returned by overlapping shards is
    deduplicated, keeping the smallest distance.
    """
    return neighbor_lists.top_k_hits(
        neighbor_lists.to_global_hits(read_table(spark, tables, "shard_hits")), k
    )


@frees_scratch
def recall_of_shard_search(
    spark: SparkSession, tables: str, depths: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute the recall of the merged shard results against published ground truth, per suite and depth.

    Recall is micro-averaged over a suite's queries. A query that was never searched counts as having no matches.
    """
    ground_truth = read_table(spark, tables, "neighbor_lists").where(
        "origin = 'published'"
    )
    return neighbor_lists.recall(
        merge_topk(spark, tables, max(depths)), ground_truth, depths
    )


@frees_scratch
def truncate_neighbors(
    spark: SparkSession, tables: str, k: int = DEFAULT_K
) -> DataFrame:
    """Truncate the provided ground-truth lists to ``k`` neighbors, leaving them otherwise unchanged."""
    return neighbor_lists.truncate_lists(read_table(spark, tables, "neighbor_lists"), k)


@frees_scratch
def neighbor_set_match(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each query's published and mirrored lists contain the same ids, regardless of order.

    Duplicates and nulls within a list are ignored. ``same_set`` is null if either list is missing.
    """
    return neighbor_lists.compare_origins(
        read_table(spark, tables, "neighbor_lists"), "published", "mirror"
    )


@frees_scratch
def check_neighbor_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Find provided neighbor lists that are empty, contain invalid or duplicate ids, or are not sorted by distance.

    Returns one row per list and ``finding``; valid lists produce no rows.
    """
    return neighbor_lists.findings(read_table(spark, tables, "neighbor_lists"))


@frees_scratch
def index_parameter_sweep(
    spark: SparkSession,
    tables: str,
    cell_counts: Sequence[int] = (1, 4, 16, 64, 256),
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16, 32),
    k: int = 10,
) -> DataFrame:
    """Measure recall at ``k`` and search cost of inverted-file (IVF) indexes, with one row per dataset and setting.

    Indexes are trained on the full learn sets. ``cost`` is the number of distance computations relative to a full
    scan, ``on_frontier`` marks the settings whose recall no cheaper setting matches (the Pareto frontier), and
    ``impossible`` gives the reason a setting could not be evaluated.
    """
    base, learn = (
        read_usable_vectors(spark, tables, role) for role in ("base", "learn")
    )
    return index_sweep.sweep_index_settings(
        base,
        read_distinct_vectors(spark, tables, "query"),
        learn,
        cell_counts,
        probe_counts,
        k,
    )
