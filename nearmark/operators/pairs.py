"""Operators over explicit lists of base ids, such as the candidates from an approximate search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, first_matching_label, over, with_columns
from nearmark.functions.vectors import is_finite, squared_l2
from nearmark.operators.cleaning import deduplicate_vectors
from nearmark.operators.search import DEFAULT_K, QUERY
from nearmark.runtime import pin

VECTOR_KEYS = ["vec_id", "dataset"]


def select_by_ids(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``vectors`` whose ``dataset`` and ``vec_id`` occur in ``ids``."""
    return deduplicate_vectors(
        vectors.join(ids.select(*VECTOR_KEYS).distinct(), VECTOR_KEYS, "left_semi")
    ).select(*vectors.columns)


def exclude_by_ids(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``vectors`` that :func:`select_by_ids` does not select."""
    return deduplicate_vectors(
        vectors.join(ids.select(*VECTOR_KEYS).distinct(), VECTOR_KEYS, "left_anti")
    ).select(*vectors.columns)


def score_pairs(pairs: DataFrame, base: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the squared distance ``dist`` to each pair whose query and base row exist.

    The distance is null unless both vectors are finite and have the same dimension. The referenced
    base vectors are sort-merge joined to the pairs on id, and the queries are broadcast if small enough.
    """
    finite_embedding_expr = f"IF({is_finite('embedding')}, embedding, NULL)"
    base_vectors = select_by_ids(base, pairs).selectExpr(
        *VECTOR_KEYS, f"{finite_embedding_expr} AS base_vector"
    )
    query_vectors = pin(
        deduplicate_vectors(queries, "query_id").selectExpr(
            *QUERY, f"{finite_embedding_expr} AS query_vector"
        )
    )
    joined = pairs.join(base_vectors.hint("merge"), VECTOR_KEYS).join(
        query_vectors.as_lookup(), list(QUERY)
    )
    dist_expr = f"IF(array_size(query_vector) = array_size(base_vector), {squared_l2('query_vector', 'base_vector')}, NULL)"
    return joined.selectExpr(*pairs.columns, f"{dist_expr} AS dist")


def rerank(scored_pairs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Collect each query's ``k`` nearest candidates into arrays, and count all its candidates.

    Spark limits every partition to the top ``k`` rows per query before the shuffle, so a query
    with very many candidates does not skew it.
    """
    scored_pairs = pin(scored_pairs).frame
    top_k = with_columns(
        scored_pairs, place=f"row_number() {over(QUERY, 'dist, vec_id')}"
    ).where(f"place <= {k}")
    neighbor_lists = aggregate(
        top_k, QUERY, hits="sort_array(collect_list(struct(dist, vec_id)))"
    )
    counts = aggregate(scored_pairs, QUERY, n_candidates="count(*)")
    return neighbor_lists.join(counts.hint("merge"), list(QUERY)).selectExpr(
        *QUERY, "n_candidates", "hits.vec_id AS neighbor_ids", "hits.dist AS dists"
    )


def candidate_recall(scored_pairs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute the recall of each query's candidates, counting ties with the k-th true neighbour as hits."""
    kth_dists = pin(
        ground_truth.selectExpr(
            *QUERY, "size(dists) AS k", "element_at(dists, -1) AS kth_dist"
        )
    )
    flagged = scored_pairs.join(kth_dists.as_lookup(), list(QUERY)).selectExpr(
        *QUERY, "k", "dist <= kth_dist AS is_good"
    )
    counts = aggregate(
        flagged.union(kth_dists.frame.selectExpr(*QUERY, "k", "NULL")),
        [*QUERY, "k"],
        n_candidates="count(is_good)",
        n_found="int(least(count_if(is_good), k))",
    )
    return counts.selectExpr(*QUERY, "n_candidates", "n_found", "n_found / k AS recall")


def classify_ids(pairs: DataFrame, base: DataFrame) -> DataFrame:
    """Count each dataset's distinct pairs by id category: null, negative, valid, too big or in an id gap."""
    candidates = (
        pairs.select("dataset", "query_id", "vec_id")
        .distinct()
        .selectExpr(*VECTOR_KEYS, "1 AS n", "false AS in_base")
    )
    ids = aggregate(
        candidates.union(base.selectExpr(*VECTOR_KEYS, "0", "true")),
        VECTOR_KEYS,
        n="sum(n)",
        in_base="bool_or(in_base)",
    )
    max_ids = aggregate(base, ["dataset"], last_id="max(vec_id)")
    conditions = {
        "null": "vec_id IS NULL",
        "negative": "vec_id < 0",
        "valid": "in_base",
        "too_big": "last_id IS NULL OR vec_id > last_id",
        "in_gap": "true",
    }
    referenced_ids = ids.where("n > 0").join(
        pin(max_ids).as_lookup(), "dataset", "left"
    )
    classified = with_columns(referenced_ids, kind=first_matching_label(conditions))
    count_exprs = {
        f"n_{kind}": f"sum(IF(kind = '{kind}', n, 0))" for kind in conditions
    }
    return aggregate(
        classified,
        ["dataset"],
        n_pairs="sum(n)",
        **count_exprs,
        min_id="min(vec_id)",
        max_id="max(vec_id)",
    )
