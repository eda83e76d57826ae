"""Statistics of query-to-base distances: boundary ties and query hardness.

Inputs must be usable vectors with unique ids. Pairs are aggregated within tasks and never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.distances import (
    chunks,
    find_candidate_pairs,
    assign_duplicate_group_ids,
    squared_norms,
)
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.operators.search import DEFAULT_K, QUERY, SizedQueries
from nearmark.operators.side_input import BlockTask


class _SmallestDistancesTask(BlockTask):
    """Counts the base rows at each of a query's ``k`` smallest distinct distances.

    Also emits a summary row per query, with a null ``dist``, holding the total base row count and sum of distances.
    """

    SCHEMA = "dataset string, query_id bigint, dist double, n bigint, dist_sum double"

    def __init__(self, queries: pa.Table):
        self._queries = queries
        self._vectors = arrow.to_matrix(queries["embedding"])
        self._k = queries["k"][0].as_py()
        self._bounds = np.full(len(queries), np.inf)
        self._tally = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self._n_rows = 0
        self._dist_sums = np.zeros(len(queries))

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        for vectors in chunks(arrow.to_matrix(block["embedding"])):
            _, unique_indices, counts = np.unique(
                assign_duplicate_group_ids(vectors),
                return_index=True,
                return_counts=True,
            )
            pairs = find_candidate_pairs(
                self._vectors,
                vectors.take(unique_indices, 0),
                self._k,
                bounds=self._bounds,
            )
            self._count(
                [
                    (query_rows, dists, counts[base_rows])
                    for query_rows, base_rows, dists in pairs
                ]
            )
            # Derive the sum of squared distances from the chunk's centroid and scatter to avoid computing all pairs.
            centroid = vectors.mean(axis=0, dtype=np.float64)
            scatter = squared_norms(vectors - centroid).sum()
            self._dist_sums += (
                len(vectors) * squared_norms(self._vectors - centroid) + scatter
            )
            self._n_rows += len(vectors)
        return ()

    def _count(
        self, candidates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        rows, dists, counts = map(np.concatenate, zip(self._tally, *candidates))
        order = np.lexsort((dists, rows))
        group_starts = np.flatnonzero(
            (np.diff(rows[order], prepend=-1) != 0)
            | (np.diff(dists[order], prepend=-1) != 0)
        )
        rows = rows[order[group_starts]]
        dists = dists[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        ranks = arrow.positions_in_runs(np.bincount(rows))
        self._bounds[rows[ranks == self._k - 1]] = dists[ranks == self._k - 1]
        self._tally = tuple(column[ranks < self._k] for column in (rows, dists, counts))

    def finish(self) -> Iterator[pa.RecordBatch]:
        (rows, dists, counts), n_queries = self._tally, len(self._vectors)
        yield arrow.select_and_append(
            self._queries,
            QUERY,
            rows,
            dist=dists,
            n=counts,
            dist_sum=np.zeros(len(rows)),
        )
        totals = {
            "dist": pa.nulls(n_queries, pa.float64()),
            "n": np.full(n_queries, self._n_rows),
            "dist_sum": self._dist_sums,
        }
        yield arrow.select_and_append(self._queries, QUERY, **totals)


def smallest_distances(base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's smallest distances, with the number of base rows at (``n``) and below (``n_closer``) each.

    The counts are complete up to the ``dist`` of the ``k``-th base row that differs from the query.
    ``mean_dist`` is the query's mean distance to the whole base.
    """
    partial_counts = SizedQueries(queries, k + 1).compare(
        base, _SmallestDistancesTask, _SmallestDistancesTask.SCHEMA
    )
    top_ranked = with_columns(
        partial_counts, place=f"dense_rank() {over(QUERY, 'dist NULLS FIRST')}"
    ).where(f"place <= {k + 2}")
    counts = with_columns(
        aggregate(top_ranked, [*QUERY, "dist"], n="sum(n)", dist_sum="sum(dist_sum)"),
        mean_dist=f"first(dist_sum / n) {over(QUERY, 'dist NULLS FIRST')}",
        n_closer=f"sum(IF(dist IS NULL, 0, n)) {over(QUERY, 'dist NULLS FIRST')} - n",
    )
    return counts.where("dist IS NOT NULL").drop("dist_sum")


def count_boundary_ties(
    base: DataFrame, queries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return each query's ``k``-th distance and the number of base rows closer than it and tied with it."""
    boundaries = aggregate(
        smallest_distances(base, queries, k).where(f"n_closer < {k}"),
        QUERY,
        kth_dist="max(dist)",
        n_closer="max(n_closer)",
        n_tied="max_by(n, dist)",
    )
    return boundaries.selectExpr(
        *QUERY,
        f"int(least({k}, n_closer + n_tied)) AS k",
        "kth_dist",
        "n_closer",
        "n_tied",
        f"n_closer + n_tied > {k} AS ambiguous",
    )


def compute_query_hardness(
    base: DataFrame, queries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Compute relative contrast, and the local intrinsic dimension from the ``k`` smallest positive distances."""
    zero_dist_count_expr = f"sum(IF(dist = 0, n, 0)) {over(QUERY)}"
    neighbor_counts = with_columns(
        smallest_distances(base, queries, k),
        taken=f"IF(dist = 0, 0, greatest(0, least(n, {k} + {zero_dist_count_expr} - n_closer)))",
    )
    return aggregate(
        with_columns(
            neighbor_counts, radius=f"max(IF(taken > 0, dist, NULL)) {over(QUERY)}"
        ),
        QUERY,
        nearest_dist="min(dist)",
        mean_dist="first(mean_dist)",
        contrast="sqrt(try_divide(first(mean_dist), min(dist)))",
        lid="try_divide(2 * sum(taken), sum(IF(taken > 0, taken * ln(radius / dist), NULL)))",
    )
