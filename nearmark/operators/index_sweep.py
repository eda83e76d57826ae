"""Evaluate recall against cost for inverted-file (IVF) indexes over a grid of settings.

A neighbour is found if and only if the query probes its cell. One exact search and one
cell assignment of the base per index are therefore enough to score all probe counts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.distances import nearest_centroid, top_k_centroids
from nearmark.functions.sql import aggregate, first_matching_label, over, with_columns
from nearmark.operators.cleaning import deduplicate_vectors
from nearmark.operators.clustering import train_codebooks
from nearmark.operators.search import QUERY, nearest_lists
from nearmark.operators.side_input import BlockTask, map_with_side_input
from nearmark.runtime import CheckpointedFrame, pin

INDEX_KEYS = ["dataset", "n_cells"]
TOLERANCE = 0.02


def train_indexes(
    base: DataFrame, learn: DataFrame, cell_counts: Sequence[int]
) -> CheckpointedFrame:
    """Train the centroids of each index on the full learn set, or on the full base if the dataset has no learn set.

    An index is omitted if there are fewer distinct training vectors than cells.
    """
    learn_datasets = pin(learn.select("dataset").distinct())
    training_rows = learn.unionByName(
        base.join(learn_datasets.as_lookup(), "dataset", "left_anti")
    )
    codebooks = train_codebooks(
        pin(deduplicate_vectors(training_rows)).frame,
        list(map(str, set(cell_counts))),
        tolerance=TOLERANCE,
    ).frame
    with_counts = with_columns(
        codebooks, n_found=f"count(*) {over(['dataset', 'n_codes'])}"
    )
    complete_codebooks = with_counts.where("n_found = n_codes")
    return pin(
        complete_codebooks.selectExpr(
            "dataset", "n_codes AS n_cells", "code AS cell", "centroid"
        )
    )


class _BaseIndexTask(BlockTask):
    def __init__(self, centroids: pa.Table):
        sorted_centroids = centroids.sort_by(
            [("n_cells", "ascending"), ("cell", "ascending")]
        )
        self._indexes = [
            arrow.to_matrix(rows["centroid"])
            for _, rows in arrow.groups(sorted_centroids, "n_cells")
        ]


class _AssignCellsTask(_BaseIndexTask):
    SCHEMA = "dataset string, vec_id bigint, n_cells array<int>, cell array<int>"

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        vectors = arrow.to_matrix(block["embedding"])
        cells = np.column_stack(
            [nearest_centroid(vectors, centroids) for centroids in self._indexes]
        )
        cell_counts = np.broadcast_to(
            np.array([len(centroids) for centroids in self._indexes], np.int32),
            cells.shape,
        )
        return [
            arrow.select_and_append(
                block,
                ["dataset", "vec_id"],
                n_cells=arrow.to_list_array(cell_counts),
                cell=arrow.to_list_array(cells),
            )
        ]


class _ProbeCellsTask(_BaseIndexTask):
    SCHEMA = "dataset string, query_id bigint, route array<int>"

    def add(self, block: pa.Table) -> Iterator[pa.RecordBatch]:
        for centroids in self._indexes:
            probe_order = top_k_centroids(
                arrow.to_matrix(block["embedding"]), centroids, len(centroids)
            )
            yield arrow.select_and_append(
                block, QUERY, route=arrow.to_list_array(probe_order)
            )


def _compute_probe_order(
    base: DataFrame, queries: DataFrame, indexes: CheckpointedFrame, k: int
) -> DataFrame:
    """Rank all cells in probe order per index and query, with their ``n_rows`` and true neighbour count ``n_hits``."""
    raw_assignments = map_with_side_input(
        base.select("dataset", "vec_id", "embedding"),
        indexes,
        _AssignCellsTask,
        _AssignCellsTask.SCHEMA,
    )
    assignments = pin(deduplicate_vectors(raw_assignments)).frame
    explode_cells_expr = "inline(arrays_zip(n_cells, cell))"
    cell_sizes = aggregate(
        assignments.selectExpr("dataset", explode_cells_expr),
        [*INDEX_KEYS, "cell"],
        n_rows="count(*)",
    )
    ground_truth = pin(
        nearest_lists(base, queries, k).selectExpr(
            *QUERY, "explode(neighbor_ids) AS vec_id"
        )
    )
    neighbor_cells = assignments.join(
        ground_truth.as_lookup(), ["dataset", "vec_id"]
    ).selectExpr(*QUERY, explode_cells_expr)
    hits = aggregate(
        neighbor_cells, [*INDEX_KEYS, "cell", "query_id"], n_hits="count(*)"
    )
    probe_orders = map_with_side_input(
        queries.select(*QUERY, "embedding"),
        indexes,
        _ProbeCellsTask,
        _ProbeCellsTask.SCHEMA,
    )
    return (
        probe_orders.selectExpr(
            *QUERY, "size(route) AS n_cells", "posexplode(route) AS (visit, cell)"
        )
        .join(indexes.as_lookup(cell_sizes), [*INDEX_KEYS, "cell"], "left")
        .join(hits.hint("merge"), [*INDEX_KEYS, "cell", "query_id"], "left")
    )


def _explode_counts_sql(counts: Sequence[int]) -> str:
    return f"explode(array({', '.join(map(str, sorted(set(counts))))}))"


def _score_indexes(
    base: DataFrame,
    queries: DataFrame,
    indexes: CheckpointedFrame,
    probe_counts: Sequence[int],
    k: int,
) -> DataFrame:
    """Score each index at every probe count that does not exceed its number of cells.

    ``recall`` is the fraction of the true top ``k`` found, ``distances_per_query`` counts centroids and
    scanned rows, ``cost`` is that count relative to a full scan, and ``on_frontier`` marks a dataset's
    Pareto-optimal settings, whose recall no cheaper setting matches.
    """
    probes = _compute_probe_order(base, queries, indexes, k)
    probe_totals = aggregate(
        probes,
        [*INDEX_KEYS, "visit"],
        n_queries="count(*)",
        n_rows="sum(n_rows)",
        n_hits="sum(n_hits)",
    )
    settings = probe_totals.selectExpr(
        "*", f"{_explode_counts_sql(probe_counts)} AS n_probes"
    )
    scores = aggregate(
        settings.where("n_probes <= n_cells"),
        [*INDEX_KEYS, "n_probes", "n_queries"],
        recall="coalesce(sum(n_hits) FILTER (WHERE visit < n_probes), 0) / sum(n_hits)",
        distances_per_query="n_cells + coalesce(sum(n_rows) FILTER (WHERE visit < n_probes), 0) / n_queries",
        n_base="sum(n_rows) DIV n_queries",
    )
    cost_window = "distances_per_query, recall DESC, n_cells, n_probes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return scores.where("n_base > 0").selectExpr(
        *INDEX_KEYS,
        "n_probes",
        "n_queries",
        "recall",
        "distances_per_query",
        "distances_per_query / n_base AS cost",
        f"recall > coalesce(max(recall) {over(['dataset'], cost_window)}, -1) AS on_frontier",
    )


def sweep_index_settings(
    base: DataFrame,
    queries: DataFrame,
    learn: DataFrame,
    cell_counts: Sequence[int],
    probe_counts: Sequence[int],
    k: int,
) -> DataFrame:
    """Score every setting for each dataset with base rows and queries, or report why it is ``impossible``."""
    if min(*cell_counts, *probe_counts) < 1:
        raise ValueError("The numbers of cells and of probes must be positive")
    scores = _score_indexes(
        base, queries, train_indexes(base, learn, cell_counts), probe_counts, k
    )
    datasets = (
        base.select("dataset")
        .distinct()
        .join(queries.select("dataset").distinct(), "dataset")
    )
    settings = with_columns(
        with_columns(datasets, n_cells=_explode_counts_sql(cell_counts)),
        n_probes=_explode_counts_sql(probe_counts),
    )
    reasons = {
        "more_probes_than_cells": "n_probes > n_cells",
        "fewer_training_vectors_than_cells": "n_queries IS NULL",
    }
    scored = settings.join(scores.hint("merge"), [*INDEX_KEYS, "n_probes"], "left")
    return with_columns(scored, impossible=first_matching_label(reasons))
