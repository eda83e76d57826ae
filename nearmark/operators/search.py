"""Exact nearest-neighbour search, used to compute all ground truth.

Each task keeps the top ``k`` base rows per query across the blocks it reads, and a single shuffle
on the query key merges those partial lists. Query-base pairs are never materialized as rows. For a
large base, a pilot search over a sample first gives each query a radius shared by all tasks, which
keeps most partial lists short.
"""

from __future__ import annotations

import copy
import functools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.distances import (
    METRICS,
    select_top_k,
    chunks,
    find_candidate_pairs,
    assign_duplicate_group_ids,
    may_have_duplicates,
    row_ranges,
    to_padded_candidates,
)
from nearmark.functions.sql import extend_schema_ddl, with_columns
from nearmark.operators.side_input import (
    BlockTask,
    TaskFactory,
    block_bytes,
    max_scan_tasks,
    map_tiles,
    map_with_broadcast,
)
from nearmark.runtime import broadcast_limit, pin, row_bytes, stored_bytes
from nearmark.sources.slabs import SLAB_COLUMNS, SlabMatrix

DEFAULT_K = 100
QUERY = ("dataset", "query_id")
LISTS_SCHEMA = "neighbor_ids array<bigint>, dists array<double>"
PILOT_SIZE_SETTING = "spark.nearmark.pilotBytes"
DEFAULT_PILOT_BYTES = 4 << 30
LIST_ENTRIES_PER_BATCH = 1 << 17


class _NeighborLists:
    """Running top-k ids and scores for each query, stored as matrices padded with infinite scores."""

    def __init__(self, queries: arrow.ArrowRows, ids: np.ndarray, scores: np.ndarray):
        self.queries = queries
        self.ids = ids
        self.scores = scores

    def merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge one padded candidate list into each of ``rows``, which must be distinct."""
        combined = np.hstack([self.ids[rows], ids]), np.hstack(
            [self.scores[rows], scores]
        )
        self.ids[rows], self.scores[rows] = select_top_k(*combined, self.ids.shape[1])

    def to_batch(self, by: Sequence[str], rows: np.ndarray) -> pa.RecordBatch:
        ids, scores = self.ids[rows], self.scores[rows]
        valid_mask = np.isfinite(scores) & (
            np.arange(ids.shape[1]) < self.queries["k"].to_numpy()[rows, None]
        )
        list_columns = {
            "neighbor_ids": arrow.to_list_array(ids, valid_mask),
            "dists": arrow.to_list_array(scores, valid_mask),
        }
        return arrow.select_and_append(self.queries, [*by, "k"], rows, **list_columns)


def _top_k_candidates(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Return candidate row indices, deduplicated by id and keeping the first ``k`` of any identical vectors."""
    _, rows = np.unique(ids, return_index=True)
    if not may_have_duplicates(vectors, k):
        return rows
    group_ids = assign_duplicate_group_ids(vectors)[rows]
    return rows[np.argsort(group_ids, kind="stable")][
        arrow.positions_in_runs(np.bincount(group_ids)) < k
    ]


def _iter_base_rows(
    block: pa.Table, metric: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and vectors of a block, dropping slab rows that cannot be scored.

    Slabs are decoded in chunks because byte vectors take many times more memory as floats with ids.
    """
    if "data" not in block.column_names:
        yield block["vec_id"].to_numpy(), arrow.to_matrix(block["embedding"])
        return
    for positions, vectors in SlabMatrix(block).in_portions():
        is_scorable = np.isfinite(vectors).all(axis=1) & (
            metric != "cosine" or vectors.any(axis=1)
        )
        yield positions[is_scorable], vectors[is_scorable].astype(
            np.float32, copy=False
        )


class TopKTask(BlockTask):
    """Accumulates each query's top-k base rows across all blocks that a task processes."""

    def __init__(self, queries: pa.Table, by: Sequence[str]):
        self.queries = arrow.to_matrix(queries["embedding"])
        self.k = pc.max(queries["k"]).as_py()
        self._by = by
        self._metric = queries["metric"][0].as_py()
        self._radii = queries["radius"].to_numpy()
        shape = (len(queries), self.k)
        self._best = _NeighborLists(queries, np.full(shape, -1), np.full(shape, np.inf))

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        for ids, vectors in _iter_base_rows(block, self._metric):
            for query_indices, rows in self.meetings(
                block, _top_k_candidates(ids, vectors, self.k)
            ):
                candidates = ids[rows], vectors.take(rows, 0)
                for row_range in row_ranges(len(query_indices), self.queries.shape[1]):
                    self._compare(query_indices[row_range], *candidates)
        return ()

    def _compare(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        bounds = np.minimum(
            self._best.scores[query_indices, -1], self._radii[query_indices]
        )
        for left, right, scores in find_candidate_pairs(
            self.queries.take(query_indices, 0), vectors, self.k, self._metric, bounds
        ):
            self._best.merge(
                *to_padded_candidates(query_indices[left], ids[right], scores, self.k)
            )

    def meetings(
        self, block: pa.Table, rows: np.ndarray
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Return the (query indices, row indices) to compare; by default, all queries with each chunk of ``rows``."""
        return [(np.arange(len(self.queries)), chunk) for chunk in chunks(rows)]

    def finish(self) -> Iterable[pa.RecordBatch]:
        matched = np.flatnonzero(np.isfinite(self._best.scores[:, 0]))
        return (
            self._best.to_batch(self._by, matched[row_range])
            for row_range in row_ranges(len(matched), self.k, LIST_ENTRIES_PER_BATCH)
        )


class _PerMetricTask(BlockTask):
    """Groups queries by metric and searches every block once per metric."""

    def __init__(self, queries: pa.Table, start: TaskFactory):
        self._tasks = [
            start(metric_queries)
            for _, metric_queries in arrow.groups(queries, "metric")
        ]

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        return [batch for task in self._tasks for batch in task.add(block)]

    def finish(self) -> Iterable[pa.RecordBatch]:
        return (batch for task in self._tasks for batch in task.finish())


def _merge_adjacent_lists(partial: pa.RecordBatch, by: Sequence[str]) -> pa.RecordBatch:
    """Merge adjacent lists of the same query pairwise until each run is reduced to one list."""
    width = pc.max(partial["k"]).as_py()
    ids = arrow.to_padded_matrix(partial["neighbor_ids"], width, -1)
    lists = _NeighborLists(
        partial, ids, arrow.to_padded_matrix(partial["dists"], width, np.inf)
    )
    run_starts = np.flatnonzero(arrow.mark_run_starts(partial, by))
    run_offsets = arrow.positions_in_runs(np.diff(run_starts, append=len(partial)))
    for stride in 2 ** np.arange(int(run_offsets.max()).bit_length()):
        source_rows = np.flatnonzero(run_offsets % (2 * stride) == stride)
        lists.merge(
            source_rows - stride, lists.ids[source_rows], lists.scores[source_rows]
        )
    return lists.to_batch(by, run_starts)


def merge_lists(partial: DataFrame, by: Sequence[str] = QUERY) -> DataFrame:
    """Merge any number of sorted lists per query into its top ``k``, in constant memory.

    The input has the columns ``by``, ``k``, ``neighbor_ids`` and ``dists``; the output drops ``k``.
    Ids that appear in several lists are deduplicated.
    """

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            for row_range in row_ranges(
                len(batch), pc.max(batch["k"]).as_py(), LIST_ENTRIES_PER_BATCH
            ):
                merged = _merge_adjacent_lists(
                    pa.concat_batches([*carryover, batch[row_range]]), by
                ).cast(batch.schema)
                yield merged[:-1]
                carryover = [merged[-1:]]
        yield from carryover

    sorted_df = (
        partial.select(*by, "k", "neighbor_ids", "dists")
        .repartition(*by)
        .sortWithinPartitions(*reversed(by))
    )
    return sorted_df.mapInArrow(
        merge_partition, extend_schema_ddl(partial, [*by, "k"], LISTS_SCHEMA)
    ).drop("k")


class SizedQueries:
    """Queries with a size estimate, used to choose between a broadcast and a tiled search.

    If the queries and their ``k``-neighbour lists fit the broadcast limit, they are broadcast and the
    base is scanned without a shuffle. Otherwise, or if ``tiled``, both sides are split into blocks and shuffled.

    Args:
        queries: DataFrame with the ``by`` and ``within`` columns and ``embedding``.
        k: Number of neighbours per query, or None to read it from the ``k`` column.
        metric: 'l2', 'ip' or 'cosine', or None to read it per query from the ``metric`` column.
        within: Join key; a query is only compared with base rows that have the same value.
        by: Non-null key columns that identify a query.
        tiled: Force a tiled search, which is faster for very large query sets.
        radius: SQL expression for the distance beyond which a query's neighbours may be skipped.
        top_k: Factory for the task that searches the blocks.
        carried: Extra query columns to pass to tasks. Those that also exist in the base are passed with
            its rows and used to sort them within a tile.
        base_sizes: ``within`` and the approximate ``row_size`` of each base row, to avoid scanning the vectors.
    """

    def __init__(
        self,
        queries: DataFrame,
        k: int | None = DEFAULT_K,
        metric: str | None = "l2",
        *,
        within: str = "dataset",
        by: Sequence[str] = QUERY,
        tiled: bool = False,
        radius: str = "double('inf')",
        top_k: Callable[[pa.Table, Sequence[str]], TopKTask] = TopKTask,
        carried: Sequence[str] = (),
        base_sizes: DataFrame | None = None,
    ):
        if k is not None and k < 1:
            raise ValueError(f"k must be positive, not {k}")
        if metric is not None and metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
        self._within = within
        self._by = list(by)
        self.tiled = tiled
        self._top_k = top_k
        self._carried = carried
        self._base_sizes = base_sizes
        k_expr = f"int({k or 'k'}) AS k"
        metric_expr = "metric" if metric is None else f"'{metric}' AS metric"
        self.frame = queries.selectExpr(
            *dict.fromkeys([within, *by, *carried, "embedding", k_expr, metric_expr]),
            f"{radius} AS radius",
        )
        self._memory = f"{row_bytes(self.frame)} + 16L * k"
        self.count = self.checksum = self._base_bytes = None
        if not tiled:
            row_hash_expr = f"xxhash64({', '.join(self.frame.columns)})"
            checkpointed = pin(
                self.frame,
                memory=f"sum({self._memory})",
                checksum=f"bit_xor({row_hash_expr})",
            )
            self.frame = checkpointed.frame
            self.count = checkpointed.rows
            self.checksum = checkpointed.measures["checksum"]
            self.tiled = checkpointed.measures["memory"] > broadcast_limit(
                queries.sparkSession
            )

    def searched(self, base: DataFrame) -> DataFrame:
        """Filter ``base`` to the rows whose join key matches at least one query."""
        return base.join(
            pin(self.frame.select(self._within).distinct()).as_lookup(),
            self._within,
            "left_semi",
        )

    def compare(
        self, base: DataFrame, start: TaskFactory, schema: str, sample_every: int = 1
    ) -> DataFrame:
        """Run tasks that compare each query with each matching base row exactly once.

        If ``sample_every`` is greater than 1, at most about ``1 / sample_every`` of the base is used.
        """
        vector_cols = (
            SLAB_COLUMNS if "data" in base.columns else ("vec_id", "embedding")
        )
        carried = [name for name in self._carried if name in base.columns]
        base = base.select(self._within, *carried, *vector_cols)
        if not self.tiled:
            return map_with_broadcast(
                base,
                self.frame,
                start,
                schema,
                self._within,
                self._base_bytes,
                sample_every,
            )
        sizes_df = self._base_sizes
        if sample_every > 1:
            position_col = "first_row" if "data" in base.columns else "vec_id"
            base = base.where(
                f"pmod(xxhash64({position_col}, 'pilot'), {sample_every}) = 0"
            )
            sizes_df = (
                None
                if sizes_df is None
                else with_columns(sizes_df, row_size=f"row_size / {sample_every}")
            )
        return map_tiles(
            base,
            self.frame,
            start,
            schema,
            self._within,
            self._memory,
            sizes_df,
            carried,
        )

    def partial_lists(self, base: DataFrame, sample_every: int = 1) -> DataFrame:
        """Return the per-task neighbour lists, which :func:`merge_lists` reduces to one per query."""
        start = functools.partial(
            _PerMetricTask, start=functools.partial(self._top_k, by=self._by)
        )
        return self.compare(
            base,
            start,
            extend_schema_ddl(self.frame, [*self._by, "k"], LISTS_SCHEMA),
            sample_every,
        )

    def after_pilot(
        self, base: DataFrame, base_bytes: int | None = None
    ) -> SizedQueries:
        """Return a copy prepared for a stored ``base``; pass ``base_bytes`` if Spark cannot estimate its size.

        Without a radius, each of T tasks would shuffle k hits per query. So for a base of at least
        ``spark.nearmark.pilotBytes``, a pilot first searches sqrt(T) tasks' worth of it. A query's k-th distance in
        that sample is an upper bound on the true one, and about k * sqrt(T) rows of the full base fall within it.
        The full search rescans the sampled rows, so its result does not depend on the sample.
        """
        prepared = copy.copy(self)
        prepared._base_bytes = nbytes = base_bytes or stored_bytes(base)
        if nbytes < int(
            base.sparkSession.conf.get(PILOT_SIZE_SETTING, str(DEFAULT_PILOT_BYTES))
        ):
            return prepared
        num_tasks = (
            nbytes // block_bytes(base) if self.tiled else max_scan_tasks(base, nbytes)
        )
        return self.bounded_by(
            merge_lists(
                prepared.partial_lists(base, max(2, math.isqrt(num_tasks))), self._by
            ),
            nbytes,
        )

    def bounded_by(self, lists_df: DataFrame, base_bytes: int) -> SizedQueries:
        """Return a copy for a base of ``base_bytes``, capping each radius at the k-th distance in ``lists_df``."""
        prepared = copy.copy(self)
        prepared._base_bytes = base_bytes
        joined_df = self.frame.join(
            lists_df.select(*self._by, "dists").hint("merge"), self._by, "left"
        )
        prepared.frame = pin(
            with_columns(joined_df, radius="least(radius, get(dists, k - 1))").drop(
                "dists"
            )
        ).frame
        return prepared

    def nearest(self, base: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Return each query's nearest neighbours in ``base``, merged with its ``known`` list from earlier searches."""
        partial, by = self.partial_lists(base), self._by
        if known is not None:
            query_k_df = self.frame.select(*by, "k")
            slice_exprs = ["slice(neighbor_ids, 1, k)", "slice(dists, 1, k)"]
            partial = partial.union(
                known.join(query_k_df.hint("merge"), by).selectExpr(
                    *by, "k", *slice_exprs
                )
            )
        return merge_lists(partial, by)


def nearest_lists(
    base: DataFrame,
    queries: DataFrame,
    k: int | None = DEFAULT_K,
    metric: str | None = "l2",
    **options,
) -> DataFrame:
    """Return each query's ``k`` nearest base rows within its dataset, or all of them if there are fewer.

    Args:
        base: ``dataset``, ``vec_id`` and ``embedding``; duplicate rows count once. Alternatively, slabs
            with a ``dataset`` column, which is much faster for files; their non-finite rows are skipped.
        queries: ``dataset``, ``query_id`` and ``embedding``. On both sides, a dataset's vectors
            must be finite, have the same dimension and, for cosine, be non-zero.
        k, metric, options: See :class:`SizedQueries`.

    Returns:
        ``dataset``, ``query_id``, ``neighbor_ids`` and ``dists``, ordered by (distance, id). The
        distance is the squared Euclidean distance, or the negated inner product or cosine similarity.
        Queries with no matching base rows are omitted.
    """
    return SizedQueries(queries, k, metric, **options).nearest(base)


def explode_neighbors(lists_df: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per neighbour, with a 1-based ``rank``, ``neighbor_id`` and ``dist``."""
    passthrough_cols = [
        name for name in lists_df.columns if name not in ("neighbor_ids", "dists")
    ]
    exploded_df = lists_df.selectExpr(
        *passthrough_cols, "dists", "posexplode(neighbor_ids) AS (place, neighbor_id)"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "place + 1 AS rank", "neighbor_id", "dists[place] AS dist"
    )
