"""Partition base vectors into a tree of approximate k-means cells, so that an exact search can prune most of them.

Each row has a ``cell`` id, which initially identifies its whole dataset. A router holds the centroids of one cell's
children, and oversized children are split recursively. The tree is trained level by level, for all datasets at once,
on a fixed fraction of the rows. Tree quality affects how much a search can prune, never its results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.centroids import cell_members, fit_sample
from nearmark.functions.distances import ScoreEstimates, nearest_centroid, squared_norms
from nearmark.functions.sql import aggregate, extend_schema_ddl, with_columns
from nearmark.operators.side_input import BlockTask, map_with_side_input
from nearmark.runtime import CheckpointedFrame, cpu_bound_task_count, pin

MAX_CHILDREN = 256
MAX_LEVELS = 12
# Multiples of the target cell size: the threshold above which a cell is split, and the minimum size of a child.
LARGEST_CELL, SMALLEST_CELL = 2, 0.25
SAMPLE_ROWS_PER_CELL = 64
ROUTER_SAMPLE_BYTES = 32 << 20
ROUTES_PER_BATCH = 1 << 22
# Much larger than the relative rounding error of any distance involved.
SAFETY_MARGIN = 1e-6

ROOT_CELL_EXPR = "xxhash64(dataset) AS cell"
ROUTERS_SCHEMA = "cell bigint, number int, centroid array<float>"
NULL_CENTROID = "CAST(NULL AS array<float>)"


class _Router:
    """Routes points to the children of one cell by nearest centroid. Ties go to the first child."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("child")
        self.children = rows["child"].to_pylist()
        self._centroids = arrow.to_matrix(rows["centroid"])

    @cached_property
    def _gaps(self) -> np.ndarray:
        centroids = self._centroids.astype(np.float64)
        return np.sqrt([squared_norms(centroids - centroid) for centroid in centroids])

    def holding(self, points: np.ndarray) -> list[np.ndarray]:
        """Return, for each child, the indices of the points assigned to it."""
        return cell_members(
            nearest_centroid(points, self._centroids), len(self.children)
        )

    def reached_by(self, points: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return, for each child, the indices of the points whose (squared) radius may include one of its rows.

        A child's rows lie beyond the hyperplane bisecting its centroid and the point's nearest centroid. With squared
        distances b and a to those centroids, which are g apart, the hyperplane is (b - a) / 2g from the point.
        """
        estimates = ScoreEstimates(points, self._centroids, double=True)
        is_candidate = np.empty((len(self.children), len(points)), bool)
        for rows, tile in estimates.tiles():
            nearest = tile.min(axis=1, keepdims=True)
            radius = radii[rows, None]
            tolerance = SAFETY_MARGIN * (
                np.abs(tile) + np.abs(nearest) + estimates.shift[rows, None] + radius
            )
            is_candidate[:, rows] = (
                tile - nearest
                <= 2 * self._gaps[tile.argmin(axis=1)] * np.sqrt(radius) + tolerance
            ).T
        return [np.flatnonzero(mask) for mask in is_candidate]


class _RoutingTask(BlockTask):
    """Routes the rows of a cell through the given routers and lists each row's destination ``cells``."""

    def __init__(self, branches: pa.Table, columns: list[str], by_radius: bool):
        split_branches = branches.filter(branches["centroid"].is_valid())
        self._routers = {
            parent: _Router(rows)
            for parent, rows in arrow.groups(split_branches, "parent")
        }
        self._columns = columns
        self._by_radius = by_radius
        self._step = max(1, ROUTES_PER_BATCH // (len(branches) if by_radius else 1))

    def _arrivals(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points = arrow.to_matrix(rows["embedding"])
        radii = rows["radius"].to_numpy() if self._by_radius else None
        stack = [(rows["cell"][0].as_py(), np.arange(len(rows)))]
        while stack:
            cell, indices = stack.pop()
            if (router := self._routers.get(cell)) is None:
                yield indices, np.full(len(indices), cell)
                continue
            assignments = (
                router.holding(points[indices])
                if radii is None
                else router.reached_by(points[indices], radii[indices])
            )
            stack += [
                (child, indices[members])
                for child, members in zip(router.children, assignments)
                if len(members)
            ]

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        for start in range(0, len(block), self._step):
            rows = block.slice(start, self._step)
            row_indices, cells = map(np.concatenate, zip(*self._arrivals(rows)))
            offsets = np.r_[0, np.bincount(row_indices).cumsum()].astype(np.int32)
            cell_lists = pa.ListArray.from_arrays(
                offsets, cells[np.argsort(row_indices, kind="stable")]
            )
            yield arrow.select_and_append(rows, self._columns, cells=cell_lists)


def _route_rows(
    rows: DataFrame, branches: CheckpointedFrame, by_radius: bool = False
) -> DataFrame:
    columns = rows.drop("cell").columns
    task_factory = partial(_RoutingTask, columns=columns, by_radius=by_radius)
    routed = map_with_side_input(
        rows,
        branches,
        task_factory,
        extend_schema_ddl(rows, columns, "cells array<bigint>"),
        key="cell",
    )
    return routed.selectExpr("explode(cells) AS cell", *columns)


def _fit_router(sample: pa.Table) -> pa.Table:
    """Fit centroids and keep those assigned at least ``least_share`` of the sample.

    Returns no rows if fewer than two qualify, for example when all vectors are identical.
    """
    points = arrow.to_matrix(sample.sort_by("vec_id")["embedding"])
    centroids = fit_sample(
        points, sample["children"][0].as_py(), tolerance=0.02, iterations=8
    ).astype(np.float32)
    counts = np.bincount(nearest_centroid(points, centroids), minlength=len(centroids))
    is_large_enough = counts >= sample["least_share"][0].as_py() * len(points)
    valid_centroids = centroids[is_large_enough & (is_large_enough.sum() > 1)]
    child_numbers = np.arange(len(valid_centroids), dtype=np.int32)
    return pa.table(
        arrow.labelled(
            sample,
            ["cell"],
            number=child_numbers,
            centroid=arrow.to_list_array(valid_centroids),
        )
    )


def _plan_children(
    sample: DataFrame, rows_per_cell: float, max_children: int
) -> CheckpointedFrame:
    """Return the oversized cells, with the number of ``children`` that splits each evenly in the fewest levels."""
    sizes = aggregate(
        sample,
        ["cell"],
        n="count(*)",
        child_bytes=f"4L * max(size(embedding)) * {SAMPLE_ROWS_PER_CELL}",
    )
    plans = sizes.where(f"n > {LARGEST_CELL * rows_per_cell}D").selectExpr(
        "*",
        f"n / {rows_per_cell}D AS leaves",
        f"greatest(2, least({max_children}, {ROUTER_SAMPLE_BYTES} DIV child_bytes)) AS most",
        "least(most, ceil(pow(leaves, 1 / ceil(log(most, leaves))))) AS children",
        f"{SMALLEST_CELL}D / leaves AS least_share",
    )
    return pin(plans, sample_bytes="sum(children * child_bytes)")


def _fit_routers(sample: DataFrame, plans: CheckpointedFrame) -> DataFrame:
    """Fit each planned cell in a single task, on a subsample whose size is bounded by the number of children."""
    subsample_filter = (
        f"pmod(xxhash64(vec_id, cell), n) < children * {SAMPLE_ROWS_PER_CELL}"
    )
    subsample = (
        sample.join(plans.as_lookup(), "cell")
        .where(subsample_filter)
        .select(*sample.columns, "children", "least_share")
    )
    partitioned = subsample.repartition(
        cpu_bound_task_count(sample.sparkSession, plans.measures["sample_bytes"]),
        "cell",
    )
    return partitioned.groupBy("cell").applyInArrow(_fit_router, ROUTERS_SCHEMA)


@dataclass(frozen=True)
class CellTree:
    """A hierarchical k-means partitioning of any number of datasets.

    Each of the ``tiers`` takes one pass over the rows. A tier is keyed by a row's input ``cell`` and lists branches
    from a ``parent`` to a ``child`` with its ``centroid``; an unsplit cell maps to itself with a null centroid.
    The first tier combines as many levels as can be broadcast together, which is usually all of them.
    """

    tiers: list[CheckpointedFrame]
    depth: int

    @classmethod
    def train(
        cls,
        base: DataFrame,
        roots: CheckpointedFrame,
        cell_rows: int,
        max_children: int = MAX_CHILDREN,
    ) -> CellTree:
        """Split the distinct ``cell`` values of ``roots`` until each leaf has about ``cell_rows`` rows of ``base``.

        The base is scanned once, to sample it. A cell of identical vectors is never split, whatever its size.
        """
        if cell_rows < 1 or max_children < 2:
            raise ValueError(
                f"Cannot make cells of {cell_rows} rows with at most {max_children} children"
            )
        sample_modulus = max(1, cell_rows // SAMPLE_ROWS_PER_CELL)
        sampled_rows = base.select("cell", "vec_id", "embedding").where(
            f"pmod(xxhash64(vec_id, 'sample'), {sample_modulus}) = 0"
        )
        sample = pin(
            sampled_rows.join(roots.as_lookup(), "cell", "left_semi").dropDuplicates(
                ["vec_id", "cell"]
            )
        ).frame
        root_branches = with_columns(
            roots.frame,
            root="cell",
            parent="cell",
            child="cell",
            centroid=NULL_CENTROID,
        )
        levels = [replace(roots, frame=root_branches)]
        while (
            len(levels) <= MAX_LEVELS
            and (
                plans := _plan_children(
                    sample, cell_rows / sample_modulus, max_children
                )
            ).rows
        ):
            cells = levels[-1].frame.selectExpr("root", "child AS cell")
            fitted = cells.join(
                _fit_routers(sample, plans).hint("merge"), "cell", "left"
            )
            branches = with_columns(
                fitted,
                parent="cell",
                child="IF(number IS NULL, cell, xxhash64(cell, number))",
            )
            level = pin(branches.drop("number"), n_new="count(centroid)")
            if not level.measures["n_new"]:
                break
            levels.append(level)
            sample = pin(
                _route_rows(
                    sample, level.where("centroid IS NOT NULL", level.measures["n_new"])
                )
            ).frame
        return cls(cls._in_tiers(levels), len(levels) - 1)

    @staticmethod
    def _in_tiers(levels: list[CheckpointedFrame]) -> list[CheckpointedFrame]:
        top_tier, *remaining = levels
        while remaining:
            keyed_by_root = with_columns(
                remaining[0].frame.where("centroid IS NOT NULL"), cell="root"
            )
            merged = replace(
                top_tier,
                frame=top_tier.frame.unionByName(keyed_by_root),
                nbytes=top_tier.nbytes + remaining[0].nbytes,
            )
            if not merged.is_small:
                break
            top_tier, remaining = merged, remaining[1:]
        return [top_tier, *remaining]

    def file(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its leaf ``cell``. Rows whose root is not in the tree are dropped."""
        for tier in self.tiers:
            rows = _route_rows(rows, tier)
        return rows

    def in_reach(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to its own leaf and every leaf that may hold a row within its squared ``radius``."""
        for tier in self.tiers:
            queries = _route_rows(queries, tier, by_radius=True)
        return queries
