"""Exact k-NN search for large query sets, pruning the cells that cannot contain a neighbour.

Each query first searches its own leaf of a :class:`~nearmark.operators.cells.CellTree` to get a search radius. It then
traverses the tree again, into every child whose boundary is within that radius, and searches the other leaves it reaches.
This prunes most comparisons on clustered data, and none on random noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.cells import MAX_CHILDREN, ROOT_CELL_EXPR, CellTree
from nearmark.operators.search import DEFAULT_K, QUERY, SizedQueries, merge_lists
from nearmark.runtime import frees_scratch, pin, row_bytes

ROWS_PER_CELL = 1 << 14
# With fewer queries, partitioning the base costs more than the comparisons it saves.
MIN_QUERIES_FOR_PRUNING = 150_000
# Fallback radius for a query whose own cell has fewer than k rows. Exceeds any distance between float32 vectors.
UNBOUNDED_DISTANCE = 1e200


class PrunedSearch:
    """A Euclidean search in which neither side is broadcast; see :func:`~nearmark.operators.search.nearest_lists`."""

    def __init__(
        self,
        base: DataFrame,
        queries: DataFrame,
        k: int = DEFAULT_K,
        cell_rows: int = ROWS_PER_CELL,
        most_children: int = MAX_CHILDREN,
    ):
        self._k = k
        base = base.selectExpr(ROOT_CELL_EXPR, "vec_id", "embedding")
        queries = queries.selectExpr(ROOT_CELL_EXPR, *QUERY, "embedding")
        self.tree = CellTree.train(
            base, pin(queries.select("cell").distinct()), cell_rows, most_children
        )
        self._members = pin(self.tree.file(base.selectExpr("*", "cell AS root"))).frame
        self._at_home = pin(self.tree.file(queries)).frame
        size_exprs = {
            "n_rows": "count(*)",
            "row_size": f"sum({row_bytes(self._members)})",
        }
        self._cells = pin(aggregate(self._members, ["root", "cell"], **size_exprs))
        self._near = pin(self._asking(self._at_home).nearest(self._members)).frame
        radii = self._near.selectExpr(*QUERY, f"get(dists, {k - 1}) AS radius").hint(
            "merge"
        )
        root_queries = self._at_home.selectExpr(
            ROOT_CELL_EXPR, *QUERY, "embedding", "cell AS home"
        )
        queries_with_radius = root_queries.join(radii, list(QUERY), "left").fillna(
            {"radius": UNBOUNDED_DISTANCE}
        )
        self._visitors = self.tree.in_reach(pin(queries_with_radius).frame).where(
            "cell != home"
        )

    def _asking(self, queries: DataFrame, **options: str) -> SizedQueries:
        cell_sizes = self._cells.frame.select("cell", "row_size")
        return SizedQueries(
            queries,
            self._k,
            within="cell",
            tiled=True,
            base_sizes=cell_sizes,
            **options,
        )

    def lists(self) -> DataFrame:
        """Return each query's exact ``neighbor_ids`` and ``dists``."""
        other_cell_lists = self._asking(self._visitors, radius="radius").partial_lists(
            self._members
        )
        return merge_lists(
            other_cell_lists.unionByName(self._near.selectExpr("*", f"{self._k} AS k"))
        )

    def cost(self) -> DataFrame:
        """Return per-``dataset`` metrics: ``n_cells``, ``largest_cell`` size, and ``pairs_compared`` out of ``all_pairs``."""
        own_cell_probes = self._at_home.selectExpr("dataset", "cell", "1 AS is_home")
        probes = with_columns(
            own_cell_probes.union(self._visitors.selectExpr("dataset", "cell", "0")),
            root="xxhash64(dataset)",
        )
        probe_counts = aggregate(
            probes,
            ["root", "cell", "dataset"],
            n_visits="count(*)",
            n_queries="sum(is_home)",
        )
        totals = aggregate(
            self._cells.frame.join(probe_counts, ["root", "cell"], "full"),
            ["root"],
            dataset="max(dataset)",
            n_cells="count(n_rows)",
            largest_cell="max(n_rows)",
            pairs_compared="coalesce(sum(double(n_visits) * n_rows), 0)",
            all_pairs="double(sum(n_queries)) * sum(n_rows)",
        )
        return totals.where("n_cells > 0").drop("root")


@frees_scratch
def pruned_lists(
    base: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    cell_rows: int = ROWS_PER_CELL,
) -> DataFrame:
    """Run a :class:`PrunedSearch` and checkpoint the result, so that its copy of the base can be freed immediately."""
    return pin(PrunedSearch(base, queries, k, cell_rows).lists()).frame


def nearest_lists_at_scale(
    base: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    base_sizes: DataFrame | None = None,
) -> DataFrame:
    """Find exact neighbours for a query set that grows with the data, using tiled search or, for large sets, pruning."""
    queries = pin(queries.select(*QUERY, "embedding"))
    if queries.rows < MIN_QUERIES_FOR_PRUNING:
        return (
            SizedQueries(queries.frame, k, tiled=True, base_sizes=base_sizes)
            .after_pilot(base)
            .nearest(base)
        )
    return pruned_lists(base, queries.frame, k)
