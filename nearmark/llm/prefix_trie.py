"""Build a prefix trie over conversations to measure shared prefixes and the tokens saved by deduplicating them.

Nodes are partitioned into shards. Each task indexes the distinct prefix digests of its shard with a minimal perfect
hash, accumulates their counts in flat arrays and aggregates them bottom-up through an array of parent indices.
Two rules keep every shard small, regardless of the shape of the trie:

* A subtree with few conversations is placed in a single shard. The *hot* nodes above it (``is_crowded``) are
  replicated to every shard that receives one of their conversations, and their partial counts are summed. Anything
  that must be counted only once is counted in the shard of the node's minimum ``conv_id``.
* Depths are split into bands. The deeper bands are aggregated first, and their totals propagate to the bands above
  along the path of their minimum ``conv_id``. This takes one extra pass, regardless of the number of bands.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import aggregate, with_columns
from nearmark.llm.joins import attach, salted_join
from nearmark.llm.perfect_hash import ABSENT, PerfectHash
from nearmark.llm.prefixes import build_prefix_paths
from nearmark.runtime import CheckpointedFrame, pin, task_slots

LABEL_COLUMNS = ["node", "parent", "depth", "n_tokens", "conv_id", "parent_conv_id"]
SUBTREE_TOTALS = ("n_leaves", "saved_tokens")
DESCENDANT_AGGREGATES = ("n_children", *SUBTREE_TOTALS)
COUNT_COLUMNS = ("n_convs", "n_ends", *DESCENDANT_AGGREGATES)
NODE_COUNTS_SCHEMA = (
    "node binary, parent binary, depth bigint, n_tokens bigint, conv_id bigint, parent_conv_id bigint, "
    "n_convs bigint, n_ends bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, is_crowded boolean"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning the trie across tasks. They do not affect the results.

    Attributes:
        most_members: A node shared by more conversations than this is treated as hot.
        band_depth: Number of depth levels per band. At most ``most_members * band_depth`` rows must be co-located.
        shard_rows: Approximate number of prefix rows, including duplicates, that a task holds at a time.
    """

    most_members: int = 64
    band_depth: int = 1024
    shard_rows: int = 1 << 17


def _keys(digests: arrow.ArrowColumn) -> np.ndarray:
    return arrow.concat_binary_values(digests).view(np.uint64).reshape(-1, 2)


class _NodeTable:
    """Index of the distinct nodes in one shard. ``nodes`` holds one representative prefix row per hash slot."""

    def __init__(self, prefixes: pa.Table, band_depth: int):
        self._prefixes = prefixes
        node_index = PerfectHash(_keys(prefixes["node"].unique()))
        self._slots = node_index.slots(_keys(prefixes["node"]))
        representative_rows = np.empty(len(node_index), np.int64)
        representative_rows[self._slots] = np.arange(len(prefixes))
        self.nodes = prefixes.take(representative_rows)
        identity_cols = ["depth", "parent", "said"]
        if (
            not self.nodes.select(identity_cols)
            .take(self._slots)
            .equals(prefixes.select(identity_cols))
        ):
            raise ValueError("Two different prefixes have the same digest")
        self._levels = self.nodes["depth"].to_numpy() % band_depth
        self.parents = np.where(
            self._levels > 0, node_index.slots(_keys(self.nodes["parent"])), ABSENT
        )

    def members(self) -> np.ndarray:
        return np.bincount(self._slots)

    def scatter(
        self, column: str, reducer: np.ufunc = np.add, start: int = 0
    ) -> np.ndarray:
        """Aggregate a prefix column per node with ``reducer``, using ``start`` as the initial value."""
        values = np.full(len(self.nodes), start)
        reducer.at(
            values, self._slots, self._prefixes[column].cast(pa.int64()).to_numpy()
        )
        return values

    def among_children(self, mask: np.ndarray) -> np.ndarray:
        """Count the children of each node for which ``mask`` is true."""
        return np.bincount(
            self.parents[mask & (self.parents != ABSENT)], minlength=len(mask)
        )

    def over_subtrees(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, limited to this shard and band."""
        totals = values.copy()
        slots_by_level = np.split(
            np.argsort(self._levels), np.bincount(self._levels).cumsum()[:-1]
        )
        for level_slots in reversed(slots_by_level[1:]):
            np.add.at(totals, self.parents[level_slots], totals[level_slots])
        return totals


def _tally(prefixes: pa.Table, band_depth: int) -> pa.Table:
    """Aggregate one shard's prefixes into nodes. Counts for hot nodes are partial and cover this shard only."""
    table = _NodeTable(prefixes, band_depth)
    nodes = table.nodes
    n_convs = table.members()
    n_ends = table.scatter("is_last")
    local_min_conv_id = table.scatter("conv_id", np.minimum, np.iinfo(np.int64).max)
    min_conv_id = pc.coalesce(nodes["crowd_smallest"], local_min_conv_id).to_numpy()
    is_leaf = pc.coalesce(nodes["crowd_ends"], n_ends == n_convs).to_numpy()
    is_owner_shard = local_min_conv_id == min_conv_id
    node_saved_tokens = (n_convs - is_owner_shard) * nodes["n_tokens"].to_numpy()
    node_counts = arrow.select_and_append(
        nodes,
        ["node", "parent", "depth", "n_tokens"],
        conv_id=min_conv_id,
        parent_conv_id=pa.array(
            min_conv_id[table.parents], mask=table.parents == ABSENT
        ),
        n_convs=n_convs,
        n_ends=n_ends,
        n_children=table.among_children(is_owner_shard) + table.scatter("n_children"),
        n_leaves=table.over_subtrees(
            (is_leaf & is_owner_shard) + table.scatter("n_leaves")
        ),
        saved_tokens=table.over_subtrees(
            node_saved_tokens + table.scatter("saved_tokens")
        ),
        is_crowded=nodes["crowd_smallest"].is_valid().to_numpy(),
    )
    return pa.table(node_counts)


def _assign_shards(paths: CheckpointedFrame, sharding: ShardingConfig) -> DataFrame:
    """Add a ``shard`` column, derived from the first non-hot node on each prefix's path within its band."""
    stats = aggregate(
        paths.frame,
        ["node"],
        n="count(*)",
        crowd_smallest="min(conv_id)",
        crowd_ends="every(is_last)",
    )
    flagged = salted_join(
        paths.frame,
        pin(stats.where(f"n > {sharding.most_members}").drop("n")),
        "node",
        how="left",
    )
    band = f"depth DIV {sharding.band_depth}"
    shard_key = f"min_by(xxhash64(node), IF(crowd_smallest IS NULL, depth, NULL)) OVER (PARTITION BY conv_id, {band})"
    n_shards = max(
        4 * task_slots(paths.frame.sparkSession),
        math.ceil(paths.rows / sharding.shard_rows),
    )
    return with_columns(
        flagged,
        shard=f"pmod(coalesce({shard_key}, xxhash64(conv_id, {band})), {n_shards})",
    )


def _aggregate_nodes(prefixes: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Aggregate each shard, then merge the partial counts of hot nodes."""
    shards = prefixes.groupBy("shard")
    partials = pin(
        shards.applyInArrow(
            lambda shard: _tally(shard, sharding.band_depth), NODE_COUNTS_SCHEMA
        )
    ).frame
    hot_nodes = aggregate(
        partials.where("is_crowded"),
        LABEL_COLUMNS,
        **{name: f"sum({name})" for name in COUNT_COLUMNS},
    )
    return partials.where("NOT is_crowded").drop("is_crowded").unionByName(hot_nodes)


def _aggregate_multi_band_nodes(
    prefixes: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Like :func:`_aggregate_nodes`, but propagate totals from deeper bands to the last prefix of each band."""
    band_depth = sharding.band_depth
    is_band_start = f"depth > 0 AND depth % {band_depth} = 0"
    is_band_end = f"depth % {band_depth} = {band_depth - 1}"
    band_roots = _aggregate_nodes(
        prefixes.where(f"depth >= {band_depth}"), sharding
    ).where(is_band_start)
    child_totals = pin(
        band_roots.selectExpr(
            "conv_id", "depth - 1 AS depth", "1L AS n_children", *SUBTREE_TOTALS
        )
    )
    band_ends = attach(
        prefixes.where(is_band_end).select("conv_id", "depth"),
        child_totals,
        "conv_id",
        "depth",
        how="left",
    )
    bottom_up_window = "OVER (PARTITION BY conv_id ORDER BY depth DESC)"
    totals = pin(
        with_columns(
            band_ends,
            **{name: f"sum({name}) {bottom_up_window}" for name in SUBTREE_TOTALS},
        )
    )
    enriched = attach(
        prefixes.drop(*DESCENDANT_AGGREGATES), totals, "conv_id", "depth", how="left"
    ).fillna(0, DESCENDANT_AGGREGATES)
    nodes = pin(_aggregate_nodes(enriched, sharding)).frame
    parents = pin(
        nodes.where(is_band_end).selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
    )
    linked_band_roots = salted_join(
        nodes.where(is_band_start).drop("parent_conv_id"), parents, "parent"
    )
    return nodes.where(f"NOT ({is_band_start})").unionByName(linked_band_roots)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix. The root, at depth 0, is the empty prefix.

    Attributes:
        nodes: One row per node. ``node`` and ``parent`` are digests, and ``n_tokens`` is the size of the last turn.
            ``n_convs`` conversations start with the prefix, of which ``n_ends`` end there. ``conv_id`` is their minimum
            id; that conversation's turn at ``depth`` is the node's turn. ``parent_conv_id`` is the parent's minimum id.
            Both parent columns are null for the root. ``n_children`` counts direct children, ``n_leaves`` counts the
            leaves of the subtree, and ``saved_tokens`` is the number of tokens saved by storing each turn of the
            subtree once instead of once per conversation.
        paths: One row per conversation prefix, with ``conv_id``, ``depth``, ``node`` and ``is_last``, which is true
            for the complete conversation.
    """

    nodes: DataFrame
    paths: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: str = "length(text)",
        sharding: ShardingConfig = ShardingConfig(),
    ) -> PrefixTrie:
        """Build the trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). Texts are never shuffled.

        ``conv_ids`` may list additional conversations that have no turns and so belong only to the root. ``tokens`` is
        a SQL expression for a turn's size; it must depend only on role and text, and counts code points by default.

        Turns are equal if their full role and text match, with nulls treated as empty strings. Duplicate rows count as
        separate turns. Null turn numbers sort first, and ties are broken by digest. Rows with a null ``conv_id`` are
        dropped and extra columns are ignored. With no conversations, the trie has no nodes, not even a root.
        """
        paths = build_prefix_paths(turns, conv_ids, tokens)
        prefixes = with_columns(
            _assign_shards(paths, sharding),
            **dict.fromkeys(DESCENDANT_AGGREGATES, "0L"),
        )
        if paths.measures["depth"] < sharding.band_depth:
            nodes = _aggregate_nodes(prefixes, sharding)
        else:
            nodes = _aggregate_multi_band_nodes(pin(prefixes).frame, sharding)
        trie_nodes = with_columns(nodes, parent="IF(depth > 0, parent, NULL)")
        return cls(
            trie_nodes, paths.frame.select("conv_id", "depth", "node", "is_last")
        )

    def look_up(
        self,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: str = "length(text)",
    ) -> DataFrame:
        """Find each conversation's longest prefix match in this trie, i.e. what a prefix cache would save.

        Takes the same inputs as :meth:`build`. Returns one row per ``conv_id`` with its ``n_turns`` and ``n_tokens``,
        the ``known_turns`` and ``known_tokens`` of its longest matching prefix, and ``known_from``, the minimum
        ``conv_id`` of the matched node (null if the trie is empty). All depths are matched by digest in a single
        join, which is salted for skewed prefixes.
        """
        query_prefixes = build_prefix_paths(turns, conv_ids, tokens).frame.select(
            "conv_id", "depth", "node", "n_tokens"
        )
        trie_nodes = pin(
            self.nodes.selectExpr("node", "depth", "conv_id AS known_from")
        )
        match_filter = "FILTER (WHERE known_from IS NOT NULL)"
        return aggregate(
            salted_join(query_prefixes, trie_nodes, "node", "depth", how="left"),
            ["conv_id"],
            n_turns="max(depth)",
            n_tokens="sum(n_tokens)",
            known_turns=f"coalesce(max(depth) {match_filter}, 0)",
            known_tokens=f"coalesce(sum(n_tokens) {match_filter}, 0)",
            known_from=f"max_by(known_from, depth) {match_filter}",
        )
