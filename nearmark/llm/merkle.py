"""Merkle manifest of a dataset: a single root that commits to every row, and a short inclusion proof for each row.

Each source has a tree over its rows in id order, and a top-level tree combines the sources' subroots. Only every
``stride``-th level is stored. To generate proofs, the internal nodes of each aligned subtree between two stored levels
are recomputed from its stored descendants, emitted as siblings and discarded. Digests are SHA-256 in lower-case
hexadecimal, and a node is the digest of its children's digests concatenated as text.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from nearmark.functions.sql import aggregate, first_matching_label, with_columns
from nearmark.llm.joins import attach
from nearmark.llm.ranking import rank_within_group
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.storage import Folder

DIGEST_CHARS = 64
NODE_COLUMNS = ["tree", "height", "position", "digest"]
SUBTREE_KEYS = ["tree", "subtree"]
EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class TreeShape:
    """Configuration of a manifest's Merkle tree.

    Attributes:
        fanout: Number of consecutive nodes that share a parent. The last sibling group of a level may be smaller,
            down to a single node.
        stride: Interval between stored levels. A task recomputes ``fanout ** stride`` nodes at a time.
            Digests and proofs do not depend on it.
        fields: Columns hashed into each leaf.
    """

    fanout: int = 16
    stride: int = 3
    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1:
            raise ValueError(
                f"A tree needs a fanout of at least 2 and a stride of at least 1, unlike {self}"
            )

    @property
    def span(self) -> int:
        """The number of stored nodes under each node of the next stored level."""
        return self.fanout**self.stride

    def leaf(self) -> str:
        """Return SQL for a row's leaf digest. Each field is encoded as '<byte length>:<text>', or '-' if null."""
        encoded_fields = (
            f"coalesce(octet_length(string(`{name}`)) || ':' || string(`{name}`), '-')"
            for name in self.fields
        )
        return f"sha2(concat({', '.join(encoded_fields)}), 256)"

    def height(self, n_leaves: str) -> str:
        """Return SQL for the number of levels above the leaves of a tree."""
        capacities = (self.fanout**level for level in range(63))
        return " + ".join(
            f"int({n_leaves} > {capacity}L)"
            for capacity in capacities
            if capacity < 2**63
        )


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that computes the root from a leaf and the siblings before and after it at each level."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def verify_proofs(
    df: DataFrame, root: str | None, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Check each row's ``proof`` against a trusted ``root`` and return ``doc_id`` and ``verified``.

    Intended for recipients of the data: it needs no manifest and no shuffle. Each proof step must contain only
    complete digests, and fewer of them than the fanout. Otherwise a committed text that contains the digest of a
    forged row could be passed off as that row's parent. Every row is checked, including duplicates. Verification
    fails if the proof is null or contains a null, or if ``root`` is None.
    """
    sides = ("step.before", "step.after")
    has_valid_digests = " AND ".join(
        f"length({side}) % {DIGEST_CHARS} = 0 AND {side} NOT RLIKE '[^0-9a-f]'"
        for side in sides
    )
    is_valid_step = f"{has_valid_digests} AND length(step.before || step.after) < {DIGEST_CHARS * shape.fanout}"
    is_verified = expr(f"forall(proof, step -> {is_valid_step})") & (
        expr(root_from_proof(shape.leaf(), "proof")) == lit(root)
    )
    return df.select("doc_id", coalesce(is_verified, lit(False)).alias("verified"))


def _step(digests: str, index: str, level: int) -> str:
    """Return SQL for the proof step at ``level`` of node ``index`` in concatenated ``digests``; empty from the root up."""
    start = f"{DIGEST_CHARS} * int({index})"
    siblings = f"struct(left({digests}, {start}) AS before, substring({digests}, {start} + {DIGEST_CHARS + 1}) AS after)"
    return f"IF(height > {level}, array({siblings}), {EMPTY_PROOF})"


def _recompute_levels(nodes: DataFrame, level: int, shape: TreeShape) -> DataFrame:
    """Recompute from the stored ``nodes`` at ``level`` up to the next stored level, shuffling once by aligned subtree.

    Returns one row per sibling group (``run``): its concatenated digests as ``members``, the ``proof`` from its parent
    up to the root of the ``subtree``, and that root's ``digest``. The root of a shorter tree is propagated unchanged.
    """
    keyed_nodes = with_columns(
        nodes, subtree=f"position DIV {shape.span}", run=f"position DIV {shape.fanout}"
    )
    members = "listagg(digest) WITHIN GROUP (ORDER BY position)"
    runs = aggregate(
        keyed_nodes.repartition(*SUBTREE_KEYS),
        [*SUBTREE_KEYS, "run", "height"],
        members=members,
    )
    runs = with_columns(
        runs,
        digest=f"IF(height > {level}, sha2(members, 256), members)",
        proof=EMPTY_PROOF,
    )
    for level_offset in range(1, shape.stride):
        runs_per_node = shape.fanout ** (level_offset - 1)
        window = f"""OVER (PARTITION BY tree, subtree, run DIV {runs_per_node * shape.fanout} ORDER BY run
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
        sibling_digests = f"array_join(collect_list(IF(run % {runs_per_node} = 0, digest, NULL)) {window}, '')"
        runs = with_columns(
            with_columns(runs, peers=sibling_digests),
            proof=f"concat(proof, {_step('peers', f'run DIV {runs_per_node} % {shape.fanout}', level + level_offset)})",
            digest=f"IF(height > {level + level_offset}, sha2(peers, 256), digest)",
        )
    return runs.drop("peers")


@dataclass(frozen=True)
class _Forest:
    """The stored levels of a set of trees, from the leaves up to a final level that contains only the roots."""

    shape: TreeShape
    tiers: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, shape: TreeShape, *order_by: str) -> _Forest:
        """Build the trees from ``leaves``, which must have ``tree``, ``digest`` and the ``order_by`` columns."""
        ranked_leaves = with_columns(
            rank_within_group(leaves, "tree", *order_by), height=shape.height("total")
        ).drop("total")
        leaf_tier = pin(ranked_leaves, height="max(height)")
        tiers = [leaf_tier.frame]
        for level in range(0, max(1, leaf_tier.measures["height"]), shape.stride):
            runs = _recompute_levels(tiers[-1].select(*NODE_COLUMNS), level, shape)
            first_runs = runs.where(f"run % {shape.span // shape.fanout} = 0")
            tiers.append(
                pin(
                    first_runs.selectExpr(
                        "tree", "height", "subtree AS position", "digest"
                    )
                ).frame
            )
        return cls(shape, tiers)

    def leaves_unlike(self, other: _Forest) -> DataFrame:
        """Return the leaves of the aligned subtrees whose stored root has no match at the same position in ``other``."""
        changed_roots = self.tiers[1].join(
            other.tiers[1].hint("merge"), ["tree", "position", "digest"], "left_anti"
        )
        leaves = with_columns(self.tiers[0], subtree=f"position DIV {self.shape.span}")
        return attach(
            leaves,
            pin(changed_roots.selectExpr("tree", "position AS subtree")),
            *SUBTREE_KEYS,
            how="left_semi",
        )

    def prove(
        self, requested: CheckpointedFrame, root_proofs: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Add the ``proof`` of the node at each requested ``tree`` and ``position``, skipping all other subtrees.

        ``root_proofs`` has each ``tree`` with the ``proof`` of its root. Its other columns are passed through.
        """
        if tier == len(self.tiers) - 1:
            return requested.frame.join(root_proofs.hint("merge"), "tree")
        shape = self.shape
        level = tier * self.shape.stride
        subtree_roots = pin(
            requested.frame.selectExpr(
                "tree", f"position DIV {shape.span} AS position"
            ).distinct()
        )
        upper_proofs = self.prove(
            subtree_roots, root_proofs, tier + 1
        ).withColumnsRenamed({"position": "subtree", "proof": "upper_proof"})
        stored_nodes = self.tiers[tier].selectExpr(
            *NODE_COLUMNS, f"position DIV {shape.span} AS subtree"
        )
        required_nodes = stored_nodes.join(
            subtree_roots.as_lookup(subtree_roots.frame.toDF(*SUBTREE_KEYS)),
            SUBTREE_KEYS,
            "left_semi",
        )
        runs = (
            _recompute_levels(required_nodes, level, shape)
            .join(upper_proofs.hint("merge"), SUBTREE_KEYS)
            .drop("subtree", "digest")
        )
        joined_df = with_columns(
            requested.frame, run=f"position DIV {shape.fanout}"
        ).join(runs.hint("merge"), ["tree", "run"])
        proof = f"concat({_step('members', f'position % {shape.fanout}', level)}, proof, upper_proof)"
        return with_columns(joined_df, proof=proof).drop(
            "run", "height", "members", "upper_proof"
        )


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a dataset's Merkle tree, and its ``root``, which is None for an empty table.

    Every row is a leaf, including duplicates, and texts are hashed without truncation. Null and empty texts hash
    differently. Sources are sorted bytewise, nulls first. Within a source, rows are sorted by id, nulls first, with
    ties broken by leaf digest. Columns other than the shape's ``fields``, ``doc_id`` and ``source`` are ignored.
    """

    root: str | None
    _rows: _Forest
    _sources: _Forest

    @classmethod
    def build(cls, documents: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
        """Build a manifest in one pass over ``documents``. Only digests are shuffled, and large sources cause no skew."""
        leaves = documents.selectExpr(
            "coalesce('+' || source, '') AS tree", "doc_id", f"{shape.leaf()} AS digest"
        )
        row_forest = _Forest.grow(leaves, shape, "doc_id", "digest")
        source_forest = _Forest.grow(
            row_forest.tiers[-1].selectExpr("tree AS branch", "'' AS tree", "digest"),
            shape,
            "branch",
        )
        root_row = source_forest.tiers[-1].first()
        return cls(root_row.digest if root_row else None, row_forest, source_forest)

    def save(self, folder: str | Folder) -> None:
        """Write the stored levels to a new folder. Metadata is written last, so a partial write cannot be loaded."""
        folder = Folder.at(folder)
        forests = {"rows": self._rows, "sources": self._sources}
        for name, forest in forests.items():
            for index, tier in enumerate(forest.tiers):
                tier.write.parquet((folder / f"{name}/{index}").uri)
        tier_counts = {name: len(forest.tiers) for name, forest in forests.items()}
        metadata = json.dumps(
            {"root": self.root, "shape": asdict(self._rows.shape), "tiers": tier_counts}
        )
        single_row_df = self._rows.tiers[0].sparkSession.range(0, 1, 1, 1)
        single_row_df.select(lit(metadata)).write.text((folder / "description").uri)

    @classmethod
    def load(cls, spark: SparkSession, folder: str | Folder) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        folder = Folder.at(folder)
        metadata = json.loads(
            spark.read.text((folder / "description").uri).first().value
        )
        shape = TreeShape(
            **{**metadata["shape"], "fields": tuple(metadata["shape"]["fields"])}
        )

        def load_forest(name: str) -> _Forest:
            paths = (
                folder / f"{name}/{index}" for index in range(metadata["tiers"][name])
            )
            return _Forest(shape, [spark.read.parquet(path.uri) for path in paths])

        return cls(metadata["root"], load_forest("rows"), load_forest("sources"))

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for all rows, or only those in ``doc_ids``.

        A proof lists the concatenated siblings ``before`` and ``after`` the node at each level, from the leaf through
        the subroot to the root.
        """
        leaves = self._leaves()
        if doc_ids is not None:
            leaves = attach(
                leaves,
                pin(doc_ids.select("doc_id").distinct()),
                "doc_id",
                how="left_semi",
            )
        return self._proved(pin(leaves)).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check each row of ``documents`` against the root.

        Each row is matched to the stored leaf with the same digest, falling back to the first leaf with the same id.
        Returns the columns of :meth:`proofs` for that leaf, the ``folded_root`` computed from the row's own digest,
        and whether the row is ``verified``. Unmatched rows get nulls and are not verified.
        """
        leaves = self._leaves()
        first_leaf_sql = "min(struct(tree, position, leaf))"
        by_leaf = aggregate(
            with_columns(leaves, own_leaf="leaf"),
            ["own_leaf"],
            same_leaf=first_leaf_sql,
        )
        by_id = aggregate(leaves, ["doc_id"], same_id=first_leaf_sql)
        hashed_df = documents.selectExpr(
            "doc_id", f"{self._rows.shape.leaf()} AS own_leaf"
        )
        joined_df = hashed_df.join(by_leaf.hint("merge"), "own_leaf", "left").join(
            by_id.hint("merge"), "doc_id", "left"
        )
        positions_df = with_columns(
            joined_df, place="coalesce(same_leaf, same_id)"
        ).select("doc_id", "own_leaf", "place.*")
        positions = pin(positions_df, n_known="count(leaf)")
        matched_df = self._proved(
            positions.where("leaf IS NOT NULL", positions.measures["n_known"])
        )
        combined_df = matched_df.unionByName(
            positions.frame.where("leaf IS NULL"), allowMissingColumns=True
        )
        recomputed_df = with_columns(
            combined_df, folded_root=root_from_proof("own_leaf", "proof")
        )
        verified_sql = "coalesce(folded_root = root, false) AS verified"
        return recomputed_df.selectExpr(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified_sql
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the ids whose rows differ between two versions of a dataset, using only their manifests.

        Each ``doc_id``, including null, has the row counts ``n_added`` and ``n_removed`` (duplicates count separately)
        and a ``change`` of 'added', 'removed' or, if both, 'changed'. Subtrees with equal stored roots are skipped, so
        an update compares one subtree, while an insert shifts the rest of its source, which must all be compared.
        """
        if self._rows.shape != previous._rows.shape:
            raise ValueError(
                f"Cannot compare a manifest of {self._rows.shape} with one of {previous._rows.shape}"
            )
        new_leaves = self._rows.leaves_unlike(previous._rows).selectExpr(
            "doc_id", "digest", "1 AS gain"
        )
        old_leaves = previous._rows.leaves_unlike(self._rows).selectExpr(
            "doc_id", "digest", "-1 AS gain"
        )
        net_changes = aggregate(
            new_leaves.union(old_leaves), ["doc_id", "digest"], gain="sum(gain)"
        ).where("gain != 0")
        counts = aggregate(
            net_changes,
            ["doc_id"],
            n_added="sum(greatest(gain, 0))",
            n_removed="sum(greatest(-gain, 0))",
        )
        change = first_matching_label(
            {"added": "n_removed = 0", "removed": "n_added = 0"}, "'changed'"
        )
        return with_columns(counts, change=change)

    def _leaves(self) -> DataFrame:
        return self._rows.tiers[0].selectExpr(
            "doc_id", "tree", "position", "digest AS leaf"
        )

    def _proved(self, requested: CheckpointedFrame) -> DataFrame:
        subroots = pin(
            self._sources.tiers[0].selectExpr(
                "tree", "position", "branch", "digest AS subroot"
            )
        )
        root_df = self._sources.tiers[-1].selectExpr(
            "tree", f"{EMPTY_PROOF} AS proof", "digest AS root"
        )
        subroot_proofs = self._sources.prove(subroots, root_df).selectExpr(
            "branch AS tree", "proof", "subroot", "root"
        )
        return self._rows.prove(requested, pin(subroot_proofs).frame)
