"""Cluster near-duplicate documents: HyperMinHash LSH generates pairs, sketches filter them, exact Jaccard verifies them.

No LSH bucket is expanded into all of its pairs. Documents with identical shingle sets are deduplicated first. Each
document is then compared with the one earlier document it matches in the most bands, which links most of a cluster of
any size in linear work. A bucket that is still *crowded* with unlinked members (e.g. pages sharing a template) is
replaced by buckets keyed on their rarest shingles, where each member is compared with one hub document; see
:mod:`~nearmark.llm.rare_shingles`. Finally, in buckets of either kind that span several components, the members
outside the largest component are screened against all other members, in tiles.

Exact comparison runs per *cell*, a bounded-size partition of a component. A *probe* document is sent to a cell once,
however many of the cell's members it resembles, and produces at most one edge there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr

from nearmark.functions.arrow import concat_binary_values, to_binary_array
from nearmark.functions.sql import aggregate, with_columns
from nearmark.llm.components import connected_components, relabel
from nearmark.llm.corpus import select_texts_by_id
from nearmark.llm.hashing import changes
from nearmark.llm.hyperminhash import (
    NUM_BUCKETS,
    LshBanding,
    SketchComparison,
    shingle_sets,
    compute_sketches,
)
from nearmark.llm.joins import attach, salted_join, bloom_filtered_join
from nearmark.llm.postings import Postings, find_repeats
from nearmark.llm.rare_shingles import rare_buckets
from nearmark.llm.words import chunks, sum_by_text
from nearmark.runtime import CheckpointedFrame, cpu_bound_task_count, pin

# An LSH bucket counts as crowded if more than this many members are outside its largest component.
MAX_OUTSIDERS = 16
UNBOUNDED_SIZE = f"{2**63 - 1}L"
TILE_SIDE = 512
CELL_SHINGLES = 1 << 15
VISITORS_PER_TASK = 2000
ROWS_PER_BATCH = 1 << 16
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, registers binary"

Batches = Iterable[pa.RecordBatch]


def _register_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return (
        concat_binary_values(rows["registers"]).view(np.uint16).reshape(-1, NUM_BUCKETS)
    )


def _sketch_batches(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in sets
                ],
                "registers": to_binary_array(
                    compute_sketches(sets), np.full(len(sets), 2 * NUM_BUCKETS)
                ),
            }
        )


def _band_postings(banding: LshBanding, batches: Batches) -> Iterator[Postings]:
    for chunk in chunks(batches, "registers"):
        keys = banding.keys(_register_matrix(chunk)).ravel()
        yield Postings(
            keys,
            np.repeat(chunk["doc_id"].to_numpy(), banding.bands),
            np.zeros(len(keys), np.int64),
        )


def _pairs_to_batches(
    pairs: Iterable[tuple[int, int]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    pending: set[tuple[int, int]] = set()
    for pair in pairs:
        pending.add(pair)
        if len(pending) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays(list(zip(*pending)), names)
            pending = set()
    if pending:
        yield pa.RecordBatch.from_arrays(list(zip(*pending)), names)


def _iter_tiles(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Yield each tile's ids, components, cells, set sizes, maximum match sizes (``reach``) and registers.

    The input must be sorted by tile.
    """

    def iter_slices() -> Iterator[tuple]:
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            columns = [
                batch[name].to_numpy()
                for name in ("doc_id", "component", "cell", "n_shingles", "reach")
            ]
            columns.append(_register_matrix(batch))
            bounds = [*np.flatnonzero(changes(tiles)).tolist(), len(tiles)]
            for start, end in zip(bounds, bounds[1:]):
                yield tiles[start], [column[start:end] for column in columns]

    for _, tile in groupby(iter_slices(), lambda tile_slice: tile_slice[0]):
        yield [
            np.concatenate(parts) for parts in zip(*(columns for _, columns in tile))
        ]


def _screen_candidates(threshold: float, batches: Batches) -> Iterator[tuple[int, int]]:
    """Compare each tile member's sketch with those of later components and yield candidate (doc_id, cell) pairs."""
    for ids, components, cells, sizes, max_sizes, registers in _iter_tiles(batches):
        starts = np.flatnonzero(changes(components)).tolist()
        for start, end in zip(starts, starts[1:]):
            for member in range(start, end):
                others = end + np.flatnonzero(
                    (sizes[end:] <= max_sizes[member])
                    & (max_sizes[end:] >= sizes[member])
                )
                comparison = SketchComparison.of(
                    registers[member], sizes[member], registers[others], sizes[others]
                )
                for cell in set(
                    cells[others[comparison.may_reach(threshold)]].tolist()
                ):
                    yield int(ids[member]), cell


class _CellShingleSets:
    """The shingle sets of one cell, concatenated so that a probe is compared with all of them at once."""

    def __init__(self, sets: dict[int, np.ndarray]):
        self._ids = list(sets)
        self._shingles = np.concatenate(list(sets.values()))
        self._sizes = np.array([len(shingles) for shingles in sets.values()])

    def closest(self, shingles: np.ndarray) -> tuple[int, Fraction]:
        """Return the id and Jaccard similarity of the cell member most similar to the sorted set ``shingles``."""
        is_shared = (
            shingles.take(shingles.searchsorted(self._shingles), mode="clip")
            == self._shingles
        )
        intersection_sizes = sum_by_text(is_shared, self._sizes)
        union_sizes = len(shingles) + self._sizes - intersection_sizes
        best = np.argmax(intersection_sizes / union_sizes)
        return self._ids[best], Fraction(
            int(intersection_sizes[best]), int(union_sizes[best])
        )


def _verify_links(
    width: int, threshold: Fraction, batches: Batches
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each probe to its closest cell member if their exact Jaccard similarity meets ``threshold``.

    Within each cell, the member rows must come before the probe rows, which are streamed.
    """

    def iter_rows() -> Iterator[tuple]:
        for chunk in chunks(batches):
            columns = (
                chunk[name].to_numpy(zero_copy_only=False).tolist()
                for name in ("cell", "visits", "doc_id")
            )
            yield from zip(*columns, shingle_sets(chunk["text"], width))

    for (_, is_probe), group in groupby(iter_rows(), lambda row: row[:2]):
        if not is_probe:
            cell_sets = _CellShingleSets(
                {doc_id: shingles for *_, doc_id, shingles in group}
            )
            continue
        for *_, doc_id, shingles in group:
            match_id, similarity = cell_sets.closest(shingles)
            if similarity >= threshold:
                yield doc_id, match_id


@dataclass(frozen=True)
class _Candidates:
    """The sketches and texts of the documents that share an LSH bucket with another document."""

    sketches: CheckpointedFrame
    texts: CheckpointedFrame
    width: int
    threshold: float

    def screen(self, tiles: DataFrame) -> DataFrame:
        """Return the probes (doc_id, cell) that pass the sketch filter within ``tiles``.

        Components with a lower weight probe those with a higher weight.
        """
        rows = salted_join(tiles, self.sketches, "doc_id").repartition("tile")
        find_probes = partial(_screen_candidates, self.threshold)
        probes = rows.sortWithinPartitions("tile", "weight", "component").mapInArrow(
            lambda batches: _pairs_to_batches(find_probes(batches), ["doc_id", "cell"]),
            "doc_id bigint, cell bigint",
        )
        return pin(probes.distinct()).frame

    def confirm(self, probes: DataFrame, cell_members: DataFrame) -> DataFrame:
        """Return the edges (a, b) verified by exact Jaccard. Cells with many probes are replicated across tasks."""
        replica_counts = pin(
            probes.groupBy("cell").agg(
                ceil(count("*") / VISITORS_PER_TASK).alias("copies")
            )
        )
        member_rows = attach(cell_members, replica_counts, "cell").selectExpr(
            "doc_id",
            "cell",
            "explode(sequence(0L, copies - 1)) AS copy",
            "false AS visits",
        )
        probe_rows = salted_join(probes, replica_counts, "cell").selectExpr(
            "doc_id", "cell", "pmod(xxhash64(doc_id), copies) AS copy", "true AS visits"
        )
        rows = attach(
            self.texts.frame, pin(member_rows.union(probe_rows)), "doc_id"
        ).repartition("cell", "copy")
        verify = partial(_verify_links, self.width, Fraction(str(self.threshold)))
        return rows.sortWithinPartitions("cell", "visits", "doc_id").mapInArrow(
            lambda batches: _pairs_to_batches(verify(batches), ["a", "b"]),
            "a bigint, b bigint",
        )

    def try_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return the verified edges (a, b) among ``pairs`` (visitor, host). Any number of pairs may share a host."""
        unpivot_expr = "stack(2, visitor, 0, host, 1) AS (id, weight)"
        endpoints = pairs.selectExpr("xxhash64(visitor, host) AS tile", unpivot_expr)
        tiles = endpoints.selectExpr(
            "tile", "id AS doc_id", "id AS component", "id AS cell", "weight"
        )
        probes = self.screen(tiles.withColumn("reach", expr(UNBOUNDED_SIZE)))
        return self.confirm(
            probes, self.sketches.frame.selectExpr("doc_id", "doc_id AS cell")
        )

    def by_rare_shingles(self, crowd: CheckpointedFrame) -> DataFrame:
        """Return the :func:`rare_buckets` of the documents in ``crowd`` (doc_id, component)."""
        texts = bloom_filtered_join(self.texts.frame, crowd, "doc_id")
        num_tasks = cpu_bound_task_count(texts.sparkSession, self.texts.nbytes)
        return rare_buckets(
            texts.coalesce(num_tasks), self.width, Fraction(str(self.threshold))
        )


def _select_top_proposals(proposals: DataFrame, host: str) -> DataFrame:
    """Pair each doc_id (as visitor) with the other document that appears most often in its ``host`` column."""
    pairs = proposals.selectExpr("doc_id AS visitor", f"{host} AS host").where(
        "visitor != host"
    )
    return aggregate(
        pairs.groupBy("visitor", "host").count(),
        ["visitor"],
        host="min(struct(-count, host)).host",
    )


def _filter_unconnected_pairs(pairs: DataFrame, labels: CheckpointedFrame) -> DataFrame:
    """Keep the ``pairs`` (visitor, host) whose documents are in different components."""
    endpoints = with_columns(pairs, own="visitor", other="host")
    return (
        relabel(relabel(endpoints, "own", labels), "other", labels)
        .where("own != other")
        .select(*pairs.columns)
    )


def _cells(sketches: DataFrame, labels: CheckpointedFrame) -> CheckpointedFrame:
    """Return each candidate's component, that component's total shingle count (weight), and the candidate's cell."""
    labeled = relabel(
        sketches.selectExpr("doc_id", "n_shingles", "doc_id AS component"),
        "component",
        labels,
    )
    weights = pin(labeled.groupBy("component").agg(F.sum("n_shingles").alias("weight")))
    cell_expr = f"xxhash64(component, pmod(xxhash64(doc_id), ceil(weight / {CELL_SHINGLES}))) AS cell"
    return pin(
        salted_join(labeled, weights, "component").selectExpr(
            "doc_id", "component", "weight", cell_expr
        )
    )


def _find_multi_component_buckets(members: DataFrame) -> CheckpointedFrame:
    """Return each multi-component bucket with its size, largest component and number of members outside it."""
    component_counts = members.groupBy("key", "component").count()
    buckets = aggregate(
        component_counts,
        ["key"],
        size="sum(count)",
        top="max(struct(count, component))",
    )
    bucket_stats = buckets.selectExpr(
        "key", "size", "top.component AS largest", "size - top.count AS outsiders"
    )
    return pin(
        bucket_stats.where("outsiders > 0"),
        crowded=f"count_if(outsiders > {MAX_OUTSIDERS})",
    )


def _assign_tiles(members: DataFrame, buckets: CheckpointedFrame) -> DataFrame:
    """Assign members to tiles so that every unconnected pair in one of the multi-component ``buckets`` shares a tile.

    A large bucket is hash-partitioned into blocks, with the members outside its largest component in the first
    (outer) blocks. Each outer block is paired with every block to form a tile.
    """
    with_block_counts = with_columns(
        salted_join(members, buckets, "key"),
        outer_blocks=f"ceil(outsiders / {TILE_SIDE})",
        inner_blocks=f"if(size > {TILE_SIDE}, ceil((size - outsiders) / {TILE_SIDE}), 0)",
    )
    block_expr = """if(component = largest AND inner_blocks > 0,
                  outer_blocks + pmod(xxhash64(doc_id), inner_blocks), pmod(xxhash64(doc_id), outer_blocks))"""
    partner_expr = "explode(sequence(0L, outer_blocks + if(block < outer_blocks, inner_blocks, 0) - 1))"
    tile_expr = "xxhash64(key, least(block, partner), greatest(block, partner)) AS tile"
    block_pairs = with_columns(
        with_columns(with_block_counts, block=block_expr), partner=partner_expr
    )
    return block_pairs.selectExpr(
        tile_expr, "doc_id", "component", "cell", "weight", "reach"
    )


def _drop_crowd_only_buckets(members: DataFrame, crowd: CheckpointedFrame) -> DataFrame:
    """Drop the LSH buckets whose members are all in ``crowd``, since the rare-shingle buckets cover them."""
    retained_keys = pin(
        attach(members, crowd, "doc_id", how="left_anti").select("key").distinct()
    )
    return salted_join(members, retained_keys, "key").selectExpr(
        "key", "doc_id", f"{UNBOUNDED_SIZE} AS reach"
    )


def _label_components(repeats: DataFrame, candidates: _Candidates) -> CheckpointedFrame:
    """Label the connected components formed by verified edges within the buckets of ``repeats``."""
    labels = connected_components(
        candidates.try_pairs(_select_top_proposals(repeats, "earlier_id"))
    )
    cells = _cells(candidates.sketches.frame, labels)
    bucket_docs = repeats.selectExpr(
        "key", "explode(array(doc_id, earlier_id)) AS doc_id"
    ).distinct()
    members = pin(
        attach(with_columns(bucket_docs, reach=UNBOUNDED_SIZE), cells, "doc_id")
    ).frame
    buckets = _find_multi_component_buckets(members)
    if buckets.measures["crowded"]:
        unresolved = pin(
            salted_join(members, buckets, "key").select(
                "key", "doc_id", "component", "outsiders"
            )
        ).frame
        crowded_docs = pin(
            unresolved.where(f"outsiders > {MAX_OUTSIDERS}")
            .select("doc_id", "component")
            .distinct()
        )
        rare_members = candidates.by_rare_shingles(crowded_docs)
        hub_pairs = pin(
            _filter_unconnected_pairs(
                _select_top_proposals(rare_members, "hub"), labels
            )
        )
        if hub_pairs.rows:
            labels = connected_components(
                candidates.try_pairs(hub_pairs.frame).union(labels.frame)
            )
            cells = _cells(candidates.sketches.frame, labels)
        members = pin(
            attach(
                _drop_crowd_only_buckets(unresolved, crowded_docs).union(
                    rare_members.drop("hub")
                ),
                cells,
                "doc_id",
            )
        ).frame
        buckets = _find_multi_component_buckets(members)
    if not buckets.rows:
        return labels
    edges = candidates.confirm(
        candidates.screen(_assign_tiles(members, buckets)),
        cells.frame.select("doc_id", "cell"),
    )
    return connected_components(edges.union(labels.frame))


def _find_identical_sets(sketches: DataFrame) -> CheckpointedFrame:
    """Map each document (node) that duplicates an earlier shingle set to the smallest id with that set (label)."""
    digests = sketches.select("doc_id", "set_digest")
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("label"), count("*").alias("size")
    )
    duplicates = salted_join(
        digests, pin(groups.where("size > 1")), "set_digest"
    ).where("doc_id != label")
    return pin(duplicates.selectExpr("doc_id AS node", "label"))


def find_near_copies(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-8,
) -> DataFrame:
    """Cluster documents that are transitively linked by a shingle-set Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash.
    ``miss`` is the nominal probability that a pair exactly at the threshold shares no LSH band.

    Returns one row per document: doc_id, n_shingles, component_id (the cluster's smallest id) and kept (true for the
    document with that id). A text shorter than ``shingle_words`` is a single shingle, a null or wordless text is never
    linked, and long texts are not truncated. Rows with a null id are dropped, duplicate ids resolve to the greatest
    text, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    banding = LshBanding(threshold, miss)
    texts = select_texts_by_id(documents)
    sketches = pin(
        texts.mapInArrow(partial(_sketch_batches, shingle_words), SKETCH_SCHEMA)
    )
    non_empty = sketches.frame.where("n_shingles > 0")
    exact_duplicates = _find_identical_sets(non_empty)
    nodes = non_empty.selectExpr("doc_id", "doc_id AS node", "registers")
    deduplicated = bloom_filtered_join(nodes, exact_duplicates, "node", how="left_anti")
    make_postings = partial(_band_postings, banding)
    repeats = pin(
        find_repeats(
            deduplicated, make_postings, sketches.rows * banding.bands, with_keys=True
        )
    ).frame

    candidate_ids = pin(
        repeats.selectExpr("explode(array(doc_id, earlier_id)) AS doc_id").distinct()
    )
    candidate_sketches = pin(
        bloom_filtered_join(non_empty.drop("set_digest"), candidate_ids, "doc_id")
    )
    candidates = _Candidates(
        candidate_sketches,
        pin(bloom_filtered_join(texts, candidate_ids, "doc_id")),
        shingle_words,
        threshold,
    )
    labels = _label_components(repeats, candidates)

    rows = sketches.frame.selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
    clustered = relabel(
        relabel(rows, "component_id", exact_duplicates), "component_id", labels
    )
    return clustered.selectExpr("*", "doc_id = component_id AS kept")
