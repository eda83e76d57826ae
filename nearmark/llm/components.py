"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from nearmark.llm.joins import salted_join
from nearmark.runtime import CheckpointedFrame, pin

LINKS_PER_TASK = 1 << 20


def _label_small_graph(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each root to its smallest adjacent root, then compress the paths."""
    edge_batches = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    parents = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while np.any(parents != (grandparents := parents[parents])):
            parents = grandparents
        edges = parents[edges]
    yield pa.RecordBatch.from_pydict({"node": nodes, "label": nodes[parents]})


def relabel(rows: DataFrame, column: str, labels: CheckpointedFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one. ``rows`` must be distinct."""
    joined = salted_join(
        rows.withColumn("node", col(column)), labels, "node", how="left"
    )
    return joined.withColumn(column, coalesce("label", "node")).select(*rows.columns)


def connected_components(edges: DataFrame) -> CheckpointedFrame:
    """Label each node in ``edges`` (a, b) with the smallest node in its connected component.

    Each round draws a new random order and contracts every node into the first member of its neighborhood.
    This shrinks any graph, including long chains, by a constant factor (Lacki, Mirrokni and Wlodarczyk, 2018). Once
    at most ``LINKS_PER_TASK`` edges remain, a single task labels the rest. Returns the columns node and label.
    """
    remaining = pin(edges.select("a", "b").where("a != b"))
    contractions = []
    while remaining.rows > LINKS_PER_TASK:
        neighbors = remaining.frame.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        leader = min_by(
            "other", struct(xxhash64(lit(len(contractions)), "other"), "other")
        )
        contractions.append(pin(neighbors.groupBy("node").agg(leader.alias("label"))))
        contracted = relabel(
            relabel(remaining.frame, "a", contractions[-1]).distinct(),
            "b",
            contractions[-1],
        ).where("a != b")
        remaining = pin(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = pin(
        remaining.frame.repartition(1).mapInArrow(
            _label_small_graph, "node bigint, label bigint"
        )
    )
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        labels = pin(
            relabel(contraction.frame.toDF("member", "leader"), "leader", labels).toDF(
                "node", "label"
            )
        )
    min_nodes = pin(
        labels.frame.groupBy("label").agg(F.min("node")).toDF("node", "label")
    )
    return pin(
        relabel(labels.frame.toDF("member", "leader"), "leader", min_nodes).toDF(
            "node", "label"
        )
    )
