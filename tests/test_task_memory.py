"""Tests that a task's memory overhead stays bounded as its input grows."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from nearmark.functions import arrow
from nearmark.operators.search import QUERY, TopKTask, merge_lists
from nearmark.operators.side_input import BlockTask, map_tiles
from nearmark.sources.layouts import LAYOUTS
from nearmark.sources.slabs import encode_slab_data
from tests.brute_force import squared_distances


@contextmanager
def needing_less_than(megabytes):
    tracemalloc.start()
    try:
        yield
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes >> 20 < megabytes


def table(id_column, points, **columns):
    columns = {"dataset": "d", id_column: np.arange(len(points)), **columns}
    arrays = {
        name: pa.repeat(value, len(points)) if np.isscalar(value) else value
        for name, value in columns.items()
    }
    return pa.table(
        {**arrays, "embedding": arrow.to_list_array(points.astype(np.float32))}
    )


def make_query_table(points, k, **columns):
    return table("query_id", points, k=k, metric="l2", radius=np.inf, **columns)


def nearest(points, query, k):
    return np.argsort(squared_distances(points, query), kind="stable")[:k].tolist()


def collect_neighbor_ids(task):
    return pa.Table.from_batches(task.finish())["neighbor_ids"].to_pylist()


def test_batch_larger_than_buffer_is_split():
    rows = table("vec_id", np.zeros((5000, 20)))
    buffers = list(arrow.rebatch_by_bytes(rows.to_batches(), 20_000))
    assert pa.concat_tables(buffers).equals(rows)
    assert max(buffer.nbytes for buffer in buffers) < 30_000


def test_uint8_slabs_are_upcast_in_chunks_during_search():
    points = np.random.default_rng(2).integers(0, 256, (400_000, 32), np.uint8)
    row_counts = np.array([150_001, 1, 99_998, 150_000])
    columns = {
        "layout": ["bvecs"] * 4,
        "dim": [32] * 4,
        "first_row": row_counts.cumsum() - row_counts,
    }
    slabs = pa.table(
        {**columns, "data": encode_slab_data(points, LAYOUTS["bvecs"], row_counts)}
    ).take([2, 1, 3, 0])
    queries = points[[0, 150_000, 150_001, 150_002, 399_999]]
    with needing_less_than(32):
        task = TopKTask(make_query_table(queries, 20), QUERY)
        task.add(slabs)
    assert collect_neighbor_ids(task) == [
        nearest(points.astype(float), query.astype(float), 20) for query in queries
    ]


def test_many_tied_pairs_are_scored_in_chunks():
    corners = np.random.default_rng(3).choice([-1.0, 1.0], (20_000, 24))
    queries = np.vstack([np.zeros((80, 24)), corners[:3]])
    base_table = table("vec_id", corners)
    with needing_less_than(40):
        task = TopKTask(make_query_table(queries, 5), QUERY)
        task.add(base_table)
    assert collect_neighbor_ids(task) == [[0, 1, 2, 3, 4]] * 80 + [
        nearest(corners, query, 5) for query in corners[:3]
    ]


def test_partial_neighbor_lists_are_merged_across_chunks(spark):
    list_exprs = ["array(id) AS neighbor_ids", "array(double(-id)) AS dists"]
    partial_df = spark.range(90).selectExpr(
        "'d' AS dataset", "id % 3 AS query_id", "20000 AS k", *list_exprs
    )
    neighbors_by_query = {
        row.query_id: row.neighbor_ids for row in merge_lists(partial_df).collect()
    }
    assert neighbors_by_query == {
        query_id: list(range(query_id, 90, 3))[::-1] for query_id in range(3)
    }


def test_tile_output_is_streamed_without_buffering(spark):
    class LargeOutputTask(BlockTask):
        def __init__(self, side):
            self._before = pa.total_allocated_bytes()

        def add(self, block):
            for row_id in block["id"].to_pylist():
                allocated_bytes = pa.total_allocated_bytes() - self._before
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": [row_id],
                        "held": [allocated_bytes],
                        "data": [bytes(1 << 20)],
                    }
                )

    input_df = spark.range(70).selectExpr(
        "IF(id < 64, 'both', 'no side') AS dataset", "id"
    )
    side_df = spark.range(2).selectExpr("IF(id = 0, 'both', 'no rows') AS dataset")
    output_rows = (
        map_tiles(
            input_df,
            side_df,
            LargeOutputTask,
            "id bigint, held bigint, data binary",
            "dataset",
        )
        .drop("data")
        .collect()
    )
    assert sorted(row.id for row in output_rows) == list(range(64))
    assert max(row.held for row in output_rows) < 16 << 20
