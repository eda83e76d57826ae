"""Streaming jobs that incrementally maintain each query's top-k neighbors.

The output table holds all state. Each micro-batch is merged with the affected neighbor lists and
upserted under its batch id, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearmark.functions.sql import aggregate
from nearmark.operators import neighbor_lists, search
from nearmark.operators.cleaning import usable
from nearmark.operators.search import DEFAULT_K
from nearmark.plans.inputs import read_distinct_vectors
from nearmark.runtime import Scratch, frees_scratch, output_folder, pin
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.tables import read_table
from nearmark.streaming.running import run_available_now, read_table_stream

GROUND_TRUTH_SCHEMA = f"dataset string, query_id bigint, {search.LISTS_SCHEMA}"
MERGED_HITS_SCHEMA = (
    "suite string, query_id bigint, hits array<struct<dist: float, neighbor_id: bigint>>, "
    "shards array<bigint>, last_finished_at timestamp"
)


def maintain_ground_truth(
    vector_stream: DataFrame, queries: search.SizedQueries, table: VersionedTable
) -> DataStreamWriter:
    """Search only the usable base vectors in each micro-batch and merge the hits into ``table``.

    The query set must not change, because a new query would have missed earlier batches. Only changed
    neighbor lists are written.
    """
    table.insist_on(str(queries.checksum))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch():
            existing_lists = table.read()
            merged_lists = queries.nearest(batch, existing_lists)
            changed_lists = merged_lists.join(
                existing_lists.hint("merge"),
                [*search.QUERY, "neighbor_ids"],
                "left_anti",
            )
            table.upsert(changed_lists, batch_id)

    return vector_stream.writeStream.foreachBatch(upsert_batch)


@frees_scratch
def stream_ground_truth(
    spark: SparkSession, tables: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Update the ``ground_truth`` table to match an exact search of all base vectors received so far, and return it."""
    folder = output_folder(spark, output, "live-ground-truth")
    table = VersionedTable(
        spark, folder / "ground_truth", GROUND_TRUTH_SCHEMA, search.QUERY
    )
    vector_stream = usable(
        read_table_stream(spark, tables, "base_vectors", folder),
        read_table(spark, tables, "vector_sets"),
    )
    queries = search.SizedQueries(read_distinct_vectors(spark, tables, "query"), k)
    run_available_now(
        spark, maintain_ground_truth(vector_stream, queries, table), folder
    )
    return search.explode_neighbors(table.read())


def _merge_hits_by_query(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge rows matching ``MERGED_HITS_SCHEMA`` into one row per query, keeping the top ``k`` hits."""
    query_keys = neighbor_lists.QUERY_KEYS
    top_hits = neighbor_lists.top_k_hits(
        partial_results.selectExpr(*query_keys, "inline(hits)"), k
    )
    hit_lists = aggregate(
        top_hits, query_keys, hits="sort_array(collect_list(struct(dist, neighbor_id)))"
    )
    reported_shards = partial_results.selectExpr(
        *query_keys, "explode(shards) AS shard", "last_finished_at"
    )
    progress = aggregate(
        reported_shards,
        query_keys,
        shards="collect_set(shard)",
        last_finished_at="max(last_finished_at)",
    )
    return progress.join(hit_lists.hint("merge"), query_keys, "left").selectExpr(
        *query_keys, "coalesce(hits, array()) AS hits", "shards", "last_finished_at"
    )


def maintain_merged_hits(
    shard_results: DataFrame, table: VersionedTable, k: int = DEFAULT_K
) -> DataStreamWriter:
    """Merge per-shard results into ``table``. Each query's row also tracks its shards, so the stream is stateless."""
    query_keys = neighbor_lists.QUERY_KEYS
    hits = shard_results.selectExpr(
        *query_keys,
        f"{neighbor_lists.GLOBAL_HITS_EXPR} AS hits",
        "array(shard_offset) AS shards",
        "finished_at AS last_finished_at",
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch():
            new_rows = pin(batch).frame
            existing_rows = table.read().join(
                new_rows.select(*query_keys).distinct(), query_keys, "left_semi"
            )
            table.upsert(
                _merge_hits_by_query(existing_rows.union(new_rows), k), batch_id
            )

    return hits.writeStream.foreachBatch(upsert_batch)


@frees_scratch
def stream_merge_topk(
    spark: SparkSession, tables: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Update the ``merged_hits`` table as shard results arrive, and return each query's top-k neighbor ids.

    Late and duplicate results are merged like any other. ``n_shards`` is the number of distinct shards
    that have reported.
    """
    folder = output_folder(spark, output, "live-merge")
    table = VersionedTable(
        spark, folder / "merged_hits", MERGED_HITS_SCHEMA, neighbor_lists.QUERY_KEYS
    )
    run_available_now(
        spark,
        maintain_merged_hits(
            read_table_stream(spark, tables, "shard_hits", folder), table, k
        ),
        folder,
    )
    return table.read().selectExpr(
        *neighbor_lists.QUERY_KEYS,
        "hits.neighbor_id AS neighbor_ids",
        "size(shards) AS n_shards",
        "last_finished_at",
    )
