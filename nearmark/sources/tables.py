"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "vector_sets": "dataset string, dim int, elem_type string, metric string",
    "base_vectors": "dataset string, vec_id bigint, embedding array<float>, written_at timestamp",
    "query_vectors": "dataset string, query_id bigint, embedding array<float>",
    "learn_vectors": "dataset string, vec_id bigint, embedding array<float>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "candidate_pairs": "dataset string, query_id bigint, vec_id bigint",
    "stored_files": "file_path string, ranged boolean, modified_at timestamp",
    "file_blocks": "file_path string, block_no bigint, payload binary",
    "recipes": (
        "dataset string, flow string, base_path string, query_path string, learn_path string, "
        "gt_path string, parent string, num_vectors bigint, num_queries bigint"
    ),
    "text_lines": "file_path string, line_no bigint, line_text string",
    "container_rows": "container string, array_name string, row_no bigint, cells array<double>",
    "neighbor_lists": "suite string, query_id bigint, origin string, neighbor_ids array<bigint>, dists array<float>",
    "shard_hits": (
        "suite string, query_id bigint, shard_offset bigint, "
        "hits array<struct<local_id: int, dist: float>>, finished_at timestamp"
    ),
}


def table_path(tables_dir: str, table_name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, which may be a file or a directory, from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def compute_tables_version(
    spark: SparkSession, tables_dir: str, *table_names: str
) -> str:
    """Return a checksum of the paths, sizes and modification times of the tables' files, without opening them."""
    files = spark.read.load(
        [table_path(tables_dir, name) for name in table_names],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
