"""Jobs that subset, sample, split, reindex and normalize the decoded collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import over, with_columns
from nearmark.functions.vectors import (
    INTEGER_TYPES,
    cast_to_integer_vector,
    norm,
    unit_vector,
)
from nearmark.operators import pairs
from nearmark.operators.cleaning import deduplicate_vectors, usable
from nearmark.operators.ordering import DenseIdIndex, first_rows_per_group
from nearmark.operators.sampling import DEFAULT_SEED, sample_ids, split_holdout
from nearmark.plans.inputs import read_usable_vectors, read_vectors_by_role
from nearmark.runtime import frees_scratch, output_folder, pin
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.tables import read_table


def _base(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "base_vectors").drop("written_at")


@frees_scratch
def first_n(
    spark: SparkSession, tables: str, count: int | str = "(total + 9) DIV 10"
) -> DataFrame:
    """Return the first ``count`` rows of each collection in id order (10% by default).

    Used to derive smaller benchmarks from a large one. Selection is purely positional, so malformed vectors
    are counted and retained. Ids are not renumbered.
    """
    return first_rows_per_group(_base(spark, tables), ["dataset"], "vec_id", count)


@frees_scratch
def sample_exact(
    spark: SparkSession, tables: str, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` rows per collection, numbered in id order.

    ``DataFrame.sample`` guarantees neither an exact count nor the same rows under a different partitioning.
    """
    base_df = _base(spark, tables)
    sampled_ids_df = sample_ids(base_df, ["dataset"], "vec_id", size, seed)
    numbered_ids = pin(
        with_columns(
            sampled_ids_df, sample_no=f"row_number() {over(['dataset'], 'vec_id')} - 1"
        )
    )
    return deduplicate_vectors(
        base_df.join(numbered_ids.as_lookup(), ["dataset", "vec_id"])
    ).select("dataset", "sample_no", "vec_id", "embedding")


@frees_scratch
def gather_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the base rows referenced by at least one candidate pair.

    Rows are deduplicated and returned unchanged, even if unusable. Null and unknown ids are ignored.
    """
    return pairs.select_by_ids(
        _base(spark, tables), read_table(spark, tables, "candidate_pairs")
    )


@frees_scratch
def exclude_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the base rows not referenced by any candidate pair.

    This is the complement of :func:`gather_rows`: together they return every base row exactly once.
    """
    return pairs.exclude_by_ids(
        _base(spark, tables), read_table(spark, tables, "candidate_pairs")
    )


@frees_scratch
def reindex_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each usable base vector a dense id: its position after unusable vectors are dropped.

    Files identify vectors by position, so this maps ids in a table to ids in its export.
    """
    ids_df = read_usable_vectors(spark, tables, "base").selectExpr(
        "dataset", "vec_id AS source_id"
    )
    return (
        DenseIdIndex(ids_df, ["dataset"], "source_id")
        .ids("new_id")
        .select("dataset", "new_id", "source_id")
    )


@frees_scratch
def remap_neighbor_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Map candidate ids to the dense ids from :func:`reindex_dense`, or to null if the row is missing or unusable."""
    pairs_df = read_table(spark, tables, "candidate_pairs").where("vec_id IS NOT NULL")
    candidates_df = pairs_df.withColumnRenamed("vec_id", "old_id").distinct()
    mapping_df = reindex_dense(spark, tables).withColumnRenamed("source_id", "old_id")
    return candidates_df.join(mapping_df, ["old_id", "dataset"], "left").select(
        "dataset", "query_id", "old_id", "new_id"
    )


@frees_scratch
def holdout_split(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each collection into a seeded query sample and the remaining base set, both reindexed from 0.

    At most 10% of a collection's rows are held out. The result is written to the ``holdout`` table,
    partitioned by ``role``.
    """
    split_df = split_holdout(
        read_usable_vectors(spark, tables, "base"),
        ["dataset"],
        "vec_id",
        size,
        seed,
        fewer="total DIV 10",
    )
    table = VersionedTable(spark, output_folder(spark, output, "holdout") / "holdout")
    return table.replace(
        split_df.selectExpr(
            "dataset", "role", "new_id", "vec_id AS source_id", "embedding"
        ),
        partition_by=["role"],
    )


@frees_scratch
def cast_elements(spark: SparkSession, tables: str) -> DataFrame:
    """Cast every base vector to uint8, int8 and int32, yielding null where a value would overflow.

    Components are truncated toward zero and never wrapped or clipped. Vectors with non-finite values
    also yield null.
    """
    cast_exprs = [
        f"{cast_to_integer_vector('embedding', element_type)} AS as_{element_type}"
        for element_type in INTEGER_TYPES
    ]
    return deduplicate_vectors(_base(spark, tables)).selectExpr(
        "dataset", "vec_id", *cast_exprs
    )


@frees_scratch
def normalize_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """L2-normalize the base and query vectors of inner-product and cosine datasets, for Euclidean-only tools.

    ``norm`` is the original L2 norm. Zero vectors are left unchanged.
    """
    angular_datasets_df = (
        read_table(spark, tables, "vector_sets")
        .where("metric IN ('ip', 'cosine')")
        .select("dataset", "dim")
    )
    vectors_df = usable(
        read_vectors_by_role(spark, tables, "base", "query"), angular_datasets_df
    ).dropDuplicates(["row_id", "dataset", "role"])
    return with_columns(vectors_df, norm=norm("embedding")).selectExpr(
        "dataset",
        "role",
        "row_id",
        "norm",
        f"{unit_vector('embedding', 'norm')} AS embedding",
    )
