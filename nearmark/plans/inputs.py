"""Shared readers for the decoded vector collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nearmark.operators.cleaning import deduplicate_vectors, usable
from nearmark.sources.tables import read_table

# The id column of each role's ROLE_vectors table.
ID_COLUMNS = {"base": "vec_id", "query": "query_id", "learn": "vec_id"}


def read_usable_vectors(
    spark: SparkSession,
    tables: str,
    role: str,
    *extra_columns: str,
    where: str = "true",
) -> DataFrame:
    """Read a role's usable vectors, selecting ``dataset``, the id, ``embedding`` and any ``extra_columns``.

    ``where`` is a SQL predicate on ``vector_sets`` that selects the datasets. Duplicate rows are kept,
    because deduplication requires a shuffle that searches do not need.
    """
    vector_sets = read_table(spark, tables, "vector_sets").where(where)
    vectors = usable(read_table(spark, tables, f"{role}_vectors"), vector_sets)
    return vectors.selectExpr("dataset", ID_COLUMNS[role], "embedding", *extra_columns)


def read_distinct_vectors(
    spark: SparkSession,
    tables: str,
    role: str,
    *extra_columns: str,
    where: str = "true",
) -> DataFrame:
    """Like :func:`read_usable_vectors`, but with duplicate rows removed."""
    return deduplicate_vectors(
        read_usable_vectors(spark, tables, role, *extra_columns, where=where),
        ID_COLUMNS[role],
    )


def read_vectors_by_role(spark: SparkSession, tables: str, *roles: str) -> DataFrame:
    """Read ``dataset``, ``role``, ``row_id`` and ``embedding`` for the given roles, including unusable vectors."""
    role_dfs = [
        read_table(spark, tables, f"{role}_vectors").selectExpr(
            "dataset", f"'{role}' AS role", f"{ID_COLUMNS[role]} AS row_id", "embedding"
        )
        for role in roles
    ]
    return reduce(DataFrame.union, role_dfs)
