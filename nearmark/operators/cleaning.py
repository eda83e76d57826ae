"""Validate and deduplicate vectors before a search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, first_matching_label, with_columns
from nearmark.functions.vectors import INFINITY, is_valid_vector

IS_USABLE_VECTOR = is_valid_vector("embedding", "dim")

# Per-component checks, in order of reporting precedence.
COMPONENT_ERROR_CHECKS = {
    "null_component": "x IS NULL",
    "nan": "isnan(x)",
    "infinite": f"abs(x) = {INFINITY}",
}

_FIRST_ERROR_EXPR = first_matching_label(
    {
        "unknown_dataset": "dim IS NULL",
        "null_vector": "embedding IS NULL",
        "wrong_length": "array_size(embedding) != dim",
        **{
            reason: f"exists(embedding, x -> {condition})"
            for reason, condition in COMPONENT_ERROR_CHECKS.items()
        },
    },
    otherwise="'wrong_length'",
)
ERROR_REASON_EXPR = f"IF({IS_USABLE_VECTOR}, NULL, {_FIRST_ERROR_EXPR})"


def with_dim(vectors: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add the declared ``dim`` of each vector's dataset, null if the dataset is unknown."""
    return vectors.join(datasets.select("dataset", "dim"), "dataset", "left")


def usable(vectors: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return finite vectors of the declared dimension, joined with their dataset's columns. Duplicates are kept."""
    return vectors.join(datasets, "dataset").where(IS_USABLE_VECTOR)


def deduplicate_vectors(vectors: DataFrame, id_column: str = "vec_id") -> DataFrame:
    """Keep one row per dataset and id. The id is the first key because it resolves most sort comparisons."""
    return vectors.dropDuplicates([id_column, "dataset"])


def find_unusable_vectors(vectors: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return unusable rows without their embedding, adding the ``reason`` and the first offending ``component``."""
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN array_position(transform(embedding, x -> {condition}), true) - 1"
        for reason, condition in COMPONENT_ERROR_CHECKS.items()
    )
    unusable = with_columns(
        with_dim(vectors, datasets).where(f"NOT {IS_USABLE_VECTOR}"),
        reason=_FIRST_ERROR_EXPR,
    )
    return unusable.selectExpr(
        "* EXCEPT (embedding, dim)", f"int(CASE reason {when_clauses} END) AS component"
    ).distinct()


def summarise_shapes(
    vectors: DataFrame, datasets: DataFrame, roles: tuple[str, ...]
) -> DataFrame:
    """Summarise row counts and vector lengths per dataset and role, checking them against the declared dimension.

    ``vectors`` must have ``dataset``, ``role``, ``row_id`` and ``embedding`` columns.
    """
    lengths = vectors.selectExpr(
        "dataset", "role", "row_id", "array_size(embedding) AS length"
    ).distinct()
    counts = aggregate(lengths, ["dataset", "role", "length"], n="count(*)")
    expected = datasets.selectExpr("dataset", "dim", f"explode(array{roles}) AS role")
    summary = aggregate(
        expected.join(counts, ["dataset", "role"], "left"),
        ["dataset", "role"],
        n_rows="coalesce(sum(n), 0)",
        n_null="coalesce(sum(n) FILTER (WHERE length IS NULL), 0)",
        n_wrong_length="coalesce(sum(n) FILTER (WHERE length != dim), 0)",
        min_length="min(length)",
        max_length="max(length)",
    )
    verdict_expr = first_matching_label(
        {"missing": "n_rows = 0", "mismatch": "n_null + n_wrong_length > 0"}, "'ok'"
    )
    return with_columns(summary, verdict=verdict_expr)
