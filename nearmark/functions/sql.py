"""Helpers for DataFrame transformations written as SQL expression strings.

The sibling modules also return SQL strings, so their functions compose with f-strings and
work in ``where``, ``selectExpr`` and ``spark.sql``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MOST_LISTED_VALUES = 1000


def with_columns(frame: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(frame: DataFrame, keys: Sequence[str], **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return frame.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def extend_schema_ddl(
    frame: DataFrame, column_names: Sequence[str], extra_ddl: str
) -> str:
    """Build a DDL schema from the given columns of ``frame``, followed by ``extra_ddl``."""
    types = dict(frame.dtypes)
    return ", ".join([*(f"`{name}` {types[name]}" for name in column_names), extra_ddl])


def over(keys: Sequence[str], order_by: str | None = None) -> str:
    """Build a window ``OVER`` clause."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return (
        f"OVER ({partition} ORDER BY {order_by})" if order_by else f"OVER ({partition})"
    )


def is_in(column: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate that Spark can push down to scans. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
    ]
    return f"{column} IN ({', '.join(literals)})" if literals else "false"


def first_matching_label(conditions: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels of all true conditions, in the given order."""
    entries = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"array_compact(array({entries}))"


def collect_sorted_list(value: str, order_by: str) -> str:
    """Collect ``value`` into an array sorted by the ``order_by`` columns. Use only on groups of bounded size."""
    return f"sort_array(collect_list(struct({order_by}, {value} AS item))).item"
