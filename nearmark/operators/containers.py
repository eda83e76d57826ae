"""Process arrays from HDF5 benchmark containers, given as ``container``, ``array_name``, ``row_no`` and ``cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, first_matching_label

# The HDF5 array name for each role. Names must match exactly.
ARRAY_NAMES = {"base": "train", "query": "test", "groundtruth": "neighbors"}
KNOWN_ARRAYS = tuple(ARRAY_NAMES.values())
ROLE_EXPR = first_matching_label(
    {role: f"array_name = '{name}'" for role, name in ARRAY_NAMES.items()}
)


def map_arrays_to_roles(rows: DataFrame, k: int) -> DataFrame:
    """Return the rows of known arrays, with a float32 ``embedding`` or the first ``k`` int32 ``neighbor_ids``.

    A null component becomes NaN. An id that is null or overflows int32 becomes the padding id -1.
    """
    ids_expr = (
        f"transform(slice(cells, 1, {k}), id -> coalesce(try_cast(id AS int), -1))"
    )
    return rows.where(f"array_name IN {KNOWN_ARRAYS}").selectExpr(
        "container",
        f"{ROLE_EXPR} AS role",
        "row_no",
        "IF(role = 'groundtruth', NULL, transform(cells, x -> coalesce(float(x), float('nan')))) AS embedding",
        f"IF(role = 'groundtruth', {ids_expr}, NULL) AS neighbor_ids",
    )


def missing_arrays(rows: DataFrame) -> DataFrame:
    """Return one row for each known array that is missing from a container."""
    present_arrays = aggregate(
        rows,
        ["container"],
        names=f"collect_set(array_name) FILTER (WHERE array_name IN {KNOWN_ARRAYS})",
    )
    return present_arrays.selectExpr(
        "container", f"explode(array_except(array{KNOWN_ARRAYS}, names)) AS array_name"
    )
