"""SQL expressions for ``array<float>`` vectors. Arithmetic uses double precision."""

from __future__ import annotations

INFINITY = "float('inf')"

# Maps each integer element type to (Spark type, minimum value, maximum value).
INTEGER_TYPES = {
    "uint8": ("smallint", 0, 255),
    "int8": ("tinyint", -128, 127),
    "int32": ("int", -(2**31), 2**31 - 1),
}


def is_finite(vector: str) -> str:
    """Check that the vector is non-empty and has no null, NaN or infinite components. Never returns null.

    Unlike ``forall``, this supports codegen. It relies on ``array_contains`` returning null when it
    encounters a null element, and on NaN sorting above infinity.
    """
    return f"coalesce(NOT array_contains({vector}, -{INFINITY}) AND array_max({vector}) < {INFINITY}, false)"


def is_valid_vector(vector: str, dim: str) -> str:
    """Check that the vector is valid for search: exactly ``dim`` components, all finite. Never returns null."""
    return f"(coalesce(array_size({vector}) = {dim}, false) AND {is_finite(vector)})"


def is_scorable(vector: str, metric: str) -> str:
    """Check that the vector can be scored under ``metric``: it must be finite and, for cosine, non-zero."""
    return f"({is_finite(vector)} AND ({metric} != 'cosine' OR array_max({vector}) > 0 OR array_min({vector}) < 0))"


def squared_l2(left: str, right: str) -> str:
    """Compute the squared L2 distance, summing from the first component to the last."""
    differences = f"zip_with({left}, {right}, (x, y) -> double(x) - double(y))"
    return f"aggregate({differences}, 0D, (so_far, gap) -> so_far + gap * gap)"


def norm(vector: str) -> str:
    """Compute the L2 norm."""
    return (
        f"sqrt(aggregate({vector}, 0D, (so_far, x) -> so_far + double(x) * double(x)))"
    )


def unit_vector(vector: str, l2_norm: str) -> str:
    """Divide the vector by its ``l2_norm`` and round to float32. A zero vector is returned unchanged."""
    return (
        f"IF({l2_norm} = 0, {vector}, transform({vector}, x -> float(x / {l2_norm})))"
    )


def cast_to_integer_vector(vector: str, element_type: str) -> str:
    """Truncate the components toward zero, or return null if any of them does not fit ``element_type``."""
    spark_type, min_value, max_value = INTEGER_TYPES[element_type]
    in_range = f"array_min({vector}) > {min_value - 1}D AND array_max({vector}) < {max_value + 1}D"
    is_castable = f"array_size({vector}) = 0 OR ({in_range} AND {is_finite(vector)})"
    return f"IF({is_castable}, CAST({vector} AS array<{spark_type}>), NULL)"


def pad_ids(ids: str, width: int) -> str:
    """Pad or truncate to exactly ``width`` ids, using -1 for null and missing ids."""
    truncated = f"transform(slice(coalesce({ids}, array()), 1, {width}), id -> coalesce(id, -1L))"
    return f"slice(concat({truncated}, array_repeat(-1L, {width})), 1, {width})"
