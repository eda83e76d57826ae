"""Split files into base and held-out query sets without exploding their slabs into rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import aggregate, extend_schema_ddl
from nearmark.operators.ordering import NARROW_ROW_BYTES, positions, with_running_total
from nearmark.operators.published_draw import sample_like_numpy
from nearmark.operators.sampling import DEFAULT_SEED, sample_ids
from nearmark.runtime import pin, repartition_for_expansion
from nearmark.sources.layouts import ROW_BYTES
from nearmark.sources.slabs import SLAB_COLUMNS, SlabMatrix

SPAN_ROWS = 1 << 16
SAMPLERS = ("hash", "numpy")


def sample_positions(
    sizes: DataFrame, total_rows: int, most_held: int, seed: int, sampler: str
) -> DataFrame:
    """Sample ``n_held`` of the ``n_rows`` positions of each ``dataset`` in ``sizes``, returned as ``source_id``.

    The 'hash' sampler selects the smallest MD5 hashes of ``SEED:POSITION``; 'numpy' reproduces samples drawn
    with NumPy's ``Generator.choice``.
    """
    if sampler not in SAMPLERS:
        raise ValueError(f"sampler must be one of {SAMPLERS}, not {sampler!r}")
    if sampler == "numpy":
        return sample_like_numpy(sizes, most_held, seed)
    candidates = positions(sizes, "n_rows", "source_id", total_rows)
    return sample_ids(
        candidates, ["n_held", "dataset"], "source_id", most_held, seed, fewer="n_held"
    ).drop("n_held")


def _split_slab(piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a single-row batch, whose slab must lie within one span, into a base slab and a query slab."""
    matrix = SlabMatrix(piece)
    holdout_ids = piece["held"][0].values.to_numpy()
    source_ids = matrix.positions()
    repaired_records = matrix.mended()
    is_query = np.isin(source_ids, holdout_ids)
    query_offset = piece["before"][0].as_py() + np.searchsorted(
        holdout_ids, source_ids[0]
    )
    for role, first_row, mask in (
        ("base", source_ids[0] - query_offset, ~is_query),
        ("query", query_offset, is_query),
    ):
        if (records := repaired_records[mask]).size:
            data = arrow.to_binary_array(records, [records.size])
            yield arrow.labelled(
                piece,
                ["dataset", "layout", "dim"],
                role=[role],
                first_row=[first_row],
                data=data,
            )


class FileHoldout:
    """A seeded sample of ``n_held`` of the ``n_rows`` positions of each dataset in ``sizes``.

    The sample is stored as one short list per span of positions, plus the number sampled in earlier spans,
    which is enough to renumber any row. See :func:`sample_positions` for the samplers.
    """

    def __init__(
        self,
        sizes: DataFrame,
        total_rows: int,
        most_held: int,
        seed: int = DEFAULT_SEED,
        sampler: str = "hash",
    ):
        sampled = sample_positions(sizes, total_rows, most_held, seed, sampler)
        all_spans = sizes.selectExpr(
            "dataset",
            f"explode(sequence(0L, (n_rows - 1) DIV {SPAN_ROWS})) AS span",
            "n_rows",
            "NULL AS source_id",
        )
        span_entries = all_spans.union(
            sampled.selectExpr(
                "dataset", f"source_id DIV {SPAN_ROWS}", "NULL", "source_id"
            )
        )
        self._spans = pin(
            aggregate(
                span_entries,
                ["dataset", "span"],
                n_rows="max(n_rows)",
                held="sort_array(collect_list(source_id))",
            )
        )
        self._index = with_running_total(self._spans, ["dataset"], "span", "size(held)")
        self._total_rows = total_rows

    def split(self, slabs: DataFrame) -> DataFrame:
        """Split slabs that have a ``dataset`` column into renumbered slabs with a base or query ``role``."""
        last_row_expr = "(first_row + length(data) DIV stride - 1)"
        spans_expr = f"explode(sequence(first_row DIV {SPAN_ROWS}, {last_row_expr} DIV {SPAN_ROWS})) AS span"
        with_spans = slabs.selectExpr(
            "dataset", *SLAB_COLUMNS, f"{ROW_BYTES} AS stride"
        ).selectExpr("*", spans_expr)
        start_expr = f"greatest(first_row, span * {SPAN_ROWS})"
        length_expr = (
            f"least(((span + 1) * {SPAN_ROWS} - {start_expr}) * stride, length(data))"
        )
        slices = with_spans.selectExpr(
            "* EXCEPT (first_row, data)",
            f"substring(data, int(({start_expr} - first_row) * stride) + 1, int({length_expr})) AS data",
            f"{start_expr} AS first_row",
        )
        schema = extend_schema_ddl(
            slabs,
            ["dataset", "layout", "dim"],
            "role string, first_row bigint, data binary",
        )
        joined = slices.join(self._spans.as_lookup(self._index), ["dataset", "span"])
        return joined.mapInArrow(arrow.flat_map_rows(_split_slab), schema)

    def query_origins(self) -> DataFrame:
        """Map each query's ``new_id`` to its ``source_id`` in the original file, per ``dataset``."""
        holdout_rows = self._index.selectExpr(
            "dataset", "before", "posexplode(held) AS (place, source_id)"
        )
        return holdout_rows.selectExpr(
            "dataset", "before + place AS new_id", "source_id"
        )

    def base_origins(self) -> DataFrame:
        """Map each base row's ``new_id`` to its ``source_id`` in the original file, per ``dataset``."""
        start_expr = f"span * {SPAN_ROWS}"
        base_ids_expr = f"array_except(sequence({start_expr}, least({start_expr} + {SPAN_ROWS}, n_rows) - 1), held)"
        spans = repartition_for_expansion(
            self._index, self._total_rows * NARROW_ROW_BYTES
        )
        base_rows = spans.selectExpr(
            "dataset",
            f"{start_expr} - before AS first_id",
            f"posexplode({base_ids_expr}) AS (place, source_id)",
        )
        return base_rows.selectExpr(
            "dataset", "first_id + place AS new_id", "source_id"
        )
