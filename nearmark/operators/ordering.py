"""Row numbering and running totals that scale to groups of any size.

A window over a whole group would run in a single task. Instead, the ordering key is bucketed into
spans of 4,096 values. Windows are partitioned by span, and each span's starting offset comes from
a table with one row per span, which is bucketed recursively until it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.runtime import CheckpointedFrame, pin, repartition_for_expansion

SPAN_BITS = 12
LARGEST_WINDOW_ROWS = 1 << 20
MAX_ROW_COPIES = 8
NARROW_ROW_BYTES = 32


def with_running_total(
    table: CheckpointedFrame,
    keys: Sequence[str],
    order_column: str,
    weight: str,
    order_bits: int = 64,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over a group's preceding rows, and ``total``, the group's sum.

    ``order_column`` is an integer column of at most ``order_bits`` bits that is unique within a group.
    """
    if min(table.rows, 2**order_bits) <= LARGEST_WINDOW_ROWS:
        return with_columns(
            table.gathered,
            before=f"sum({weight}) {over(keys, order_column)} - {weight}",
            total=f"sum({weight}) {over(keys)}",
        )
    span_column = f"span_{order_bits}"
    rows = with_columns(
        table.frame, **{span_column: f"shiftright({order_column}, {SPAN_BITS})"}
    )
    spans = pin(aggregate(rows, [*keys, span_column], span_weight=f"sum({weight})"))
    offsets = with_running_total(
        spans, keys, span_column, "span_weight", order_bits - SPAN_BITS
    ).drop("span_weight")
    joined = rows.join(spans.as_lookup(offsets), [*keys, span_column])
    return with_columns(
        joined,
        before=f"before + sum({weight}) {over([*keys, span_column], order_column)} - {weight}",
    ).drop(span_column)


class DenseIdIndex:
    """Maps each group's distinct ids, in ascending order, to consecutive zero-based positions.

    The ids are scanned once and stored as bitmaps of 64-bit words, so little more than one bit per
    id is shuffled and stored. ``keys`` must not be null.
    """

    def __init__(self, ids: DataFrame, keys: Sequence[str], order_column: str):
        self._keys, self._order = list(keys), order_column
        bits = ids.selectExpr(
            *keys,
            f"shiftright({order_column}, 6) AS word",
            f"shiftleft(1L, int({order_column} & 63)) AS bit",
        )
        words = aggregate(
            bits, ["word", *keys], mask="bit_or(bit)", deliveries="count(*)"
        )
        spans = aggregate(
            with_columns(words, span=f"shiftright(word, {SPAN_BITS - 6})"),
            ["span", *keys],
            span_rows="sum(bit_count(mask))",
            deliveries="sum(deliveries)",
            words="sort_array(collect_list(struct(word, mask)))",
        )
        self._spans = pin(spans, n_ids="sum(span_rows)", busiest_span="max(deliveries)")
        self._starts = with_running_total(
            self._spans, keys, "span", "span_rows", 64 - SPAN_BITS
        )

    def ids(self, name: str) -> DataFrame:
        """Return each id with its keys, its position as column ``name`` and its group's ``total``."""
        word_ids_expr = "filter(sequence(64 * w.word, 64 * w.word + 63), (id, bit) -> getbit(w.mask, bit) = 1)"
        span_ids_expr = f"flatten(transform(words, w -> {word_ids_expr}))"
        spans = repartition_for_expansion(
            self._starts, self._spans.measures["n_ids"] * NARROW_ROW_BYTES
        )
        exploded = spans.selectExpr(
            *self._keys,
            "before",
            "total",
            f"posexplode({span_ids_expr}) AS (place, {self._order})",
        )
        return exploded.selectExpr(
            *self._keys, self._order, f"before + place AS {name}", "total"
        )

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` if duplicates would skew a span; otherwise return them unchanged."""
        is_skewed = self._spans.measures["busiest_span"] > MAX_ROW_COPIES << SPAN_BITS
        return rows.dropDuplicates([self._order, *self._keys]) if is_skewed else rows

    def place(self, rows: DataFrame, name: str, limit: str | None = None) -> DataFrame:
        """Add each row's position as column ``name``. ``rows`` must contain every id of their groups.

        Rows are deduplicated by id within a group and returned in runs of consecutive positions.
        ``limit`` is a SQL expression over the keys and ``total`` that caps the rows kept per group.
        """
        offsets = self._starts.drop("words", "span_rows", "deliveries")
        if limit is None:
            return self._numbered(self._in_spans(rows, offsets), rows.columns, name)
        return self._numbered(
            self._in_spans(rows, offsets.where(f"before < {limit}")),
            rows.columns,
            name,
            limit=limit,
        )

    def divide(self, rows: DataFrame, chosen_ids: DataFrame, name: str) -> DataFrame:
        """Like :meth:`place`, but flag rows in ``chosen_ids`` as ``is_chosen`` and number them separately.

        A span's offset for the remaining rows is its overall offset minus the chosen offset, so no second index is needed.
        """
        span_keys = ["span", *self._keys]
        chosen_by_span = aggregate(
            self._with_span(chosen_ids),
            span_keys,
            chosen_ids=f"collect_list({self._order})",
        )
        spans = self._starts.selectExpr(*span_keys, "before AS all_before").join(
            chosen_by_span.hint("merge"), span_keys, "left"
        )
        spans_with_chosen = pin(
            with_columns(spans, chosen_ids="coalesce(chosen_ids, array())")
        )
        offsets = spans_with_chosen.as_lookup(
            with_running_total(
                spans_with_chosen,
                self._keys,
                "span",
                "size(chosen_ids)",
                64 - SPAN_BITS,
            )
        )
        flagged = (
            self._with_span(self.thinned(rows))
            .join(offsets, span_keys)
            .selectExpr(
                *rows.columns,
                "span",
                f"array_contains(chosen_ids, {self._order}) AS is_chosen",
                "IF(is_chosen, before, all_before - before) AS before",
            )
        )
        return self._numbered(flagged, [*rows.columns, "is_chosen"], name, "is_chosen")

    def _with_span(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, span=f"shiftright({self._order}, {SPAN_BITS})")

    def _in_spans(self, rows: DataFrame, offsets: DataFrame) -> DataFrame:
        return self._with_span(self.thinned(rows)).join(
            self._spans.as_lookup(offsets), ["span", *self._keys]
        )

    def _numbered(
        self,
        rows: DataFrame,
        columns: list[str],
        name: str,
        *extra_keys: str,
        limit: str | None = None,
    ) -> DataFrame:
        span_window = over(["span", *self._keys, *extra_keys], self._order)
        numbered = with_columns(
            rows,
            row_position=f"before + dense_rank() {span_window} - 1",
            is_copy=f"{self._order} <=> lag({self._order}) {span_window}",
        )
        deduplicated = numbered.where(
            "NOT is_copy"
            if limit is None
            else f"NOT is_copy AND row_position < {limit}"
        )
        return deduplicated.selectExpr(
            *(column for column in columns if column != name), f"row_position AS {name}"
        )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_column: str,
    name: str,
    limit: str | None = None,
) -> DataFrame:
    """Number the distinct rows of each group from 0; see :meth:`DenseIdIndex.place`."""
    return DenseIdIndex(rows, keys, order_column).place(rows, name, limit)


def first_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order_column: str, count: int | str
) -> DataFrame:
    """Return up to ``count`` distinct rows per group, taking those with the smallest ``order_column``.

    ``count`` is a positive integer, or a SQL expression over the keys and ``total``, the group's size.
    """
    if isinstance(count, int) and count < 1:
        raise ValueError(f"count must be positive, not {count}")
    return number_rows(rows, keys, order_column, "place", str(count)).drop("place")


def repartition_by_position(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Repartition and sort rows so that each partition holds long runs of consecutive positions."""
    return rows.repartition(
        *keys, expr(f"shiftright({position}, {SPAN_BITS})")
    ).sortWithinPartitions(*keys, position)


def positions(counts: DataFrame, count: str, name: str, total: int) -> DataFrame:
    """Explode each row of ``counts`` into one row per position below ``count``, added as column ``name``.

    ``total`` is the estimated output row count and determines the number of partitions.
    """
    span_size = 1 << SPAN_BITS
    spans = counts.where(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count} - 1, {span_size}L)) AS span"
    )
    position_expr = (
        f"explode(sequence(span, least(span + {span_size}, {count}) - 1)) AS {name}"
    )
    return repartition_for_expansion(spans, total * NARROW_ROW_BYTES).selectExpr(
        *counts.columns, position_expr
    )
