"""Reader for files stored in a table as numbered binary blocks."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.checksums import share
from nearmark.functions.sql import (
    MOST_LISTED_VALUES,
    aggregate,
    is_in,
    over,
    with_columns,
)
from nearmark.operators.ordering import MAX_ROW_COPIES, with_running_total
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sources.layouts import FILE_HEADER_BYTES, HEAD_BYTES, ROW_BYTES
from nearmark.sources.tables import read_table

# A span covers 64 consecutive block numbers, so it is at most 4 MiB with blocks of up to 64 KiB.
SPAN_BITS = 6
SPAN_KEYS = ["span", "file_path"]
SPANS_WORTH_SKIPPING = 1000


def _ordered_concat_sql(value: str, order_by: str) -> str:
    return f"listagg({value}) WITHIN GROUP (ORDER BY {order_by})"


class BlockStore:
    """A :class:`~nearmark.sources.store.FileStore` backed by a file listing and a block table.

    A file consists of its deduplicated blocks in ``block_no`` order. Blocks may be duplicated, have
    gaps in their numbering and be split at any byte. Whole files are never assembled in one task:
    blocks are concatenated per span, and an index of span sizes gives each span's file offset.
    """

    def __init__(self, listing: DataFrame, blocks: DataFrame):
        self._listing, self._all_blocks = listing, blocks

    @classmethod
    def open(cls, spark: SparkSession, tables: str, where: str = "true") -> BlockStore:
        """Open the files stored in a table folder, filtered by the SQL predicate ``where`` on ``file_path``."""
        return cls(
            *(
                read_table(spark, tables, name).where(where)
                for name in ("stored_files", "file_blocks")
            )
        )

    def only(self, paths: DataFrame) -> BlockStore:
        """Return a store restricted to the ``file_path`` values in ``paths``, to avoid processing other files."""
        return BlockStore(
            self._listing.join(paths, "file_path", "left_semi"), self._all_blocks
        )

    def _blocks_of(self, files: DataFrame) -> DataFrame:
        """Return the blocks of the given distinct files. Short file lists use a filter to enable data skipping."""
        paths = [
            row.file_path
            for row in files.select("file_path").take(MOST_LISTED_VALUES + 1)
        ]
        if len(paths) <= MOST_LISTED_VALUES:
            blocks = self._all_blocks.where(is_in("file_path", paths))
        else:
            blocks = self._all_blocks.join(
                pin(files.select("file_path")).as_lookup(), "file_path", "left_semi"
            )
        return with_columns(blocks, span=f"shiftright(block_no, {SPAN_BITS})")

    @cached_property
    def _blocks(self) -> DataFrame:
        return self._blocks_of(self._listing)

    @cached_property
    def _spans(self) -> CheckpointedFrame:
        block_metadata = self._blocks.selectExpr(
            *SPAN_KEYS,
            "block_no",
            "length(payload) AS block_bytes",
            f"substring(payload, 1, {HEAD_BYTES}) AS head",
        )
        deduplicated = aggregate(
            block_metadata.where("block_bytes > 0"),
            block_metadata.columns,
            deliveries="count(*)",
        )
        head = f"substring({_ordered_concat_sql('head', 'block_no')}, 1, {HEAD_BYTES})"
        spans = aggregate(
            deduplicated,
            SPAN_KEYS,
            span_bytes="sum(block_bytes)",
            deliveries="sum(deliveries)",
            head=head,
        )
        return pin(spans, busiest_span="max(deliveries)")

    @cached_property
    def _index(self) -> DataFrame:
        return with_running_total(
            self._spans, ["file_path"], "span", "span_bytes", 64 - SPAN_BITS
        )

    def files(self) -> DataFrame:
        head = _ordered_concat_sql(f"IF(before < {HEAD_BYTES}, head, NULL)", "span")
        file_metadata = aggregate(
            self._index, ["file_path"], file_bytes="sum(span_bytes)", head=head
        )
        return with_columns(
            self._listing.join(
                self._spans.as_lookup(file_metadata), "file_path", "left"
            ),
            file_bytes="coalesce(file_bytes, 0)",
            head=f"coalesce(substring(head, 1, {HEAD_BYTES}), X'')",
            commit="string(NULL)",
        )

    def checksum_shares(self, files: DataFrame) -> DataFrame:
        block_crcs = self._blocks_of(files).selectExpr(
            *SPAN_KEYS, "block_no", "length(payload) AS n", "crc32(payload) AS crc"
        )
        with_offsets = block_crcs.distinct().join(
            self._spans.as_lookup(self._index.select(*SPAN_KEYS, "before")), SPAN_KEYS
        )
        with_end_byte = with_columns(
            with_offsets, end_byte=f"before + sum(n) {over(SPAN_KEYS, 'block_no')}"
        )
        return with_end_byte.select(
            "file_path", share("crc", "end_byte").alias("share")
        )

    def read(self, requests: DataFrame, nbytes: int | None = None) -> DataFrame:
        """Read the requested rows as slabs. Payloads are shuffled once, or twice for rows that cross a span boundary."""
        labels = requests.columns
        spans = self._assembled(pin(self._wanted_spans(requests)))

        def slice_sql(start: str, end: str) -> str:
            return (
                f"substring(data, int({start} - span_start) + 1, int({end} - {start}))"
            )

        complete_rows = spans.where("rows_start < rows_end").selectExpr(
            *labels,
            "rows_start DIV stride AS first_row",
            f"{slice_sql('rows_start', 'rows_end')} AS data",
        )
        fragments = spans.where(
            "part_start < rows_start OR rows_end < part_end"
        ).selectExpr(
            *labels,
            "stride",
            f"""stack(2, part_start, {slice_sql("part_start", "rows_start")},
                         rows_end, {slice_sql("rows_end", "part_end")}) AS (fragment_start, fragment)""",
        )
        row_fragments = with_columns(
            fragments.where("length(fragment) > 0"),
            first_row="fragment_start DIV stride",
        )
        reassembled_rows = aggregate(
            row_fragments,
            [*labels, "first_row"],
            data=_ordered_concat_sql("fragment", "fragment_start"),
        )
        return complete_rows.unionByName(reassembled_rows)

    def _assembled(self, wanted: CheckpointedFrame) -> DataFrame:
        """Return the requested spans with their concatenated block payloads in ``data``."""
        should_prune = self._spans.rows - wanted.rows > SPANS_WORTH_SKIPPING
        blocks = (
            self._blocks_of(wanted.frame.select("file_path").distinct())
            if should_prune
            else self._blocks
        )
        needed_blocks = blocks.join(wanted.as_lookup(), SPAN_KEYS, "left_semi")
        # Deduplicate after the shuffle by span, unless there are enough duplicates to need a separate shuffle.
        is_skewed = self._spans.measures["busiest_span"] > MAX_ROW_COPIES << SPAN_BITS
        deduplicated = (
            needed_blocks if is_skewed else needed_blocks.repartition(*SPAN_KEYS)
        ).dropDuplicates([*SPAN_KEYS, "block_no"])
        return aggregate(
            deduplicated, SPAN_KEYS, data=_ordered_concat_sql("payload", "block_no")
        ).join(wanted.as_lookup(), SPAN_KEYS)

    def _wanted_spans(self, requests: DataFrame) -> DataFrame:
        """Join each request to the spans it overlaps. Offsets are relative to the file's first row.

        ``part_start`` to ``part_end`` is the byte range requested from a span; ``rows_start`` to
        ``rows_end`` is the subrange that contains complete rows.
        """
        index = self._spans.as_lookup(
            self._index.select(*SPAN_KEYS, "before", "span_bytes")
        )
        return (
            requests.join(index, "file_path")
            .selectExpr(
                *requests.columns,
                "span",
                f"{ROW_BYTES} AS stride",
                f"before - {FILE_HEADER_BYTES} AS span_start",
                "greatest(span_start, 0) AS part_start",
                "least(span_start + span_bytes, n_rows * stride) AS part_end",
                "least(part_start + pmod(-part_start, stride), part_end) AS rows_start",
                "greatest(part_end - part_end % stride, rows_start) AS rows_end",
            )
            .where("part_start < part_end")
        )
