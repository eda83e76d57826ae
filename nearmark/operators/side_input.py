"""Process a large table block by block, with a per-group side input.

Searches, clustering and projections all compare vectors with per-dataset data: queries, centroids
or axes. A join would duplicate that data onto every row. Instead, each task receives it once and
processes whole blocks with matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.sql import MOST_LISTED_VALUES, aggregate, is_in, with_columns
from nearmark.runtime import (
    TASKS_PER_SLOT,
    CheckpointedFrame,
    cpu_bound_task_count,
    pin,
    row_bytes,
    stored_bytes,
    task_slots,
)

BLOCK_SIZE_SETTING = "spark.nearmark.blockBytes"
DEFAULT_BLOCK_BYTES = 48 << 20
BUFFER_BYTES = 8 << 20
MIN_SIDE_BLOCK_ROWS = 512
LARGEST_TASK_BYTES = 2 << 30
SAMPLED_BUFFERS = 24
TILE_KEYS = ["slot", "row_block", "side_block"]


class BlockTask:
    """Processes the rows of one group. Subclasses are constructed from that group's side input."""

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        """Process a non-empty block of rows and return any output that is ready."""
        raise NotImplementedError

    def finish(self) -> Iterable[pa.RecordBatch]:
        """Return the output accumulated over all blocks."""
        return ()


TaskFactory = Callable[[pa.Table], BlockTask]


def block_bytes(rows: DataFrame) -> int:
    """Return the configured size in bytes of each side of a tile."""
    return int(rows.sparkSession.conf.get(BLOCK_SIZE_SETTING, str(DEFAULT_BLOCK_BYTES)))


def map_with_side_input(
    rows: DataFrame,
    side_input: CheckpointedFrame,
    start: TaskFactory,
    schema: str,
    key: str = "dataset",
) -> DataFrame:
    """Run tasks that each receive their group's full side input, broadcast if small and shuffled otherwise."""
    if side_input.is_small:
        return map_with_broadcast(rows, side_input.frame, start, schema, key)
    return map_tiles(rows, side_input.frame, start, schema, key)


def max_scan_tasks(rows: DataFrame, nbytes: int | None = None) -> int:
    """Return the maximum task count for scanning ``rows``; pass ``nbytes`` if Spark cannot estimate their size.

    Every task accumulates state for each side row, so the count is kept low: a few tasks per slot,
    or more if needed to limit the work lost when a task fails.
    """
    return max(
        TASKS_PER_SLOT * task_slots(rows.sparkSession),
        (nbytes or stored_bytes(rows)) // LARGEST_TASK_BYTES,
    )


def map_with_broadcast(
    rows: DataFrame,
    side_df: DataFrame,
    start: TaskFactory,
    schema: str,
    key: str,
    nbytes: int | None = None,
    sample_every: int = 1,
) -> DataFrame:
    """Broadcast ``side_df`` and process ``rows`` without a shuffle. The caller must check that ``side_df`` fits.

    For a cheap sample, set ``sample_every`` to N > 1: only the leading rows of every Nth partition are processed,
    and the other partitions are skipped without being read.
    """
    spark = rows.sparkSession
    buffer_bytes = min(block_bytes(rows), BUFFER_BYTES)
    side_table = side_df.toArrow()
    side_broadcast = spark.sparkContext.broadcast(side_table)
    side_keys = side_table[key].unique()
    if len(side_keys) <= MOST_LISTED_VALUES:
        rows = rows.where(is_in(key, side_keys.to_pylist()))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if TaskContext.get().partitionId() % sample_every:
            return
        side_by_group = dict(arrow.groups(side_broadcast.value, key))
        tasks = {}
        for buffer in islice(
            arrow.rebatch_by_bytes(batches, buffer_bytes),
            SAMPLED_BUFFERS if sample_every > 1 else None,
        ):
            for group, block in arrow.groups(buffer, key):
                if group in side_by_group and group not in tasks:
                    tasks[group] = start(side_by_group[group])
                if group in tasks:
                    yield from tasks[group].add(block)
        for task in tasks.values():
            yield from task.finish()

    return rows.coalesce(max_scan_tasks(rows, nbytes)).mapInArrow(
        process_partition, schema
    )


def map_tiles(
    rows: DataFrame,
    side_df: DataFrame,
    start: TaskFactory,
    schema: str,
    key: str,
    side_row_bytes: str | None = None,
    row_sizes_df: DataFrame | None = None,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Shuffle both tables into tiles of bounded size, regardless of group size or skew.

    A group's rows are hashed into blocks, and each block is paired with all side rows of the group. If
    ``side_row_bytes`` (a SQL expression for a side row's memory use in a task) is given, the side input
    is also hashed into blocks and a task runs for each pair of blocks. Passing ``row_sizes_df``, with the
    key and ``row_size`` of every row, avoids an extra scan to measure ``rows``.

    A task only keeps one tile's side input in memory. Rows are streamed through it, sorted by
    ``sort_cols``, and output is emitted incrementally.
    """
    if row_sizes_df is None:
        row_sizes_df = rows.selectExpr(key, f"{row_bytes(rows)} AS row_size")
    grid_df, shuffle_bytes = _plan_tile_grid(row_sizes_df, side_df, key, side_row_bytes)
    num_partitions = cpu_bound_task_count(
        rows.sparkSession, TASKS_PER_SLOT * shuffle_bytes
    )
    # Assigning a group's tiles round-robin balances partitions better than hashing each tile.
    slot_expr = f"int(pmod(hash({key}) + row_block * side_blocks + side_block, {num_partitions}))"

    def assign_tiles(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        columns = ", ".join(df.columns)
        # Salt with the partition id to spread heavily duplicated rows. The id is stable across task retries.
        replicated_df = df.join(grid_df, key).selectExpr(
            "*",
            f"pmod(xxhash64(spark_partition_id(), {columns}), {prefix}_blocks) AS {prefix}_block",
            f"explode(sequence(0L, {other_prefix}_blocks - 1)) AS {other_prefix}_block",
        )
        return with_columns(replicated_df, slot=slot_expr).selectExpr(
            *TILE_KEYS, key, f"struct({columns}) AS {prefix}_values"
        )

    output_schema = arrow.ddl_to_arrow_schema(schema)
    buffer_bytes = min(block_bytes(rows), BUFFER_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile = side_table = None
        for (*tile, is_row), tile_batches in _group_batches(
            batches, [*TILE_KEYS, key, "is_row"]
        ):
            struct_col = "row_values" if is_row else "side_values"
            unpacked_batches = (
                pa.RecordBatch.from_struct_array(batch[struct_col])
                for batch in tile_batches
            )
            if not is_row:
                current_tile, side_table = (
                    tile,
                    pa.Table.from_batches(unpacked_batches).combine_chunks(),
                )
            elif tile == current_tile:
                yield from (
                    batch.cast(output_schema)
                    for batch in _run_task(
                        start(side_table),
                        arrow.rebatch_by_bytes(unpacked_batches, buffer_bytes),
                    )
                )
                side_table = None

    combined_df = assign_tiles(side_df, "side", "row").unionByName(
        assign_tiles(rows, "row", "side"), allowMissingColumns=True
    )
    partitioned_df = with_columns(
        combined_df.repartitionById(num_partitions, "slot"),
        is_row="row_values IS NOT NULL",
    )
    side_first_df = partitioned_df.sortWithinPartitions(
        *TILE_KEYS, key, "is_row", *(f"row_values.{name}" for name in sort_cols)
    )
    return side_first_df.mapInArrow(process_partition, schema)


def _group_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys``, yielding each group's key values and batches."""
    runs = (
        run
        for batch in batches
        for run in arrow.split_runs(batch, arrow.mark_run_starts(batch, keys))
    )
    return groupby(runs, lambda run: [run[key][0].as_py() for key in keys])


def _run_task(task: BlockTask, blocks: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield from task.add(block)
    yield from task.finish()


def _plan_tile_grid(
    rows: DataFrame, side_df: DataFrame, key: str, side_row_bytes: str | None
) -> tuple[DataFrame, float]:
    """Return the row and side block counts per group, and the estimated total shuffle size in bytes.

    If the side input can be split, it is split to fit a task, and further if its group has a
    disproportionate share of the total work.
    """
    max_block_bytes = block_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    sizes_df = rows.selectExpr(key, "row_size", "NULL AS side_size").union(
        side_df.selectExpr(key, "NULL", side_row_bytes or row_bytes(side_df))
    )
    totals_df = aggregate(
        sizes_df,
        [key],
        rows_bytes="sum(row_size)",
        side_bytes="sum(side_size)",
        side_rows="count(side_size)",
    )
    group_stats = pin(
        totals_df.where("rows_bytes > 0 AND side_rows > 0").selectExpr(
            "*",
            "double(rows_bytes) * side_rows AS work",
            f"ceil(rows_bytes / {max_block_bytes}) AS row_blocks",
            (
                f"ceil(side_bytes / {max_block_bytes}) AS side_blocks"
                if side_row_bytes
                else "1L AS side_blocks"
            ),
        ),
        work="coalesce(sum(work), 1)",
        moved_bytes="sum(double(rows_bytes) * side_blocks + double(side_bytes) * row_blocks)",
    )
    grid_df = group_stats.as_lookup()
    if side_row_bytes:
        balanced_blocks_expr = (
            f"ceil({parallelism} * work / {group_stats.measures['work']}D / row_blocks)"
        )
        capped_blocks_expr = (
            f"least({balanced_blocks_expr}, side_rows DIV {MIN_SIDE_BLOCK_ROWS})"
        )
        grid_df = with_columns(
            grid_df, side_blocks=f"greatest(side_blocks, {capped_blocks_expr})"
        )
    return grid_df, group_stats.measures["moved_bytes"]
