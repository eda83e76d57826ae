"""Skew-tolerant row numbering within groups of any size, ordered by arbitrary columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.ordering import with_running_total
from nearmark.runtime import pin, task_count

PARTITION_BITS = 32


def rank_within_group(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the group's row count as ``total``.

    ``group_col`` must be non-null. Nulls in ``order_cols`` sort first, and ties get consecutive positions. Rows are
    range-partitioned, which splits large groups and ties across partitions; a small lookup table of row counts then
    gives each group's starting offset in each partition.
    """
    checkpointed = pin(df)
    sort_keys = [group_col, *order_cols, "serial"]
    with_ids = with_columns(checkpointed.frame, serial="monotonically_increasing_id()")
    partitioned = with_ids.repartitionByRange(
        task_count(df.sparkSession, checkpointed.nbytes), *sort_keys
    ).sortWithinPartitions(sort_keys)
    sorted_df = pin(
        with_columns(
            partitioned,
            part="spark_partition_id()",
            serial="monotonically_increasing_id()",
        )
    ).frame
    partition_stats = pin(
        aggregate(
            sorted_df,
            [group_col, "part"],
            part_rows="count(*)",
            first_serial="min(serial)",
        )
    )
    offsets = partition_stats.as_lookup(
        with_running_total(
            partition_stats, [group_col], "part", "part_rows", PARTITION_BITS
        )
    )
    with_offsets = sorted_df.join(offsets, [group_col, "part"])
    return with_offsets.selectExpr(
        *df.columns, "before + serial - first_serial AS position", "total"
    )
