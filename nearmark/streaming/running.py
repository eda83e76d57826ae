"""Read tables as streams and run streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearmark.runtime import SHUFFLE_PARTITIONS_SETTING, task_slots
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.tables import SCHEMAS, read_table, table_path
from nearmark.storage import Folder

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    folder: Folder,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a table's existing and new files, catching up in about ``num_batches`` micro-batches.

    A table stored as a directory is read in place. The file source cannot split a file across
    micro-batches, so a single-file table is staged once in ``folder`` as multiple part files and
    must not change afterwards.
    """
    df = read_table(spark, tables_dir, name)
    source = Folder.at(table_path(tables_dir, name))
    file_info = source.fs.get_file_info(source.path)
    if file_info.is_file:
        staging_table = VersionedTable(spark, folder / "_arrivals", SCHEMAS[name])
        staging_table.insist_on(f"{file_info.size}_{file_info.mtime_ns}")
        if not staging_table.versions():
            n_files = num_batches * max(1, df.rdd.getNumPartitions())
            staging_table.replace(df, maxRecordsPerFile=math.ceil(df.count() / n_files))
        df = staging_table.read()
        source = staging_table.versions()[0].folder
    files_per_batch = min(
        max(1, math.ceil(len(df.inputFiles()) / num_batches)), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source.uri)
    )


@contextmanager
def _tune_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the number of task slots, unless explicitly configured.

    Streaming queries cannot coalesce their shuffle partitions at runtime.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, str(task_slots(spark)))
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: Folder
) -> None:
    """Process all available input, resuming from the checkpoint in ``folder``, then stop."""
    with _tune_state_partitions(spark):
        query = (
            writer.trigger(availableNow=True)
            .option("checkpointLocation", (folder / "_checkpoint").uri)
            .start()
        )
    query.awaitTermination()
