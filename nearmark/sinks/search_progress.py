"""Resumable exact search over very large files, where an interrupted job loses at most one segment of work.

Spark retries the tasks of a lost executor, but its state does not outlive the application. Long searches are therefore
split into *segments* of consecutive base rows (``leg`` in column and setting names). After each segment, every query's
current top-k is committed with the number of rows searched. These results also bound the distances in the next segment,
which shuffles only candidates that can enter the top-k: for a randomly ordered base, about k / i per query in the i-th
segment, regardless of the number of tasks.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import aggregate, with_columns
from nearmark.operators.search import LISTS_SCHEMA, QUERY, SizedQueries
from nearmark.runtime import (
    CheckpointedFrame,
    Scratch,
    pin,
    repartition_for_expansion,
    task_slots,
)
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.folders import FolderStore
from nearmark.sources.layouts import ROW_BYTES
from nearmark.storage import Folder

log = logging.getLogger(__name__)

SEGMENT_SIZE_SETTING = "spark.nearmark.legBytes"
DEFAULT_SEGMENT_BYTES_PER_SLOT = 2 << 30
SEARCH_KEYS = ["dataset", "signature"]
PROGRESS_SCHEMA = f"dataset string, query_id bigint, {LISTS_SCHEMA}, signature string, rows_done bigint"


def get_segment_count(spark: SparkSession, base_bytes: int) -> int:
    """Return the number of segments for a search over ``base_bytes`` of data."""
    segment_bytes = int(
        spark.conf.get(
            SEGMENT_SIZE_SETTING,
            str(DEFAULT_SEGMENT_BYTES_PER_SLOT * task_slots(spark)),
        )
    )
    if segment_bytes < 1:
        raise ValueError(
            f"{SEGMENT_SIZE_SETTING} must be positive, not {segment_bytes}"
        )
    return max(1, math.ceil(base_bytes / segment_bytes))


class ResumableSearch:
    """Searches files in ``store`` for the neighbors of ``queries``, saving progress to the table at ``folder``.

    ``searches`` has each ``dataset`` with a ``signature`` of its base, queries and settings. Progress is reused only
    if the signature matches. It is tracked in rows, so a rerun may use a different segment size or cluster.
    """

    def __init__(
        self,
        store: FolderStore,
        searches: CheckpointedFrame,
        queries: SizedQueries,
        folder: Folder,
    ):
        self._store = store
        self._searches = searches
        self._queries = queries
        self._signed = searches.frame.select(*SEARCH_KEYS)
        self._progress = VersionedTable(
            searches.frame.sparkSession, folder, PROGRESS_SCHEMA, [*QUERY, "signature"]
        )

    def lists(self, ranges: DataFrame, base_bytes: int) -> DataFrame:
        """Return the same lists as :func:`~nearmark.operators.search.nearest_lists`, reading only unsearched ranges.

        ``ranges`` must cover entire base files, include a ``dataset`` column and total about ``base_bytes``.
        """
        n_segments = get_segment_count(ranges.sparkSession, base_bytes)
        with Scratch():
            pending_ranges = pin(self._unsearched(ranges, n_segments)).frame
            for segment, nbytes in sorted(
                aggregate(pending_ranges, ["leg"], nbytes="sum(slab_bytes)").collect()
            ):
                with Scratch():
                    self._advance(
                        pending_ranges.where(f"leg = {segment}"),
                        nbytes,
                        is_first=segment == 0,
                    )
                log.info("searched leg %d of %d", segment + 1, n_segments)
        return self._found().select(*QUERY, "neighbor_ids", "dists")

    def _found(self) -> DataFrame:
        return self._progress.read().join(
            self._searches.as_lookup(self._signed), SEARCH_KEYS, "left_semi"
        )

    def _unsearched(self, ranges: DataFrame, n_segments: int) -> DataFrame:
        """Return the pending ranges. Partly searched ones are redone in full, which is safe as IDs are deduplicated."""
        watermarks = self._searches.as_lookup(
            aggregate(self._found(), ["dataset"], rows_done="max(rows_done)")
        )
        segmented_ranges = with_columns(
            ranges.join(watermarks, "dataset", "left"),
            end_row=f"first_row + slab_bytes DIV {ROW_BYTES}",
            leg=f"floor(double(first_row) * {n_segments} / n_rows)",
        )
        return segmented_ranges.where("end_row > coalesce(rows_done, 0)").drop(
            "rows_done"
        )

    def _advance(self, ranges: DataFrame, nbytes: int, is_first: bool) -> None:
        base = self._store.fetch(repartition_for_expansion(ranges, nbytes))
        previous_lists = self._found()
        queries = (
            self._queries.after_pilot(base, nbytes)
            if is_first
            else self._queries.bounded_by(previous_lists, nbytes)
        )
        watermarks = aggregate(ranges, ["dataset"], rows_done="max(end_row)")
        progress_lookup = self._searches.as_lookup(
            self._signed.join(watermarks, "dataset")
        )
        self._progress.upsert(
            queries.nearest(base, previous_lists).join(progress_lookup, "dataset")
        )
