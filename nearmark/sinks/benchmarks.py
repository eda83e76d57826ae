"""A benchmark output folder that tracks completed files for incremental reruns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import dataset_file_path, signature
from nearmark.functions.sql import aggregate, with_columns
from nearmark.functions.vectors import is_finite, pad_ids
from nearmark.operators.catalog import build_read_requests
from nearmark.operators.ordering import SPAN_BITS, positions
from nearmark.operators.search import DEFAULT_K, LISTS_SCHEMA, QUERY, SizedQueries
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sinks.reports import REPORTS_DIR
from nearmark.sinks.search_progress import ResumableSearch, get_segment_count
from nearmark.sinks.tables import VersionedTable
from nearmark.sinks.vector_files import write_or_report
from nearmark.sources.folders import FolderStore
from nearmark.sources.slabs import decode, encode
from nearmark.sources.store import FileStore
from nearmark.storage import Folder

OUTPUT_KEYS = ["file_path", "signature"]
SEARCH_SIDES = ("base", "query")


def checkpoint_searches(searches: DataFrame) -> CheckpointedFrame:
    """Checkpoint ``searches`` and measure the base and query sizes, which determine the number of read tasks."""
    return pin(
        searches,
        **{
            f"{role}_bytes": f"sum(4 * {role}.dim * {role}.n_rows)"
            for role in SEARCH_SIDES
        },
    )


def plan_searches(files: DataFrame, k: int) -> CheckpointedFrame:
    """Plan one ground-truth search per dataset from the planned base and query ``files``."""
    file_expr = "any_value(struct(file_path, layout, dim, n_rows, signature))"
    role_exprs = {
        role: f"{file_expr} FILTER (WHERE role = '{role}')" for role in SEARCH_SIDES
    }
    searches = with_columns(
        aggregate(files, ["dataset"], **role_exprs),
        file_path=dataset_file_path("dataset", "'groundtruth'", "'ivecs'"),
        signature=signature("base.signature || query.signature", str(k)),
    )
    return checkpoint_searches(searches)


def build_ground_truth_slabs(
    targets: DataFrame, neighbor_lists: DataFrame, k: int, total_queries: int
) -> DataFrame:
    """Build ivecs slabs with one row of ``k`` IDs, padded with -1, for each of a dataset's ``n_rows`` queries.

    ``targets`` has one row per ``dataset``, which is also the label column of the slabs.
    """
    placeholders = positions(targets, "n_rows", "query_id", total_queries).selectExpr(
        *QUERY, "NULL AS neighbor_ids"
    )
    combined = with_columns(
        placeholders.union(neighbor_lists.select(*QUERY, "neighbor_ids")),
        span=f"shiftright(query_id, {SPAN_BITS})",
    )
    ids_per_query = aggregate(
        combined.repartition("span", "dataset"),
        ["span", *QUERY],
        ids="any_value(neighbor_ids, true)",
    )
    records = ids_per_query.sortWithinPartitions("span", *QUERY).selectExpr(
        "dataset", "query_id AS vec_id", f"{pad_ids('ids', k)} AS embedding"
    )
    return encode(records, "ivecs")


class BenchmarkFolder:
    """The output folder for a job's datasets. Reruns recompute only unfinished outputs.

    Every output is planned with a ``signature`` of its inputs and settings. It is finished if its
    manifest had that signature when the folder was opened. The ivecs layout cannot store distances,
    so searches also save their full results in the ``_tables/neighbors`` table. Multi-segment
    searches save their progress in ``_tables/progress``, and a rerun resumes from there.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self.folder = folder
        self.store = FolderStore(spark, folder)
        names = [entry.base_name for entry in folder.entries()]
        output_names = [
            name for name in names if not name.startswith((".", "_tables", REPORTS_DIR))
        ]
        self._finished = (
            pin(FolderStore(spark, folder, output_names).files().select(*OUTPUT_KEYS))
            if output_names
            else None
        )
        schema = f"dataset string, query_id bigint, {LISTS_SCHEMA}, signature string"
        self._neighbors = VersionedTable(
            spark, folder / "_tables/neighbors", schema, [*QUERY, "signature"]
        )

    def unfinished(self, outputs: CheckpointedFrame) -> CheckpointedFrame:
        """Return the rows of ``outputs`` with no existing file matching their ``file_path`` and ``signature``."""
        if self._finished is None:
            return outputs
        return pin(
            outputs.frame.join(self._finished.as_lookup(), OUTPUT_KEYS, "left_anti"),
            **outputs.measured_by,
        )

    def write_ground_truth(
        self, store: FileStore, searches: CheckpointedFrame, k: int = DEFAULT_K
    ) -> CheckpointedFrame | None:
        """Run the unfinished ``searches`` as one batch and write their ground truth.

        Each search has a ``dataset``, ``base`` and ``query`` structs describing files in ``store``,
        and its output's ``file_path`` and ``signature``. Non-finite vectors keep their position but are
        never matched. The file is written last, so its presence implies that the neighbor lists are stored.
        Files with IDs that overflow int32 are listed in the ``refused_files`` report; their lists are still stored.
        Returns one row per pending file with its ``problem``, or None if nothing was pending.
        """
        pending = self.unfinished(searches)
        if not pending.rows:
            return None
        query_slabs = store.read(
            build_read_requests(pending.frame, "query"), pending.measures["query_bytes"]
        )
        finite_queries = decode(query_slabs, ["dataset"]).where(is_finite("embedding"))
        queries = SizedQueries(
            finite_queries.withColumnRenamed("vec_id", "query_id"), k
        )
        neighbor_lists = self._search(store, pending, queries)
        self._neighbors.upsert(
            neighbor_lists.join(
                pending.as_lookup().select("dataset", "signature"), "dataset"
            )
        )
        targets = pending.frame.select("dataset", *OUTPUT_KEYS, "query.n_rows")
        slabs = build_ground_truth_slabs(
            targets, self.neighbor_lists(pending), k, queries.count
        )
        return write_or_report(
            slabs.join(pending.as_lookup(targets), "dataset"), self.folder
        )

    def _search(
        self, store: FileStore, searches: CheckpointedFrame, queries: SizedQueries
    ) -> DataFrame:
        """Find the nearest neighbors, using pilot passes and segments only if the base is read in place.

        A block-based store would have to reassemble its blocks for each pass.
        """
        requests = build_read_requests(searches.frame, "base")
        nbytes = searches.measures["base_bytes"]
        if not isinstance(store, FolderStore):
            return queries.nearest(store.read(requests, nbytes))
        progress_folder = self.folder / "_tables/progress"
        if (
            get_segment_count(requests.sparkSession, nbytes) > 1
            or progress_folder.entries()
        ):
            return ResumableSearch(store, searches, queries, progress_folder).lists(
                store.ranges(requests), nbytes
            )
        base = store.read(requests, nbytes)
        return queries.after_pilot(base, nbytes).nearest(base)

    def neighbor_lists(self, searches: CheckpointedFrame) -> DataFrame:
        """Read the stored neighbor lists, with distances, of finished ``searches``."""
        current_lists = self._neighbors.read().join(
            searches.as_lookup(), ["dataset", "signature"], "left_semi"
        )
        return current_lists.drop("signature")
