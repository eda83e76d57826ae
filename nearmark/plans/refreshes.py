"""Jobs that refresh stale ground truth for built datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import signature
from nearmark.functions.sql import with_columns
from nearmark.operators import catalog
from nearmark.operators.search import DEFAULT_K, explode_neighbors
from nearmark.plans.validation import DATASETS_PREFIX, open_dataset_store
from nearmark.runtime import frees_scratch, output_folder
from nearmark.sinks.benchmarks import BenchmarkFolder, checkpoint_searches
from nearmark.sinks.commits import amend
from nearmark.sources.layouts import infer_file_shapes
from nearmark.sources.store import FileStore


def refresh(
    store: FileStore, target: BenchmarkFolder, root: str = "", k: int = DEFAULT_K
) -> DataFrame:
    """Recompute ground truth that is missing, invalid, or older than its base or query file.

    New files are written to the same relative paths in ``target``, which may be the store's own folder, and replace
    the old entries in the manifests of committed datasets. Datasets are skipped if their base or query file is missing
    or invalid, or if the two differ in dimension. Returns the new ground truth.
    """
    is_stale = "gt IS NULL OR gt.problem IS NOT NULL OR gt.modified_at < greatest(base.modified_at, query.modified_at)"
    datasets_df = catalog.discover(infer_file_shapes(store.files()), root)
    stale_df = with_columns(
        datasets_df.where(
            f"{catalog.sound('base', 'query')} AND base.dim = query.dim AND ({is_stale})"
        ),
        file_path=r"regexp_replace(base.file_path, r'base\.[fb]vecs\z', 'groundtruth.ivecs')",
        signature=signature("base", "query", "gt", str(k)),
    )
    searches = checkpoint_searches(stale_df)
    if written_files := target.write_ground_truth(store, searches, k):
        amend(written_files.frame.where("problem IS NULL"), target.folder)
    return explode_neighbors(target.neighbor_lists(searches))


@frees_scratch
def refresh_ground_truth(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run :func:`refresh` on the built datasets."""
    return refresh(
        open_dataset_store(spark, tables),
        BenchmarkFolder(spark, output_folder(spark, output, "refreshed")),
        DATASETS_PREFIX,
    )
