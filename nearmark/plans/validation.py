"""Jobs that validate built datasets and decoded collections."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearmark.operators import audit, catalog, cleaning, pairs, statistics
from nearmark.plans.inputs import ID_COLUMNS, read_usable_vectors, read_vectors_by_role
from nearmark.runtime import CheckpointedFrame, frees_scratch, output_folder, pin
from nearmark.sinks.reports import report
from nearmark.sources.blocks import BlockStore
from nearmark.sources.store import FileStore
from nearmark.sources.tables import read_table
from nearmark.storage import Folder

log = logging.getLogger(__name__)

DATASETS_PREFIX = "datasets/"
SHAPE_COLUMNS = ("dim", "n_base", "n_query", "gt_k")
FINDING_COLUMNS = ("errors", "warnings", "status")


def open_dataset_store(spark: SparkSession, tables: str) -> BlockStore:
    """Open a block store over the files under ``datasets/``."""
    return BlockStore.open(spark, tables, f"startswith(file_path, '{DATASETS_PREFIX}')")


def _verify_catalog(store: FileStore, root: str = DATASETS_PREFIX) -> DataFrame:
    return catalog.verify(store, catalog.open_catalog(store, root))


def validate_datasets(
    store: FileStore,
    folder: Folder,
    root: str = "",
    listed: DataFrame | None = None,
    sample: audit.Sample | None = None,
) -> CheckpointedFrame:
    """Validate every dataset under ``root``, or the ``listed`` ones; see :func:`~nearmark.operators.catalog.look_up`.

    Writes the reports ``datasets_with_findings`` and ``validation_summary``. The summary columns are also exposed as
    the result's ``measures``. If ``sample`` is given, datasets that pass the structural checks also have their ground
    truth audited on a sample of queries.
    """
    checked_df = (
        _verify_catalog(store, root)
        if listed is None
        else catalog.verify(store, catalog.look_up(store, listed))
    )
    if sample:
        checked_df = audit.audit_sample(store, pin(checked_df), sample)
    results = pin(checked_df.drop(*catalog.ROLES), **catalog.SUMMARY_AGGREGATES)
    summary = results.measures
    report(results.frame.where("status != 'OK'"), folder, "datasets_with_findings")
    summary_df = checked_df.sparkSession.createDataFrame(
        pa.Table.from_pylist([summary])
    )
    report(summary_df, folder, "validation_summary", logging.DEBUG)
    level, outcome = (
        (logging.INFO, "passed") if summary["passed"] else (logging.WARNING, "failed")
    )
    log.log(
        level,
        "validation %s: %d of %d datasets have errors",
        outcome,
        summary["n_fail"],
        summary["n_datasets"],
    )
    return results


@frees_scratch
def discover_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the catalog of built datasets, using only the file listing.

    A dataset is a non-hidden ``datasets/NAME/`` folder containing a ``PREFIX_base`` file. Paths of missing
    query and ground-truth files are null.
    """
    datasets_df = catalog.discover(
        read_table(spark, tables, "stored_files").select("file_path"), DATASETS_PREFIX
    )
    return datasets_df.selectExpr(
        "dataset",
        *(f"{role}.file_path AS {role}_path" for role in ("base", "query", "gt")),
    )


@frees_scratch
def verify_datasets(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the shapes, errors, warnings and status of every built dataset.

    Corrupt files, mismatched dimensions or row counts, and out-of-range neighbour ids are errors. A missing
    query or ground-truth file is only a warning. No nearest-neighbour search is run.
    """
    results = validate_datasets(
        open_dataset_store(spark, tables),
        output_folder(spark, output, "validation"),
        DATASETS_PREFIX,
    )
    return results.frame.select("dataset", *SHAPE_COLUMNS, *FINDING_COLUMNS)


@frees_scratch
def verify_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Run the :func:`verify_datasets` checks on stored files whose names or layouts are not auto-discovered.

    ``listed`` has the columns ``dataset``, ``base_path``, ``query_path`` and ``gt_path``. It defaults to the recipes
    with binary file inputs, ignoring their limits. A missing base file is also an error.
    """
    if listed is None:
        listed = read_table(spark, tables, "recipes").where(
            "flow IN ('split', 'corpus', 'published')"
        )
    store = BlockStore.open(spark, tables).only(catalog.listed_files(listed))
    results = validate_datasets(
        store, output_folder(spark, output, "validation"), listed=listed
    )
    return results.frame.select("dataset", *SHAPE_COLUMNS, *FINDING_COLUMNS)


@frees_scratch
def verify_datasets_audited(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    sample: audit.Sample = audit.Sample(),
) -> DataFrame:
    """Return the status of every built dataset after auditing its ground truth on sampled queries.

    Only complete, error-free datasets are audited. A query passes if its stored ids match its true nearest
    neighbours, ignoring order.
    """
    results = validate_datasets(
        open_dataset_store(spark, tables),
        output_folder(spark, output, "validation"),
        DATASETS_PREFIX,
        sample=sample,
    )
    return results.frame.select("dataset", "gt_sampled", "gt_passed", "status")


@frees_scratch
def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single-row summary of whether the built datasets are ready for release.

    Counts datasets by their :func:`verify_datasets` status. Warnings are allowed; any failure or an empty
    catalog fails validation.
    """
    store = open_dataset_store(spark, tables)
    return catalog.summarise_validation(_verify_catalog(store))


@frees_scratch
def audit_ground_truth_full(spark: SparkSession, tables: str) -> DataFrame:
    """Compare stored neighbour lists with exact search results for every query of every structurally valid dataset.

    ``same_set`` requires identical id sets, ``valid_with_ties`` also accepts different tie-breaking among
    equidistant rows, and ``in_order`` checks that distances are non-decreasing along the list.
    """
    store = open_dataset_store(spark, tables)
    return audit.audit_all(store, pin(_verify_catalog(store)))


@frees_scratch
def identify_ground_truth_metric(
    spark: SparkSession, tables: str, least_agreement: float = 0.9
) -> DataFrame:
    """Measure each distance metric's agreement with all of a dataset's stored neighbour lists.

    The files do not record which metric produced them. When a Euclidean audit fails, this distinguishes incorrect
    ground truth (``verdict`` is 'none') from ground truth computed with inner product or cosine.
    """
    store = open_dataset_store(spark, tables)
    return audit.agreement_by_metric(
        store, pin(_verify_catalog(store)), least_agreement
    )


@frees_scratch
def check_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row counts and vector dimensions of each dataset's base, query and learn sets.

    ``verdict`` is 'missing' for an empty set, 'mismatch' if any vector is null or does not have the declared
    dimension, and 'ok' otherwise.
    """
    vectors_df = read_vectors_by_role(spark, tables, *ID_COLUMNS)
    return cleaning.summarise_shapes(
        vectors_df, read_table(spark, tables, "vector_sets"), tuple(ID_COLUMNS)
    )


@frees_scratch
def check_vector_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return every base, query and learn vector that is unusable for search, with the reason.

    For null, NaN or infinite values, ``component`` is the index of the first occurrence.
    """
    return cleaning.find_unusable_vectors(
        read_vectors_by_role(spark, tables, *ID_COLUMNS),
        read_table(spark, tables, "vector_sets"),
    )


@frees_scratch
def check_id_range(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per dataset, the candidate ids that reference a base row, and classify those that do not.

    An id is 'too_big' if it exceeds the dataset's maximum id, and 'in_gap' if it is in range but has no row.
    """
    return pairs.classify_ids(
        read_table(spark, tables, "candidate_pairs"),
        read_table(spark, tables, "base_vectors"),
    )


@frees_scratch
def check_query_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return the queries that are exact duplicates of a vector in their base set.

    Such queries have a neighbour at distance 0, which makes the benchmark artificially easy.
    """
    return statistics.overlap(
        read_usable_vectors(spark, tables, "base"),
        read_usable_vectors(spark, tables, "query"),
    )
