"""Jobs that publish built datasets and verify file checksums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import sanitize_name
from nearmark.functions.sql import over, with_columns
from nearmark.operators import catalog
from nearmark.operators.checksums import verify_checksums, with_checksums
from nearmark.plans.validation import DATASETS_PREFIX, open_dataset_store
from nearmark.runtime import CheckpointedFrame, frees_scratch, output_folder, pin
from nearmark.sinks.commits import DatasetCommit, read_dataset_records
from nearmark.sinks.reports import REPORTS_DIR, report, write_report_if_nonempty
from nearmark.sinks.vector_files import PLAIN, staged_files
from nearmark.sources.blocks import BlockStore
from nearmark.sources.folders import FolderStore
from nearmark.sources.store import FileStore, build_whole_file_requests
from nearmark.storage import MAX_FILE_NAME_BYTES, UNFINISHED, Folder

RELEASE_COLUMNS = ["dataset", "role", "file_name", "file_bytes", "crc32"]


def _list_candidate_files(store: FileStore, root: str) -> CheckpointedFrame:
    """List the files of all built datasets, each with any ``errors`` that block its dataset's release."""
    learn_path = r"regexp_replace(base.file_path, r'base(\.[fb]vecs)\z', 'learn$1')"
    role_paths = f"'base', base.file_path, 'query', query.file_path, 'groundtruth', gt.file_path, 'learn', {learn_path}"
    verified_df = catalog.verify(store, catalog.open_catalog(store, root))
    expected_df = verified_df.selectExpr(
        "dataset", "errors", f"stack(4, {role_paths}) AS (role, file_path)"
    )
    existing_df = expected_df.join(
        store.files().select("file_path", "file_bytes").hint("merge"), "file_path"
    )
    files_df = with_columns(
        existing_df, file_name="substring_index(file_path, '/', -1)"
    )
    is_invalid_name = f"octet_length(file_name) > {MAX_FILE_NAME_BYTES} OR contains(file_name, chr(0))"
    errors = f"IF(bool_or({is_invalid_name}) {over(['dataset'])}, array_append(errors, 'impossible_file_name'), errors)"
    return pin(
        with_columns(files_df, errors=errors), n_passed="count_if(size(errors) = 0)"
    )


def _plan(store: FileStore, root: str, folder: Folder) -> CheckpointedFrame:
    """Return the files to release, with their ``source`` path, size, checksum and destination ``file_path``."""
    candidates = _list_candidate_files(store, root)
    failed_df = candidates.frame.where("role = 'base' AND size(errors) > 0")
    report(failed_df.select("dataset", "errors"), folder, "held_back_datasets")
    passed_df = with_checksums(
        store, candidates.where("size(errors) = 0", candidates.measures["n_passed"])
    )
    plan_df = passed_df.selectExpr(
        *RELEASE_COLUMNS,
        "file_path AS source",
        f"concat({sanitize_name('dataset')}, '/', file_name) AS file_path",
        "concat(file_bytes, ':', crc32) AS signature",
    )
    return pin(plan_df)


def _mark_pending_files(plan: CheckpointedFrame, folder: Folder) -> CheckpointedFrame:
    """Set ``is_due`` on planned files that are missing from the release or differ from their source."""
    if all(entry.base_name == REPORTS_DIR for entry in folder.entries()):
        flagged_df = with_columns(plan.frame, is_due="true")
    else:
        compared_df = verify_checksums(
            FolderStore(plan.frame.sparkSession, folder), plan
        )
        flagged_df = with_columns(
            compared_df, is_due="finding != 'ok' OR NOT stored_signature <=> signature"
        )
    return pin(
        flagged_df.select(*plan.frame.columns, "is_due"), n_due="count_if(is_due)"
    )


def _copies(store: FileStore, files: DataFrame) -> DataFrame:
    """Read the raw bytes of each source file. No task reads an empty file, so each gets one empty slab."""
    requests_df = build_whole_file_requests(
        files.selectExpr(
            "source AS file_path", "file_bytes", "file_path AS target", "signature"
        )
    )
    empty_slabs_df = with_columns(
        requests_df.where("n_rows = 0"), first_row="0L", data="X''"
    )
    return with_columns(
        store.read(requests_df).unionByName(empty_slabs_df), file_path="target"
    ).drop("target")


def _publish_pending_files(
    store: FileStore, plan: CheckpointedFrame, commit: DatasetCommit, folder: Folder
) -> CheckpointedFrame:
    """Begin the commit and publish pending files. Return the plan, with ``is_refused`` set on rejected datasets."""
    if not plan.measures["n_due"]:
        commit.begin(plan.gathered)
        return pin(
            with_columns(plan.frame, is_refused="false"),
            n_refused="count_if(is_refused)",
        )
    with staged_files(
        _copies(store, plan.frame.where("is_due")), folder, PLAIN
    ) as staged:
        copied_df = plan.as_lookup(
            staged.sound.selectExpr(
                "file_path", "file_bytes", "crc32", "true AS is_copied"
            )
        )
        copy_status_df = plan.gathered.join(
            copied_df, ["file_path", "file_bytes", "crc32"], "left"
        )
        is_refused = f"bool_or(is_due AND is_copied IS NULL) {over(['dataset'])}"
        verified_plan = pin(
            with_columns(copy_status_df, is_refused=is_refused),
            n_refused="count_if(is_refused AND role = 'base')",
        )
        column_overrides = {
            "file_path": "IF(is_refused, NULL, file_path)",
            "signature": "IF(is_due, NULL, signature)",
        }
        commit.begin(with_columns(verified_plan.gathered, **column_overrides))
        staged.publish(only=verified_plan.as_lookup().where("NOT is_refused"))
    return verified_plan


def release(store: FileStore, folder: Folder, root: str = "") -> DataFrame:
    """Sync ``folder`` to exactly the datasets under ``root`` that pass validation, preserving file names and contents.

    Each dataset folder receives its base set and, if present, its queries, ground truth and learn set as plain files,
    plus a manifest of their sizes and CRC-32 checksums; see :mod:`~nearmark.sinks.commits`. Sources are checksummed in
    place, and every copy is read back and verified against its source before anything is published.

    A rerun re-reads the release and rewrites only files that changed at the source or destination. The reports
    ``held_back_datasets``, ``refused_datasets`` and ``withdrawn_datasets`` list, respectively, datasets that failed
    validation, datasets whose copy did not match its source, and previously released datasets that no longer qualify.

    Returns ``dataset``, ``role``, ``file_name``, ``file_bytes`` and ``crc32`` for every released file.
    """
    plan = _mark_pending_files(_plan(store, root, folder), folder)
    commit = DatasetCommit(folder, "release")
    commit.retract_all_but(plan.frame)
    verified_plan = _publish_pending_files(store, plan, commit, folder)
    commit.finish(verified_plan.gathered.where("NOT is_refused"))
    rejected = verified_plan.where(
        "is_refused AND role = 'base'", verified_plan.measures["n_refused"]
    )
    write_report_if_nonempty(rejected, folder, "refused_datasets", "dataset")
    return verified_plan.frame.where("NOT is_refused").select(*RELEASE_COLUMNS)


def verify_committed_files(spark: SparkSession, folder: str | Folder) -> DataFrame:
    """Re-read every committed file of a release or build to detect missing or corrupted files.

    Returns ``folder``, ``file_name`` and ``finding`` per file: 'ok', 'missing', 'wrong_size' or 'wrong_checksum'.
    A dataset with an incomplete commit yields one row with a null file name and the finding 'unfinished'.
    """
    manifests_df = pin(read_dataset_records(spark, Folder.at(folder))).frame
    files_df = with_columns(
        manifests_df.selectExpr("folder", "inline(files)"),
        file_path="concat(folder, '/', file_name)",
    )
    findings_df = verify_checksums(FolderStore(spark, folder), pin(files_df)).select(
        "folder", "file_name", "finding"
    )
    return findings_df.union(
        manifests_df.where(f"state = '{UNFINISHED}'").selectExpr(
            "folder", "NULL", "state"
        )
    )


@frees_scratch
def publish_datasets(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run :func:`release` on the built datasets. ``output`` must be on a mounted file system."""
    return release(
        open_dataset_store(spark, tables),
        output_folder(spark, output, "release"),
        DATASETS_PREFIX,
    )


@frees_scratch
def checksum_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the size and CRC-32 of every stored file, for comparison with the upstream file or another copy.

    Blocks are checksummed in place, so no payload is shuffled. ``same_as`` is the first path with the same size and
    checksum, which identifies likely duplicate files.
    """
    store = BlockStore.open(spark, tables)
    checksums_df = with_checksums(
        store, pin(store.files().select("file_path", "file_bytes"))
    )
    return with_columns(
        checksums_df, same_as=f"min(file_path) {over(['crc32', 'file_bytes'])}"
    )
