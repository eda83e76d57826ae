"""Discover completed datasets in a file listing and validate that their files are consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearmark.functions.sql import aggregate, all_matching_labels, first_matching_label
from nearmark.runtime import CheckpointedFrame, pin
from nearmark.sources.layouts import (
    LAYOUT_FROM_EXTENSION,
    infer_file_shapes,
    infer_ground_truth_layout,
)
from nearmark.sources.slabs import decode
from nearmark.sources.store import FileStore
from nearmark.storage import CHANGED, UNFINISHED

# Capture groups: dataset folder, common file name prefix, and file name suffix.
DATASET_FILE_PATTERN = (
    r"\A([^/.][^/]*)/([^/]*)_(base\.[fb]vecs|query\.[fb]vecs|groundtruth\.ivecs)\z"
)
ROLES = ("base", "query", "gt")
IGNORED_FOLDER = "__pycache__"

STATUS_EXPR = first_matching_label(
    {"FAIL": "size(errors) > 0", "WARN": "size(warnings) > 0"}, "'OK'"
)
# Validation passes with warnings, but not with a failed dataset or an empty catalog.
SUMMARY_AGGREGATES = {
    "n_datasets": "count(*)",
    "n_ok": "count_if(status = 'OK')",
    "n_warn": "count_if(status = 'WARN')",
    "n_fail": "count_if(status = 'FAIL')",
    "passed": "count(*) > 0 AND count_if(status = 'FAIL') = 0",
}


def discover(files: DataFrame, root: str = "") -> DataFrame:
    """Return one row per non-hidden folder directly under the path prefix ``root`` that contains a base file.

    ``base``, ``query`` and ``gt`` hold the matching listing rows as structs, or null if the file is
    missing. With multiple base files, fvecs is preferred and ties are broken by name. The query file
    with the same extension as the base is preferred, falling back to fvecs.
    """
    relative_path = f"substring(file_path, {len(root) + 1})"
    path_parts = (
        f"regexp_extract({relative_path}, r'{DATASET_FILE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    parsed = (
        files.where(files.file_path.startswith(root))
        .selectExpr(*path_parts, "struct(*)")
        .toDF("dataset", "prefix", "ending", "file")
    )

    def select_file(suffix: str) -> str:
        return f"any_value(file) FILTER (WHERE ending = '{suffix}')"

    candidates = aggregate(
        parsed.where(f"dataset NOT IN ('', '{IGNORED_FOLDER}')"),
        ["dataset", "prefix"],
        in_bytes=f"{select_file('base.fvecs')} IS NULL",
        base=f"coalesce({select_file('base.fvecs')}, {select_file('base.bvecs')})",
        query=f"coalesce(IF({select_file('base.fvecs')} IS NULL, {select_file('query.bvecs')}, NULL), {select_file('query.fvecs')})",
        gt=select_file("groundtruth.ivecs"),
    )
    preferred_files = (
        "min_by(struct(base, query, gt), struct(in_bytes, base.file_path))"
    )
    return aggregate(
        candidates.where("base IS NOT NULL"), ["dataset"], files=preferred_files
    ).select("dataset", "files.*")


def open_catalog(store: FileStore, root: str = "") -> CheckpointedFrame:
    """Return the store's completed datasets, with the shape and validity of each file."""
    return pin(discover(infer_file_shapes(store.files()), root))


def look_up(store: FileStore, manifest: DataFrame) -> CheckpointedFrame:
    """Like :func:`open_catalog`, for a manifest of ``dataset``, ``base_path``, ``query_path`` and ``gt_path``.

    Files may have any name and layout. A path that is null or not in the store counts as missing.
    """
    requested_files = pin(listed_files(manifest))
    layout = f"IF(role = 'gt', {infer_ground_truth_layout('file_path')}, {LAYOUT_FROM_EXTENSION})"
    files = infer_file_shapes(
        requested_files.frame.join(store.files().hint("merge"), "file_path", "left"),
        layout,
    )
    file_struct = "any_value(struct(file_path, layout, dim, n_rows, problem, commit))"
    role_exprs = {
        role: f"{file_struct} FILTER (WHERE role = '{role}' AND file_bytes IS NOT NULL)"
        for role in ROLES
    }
    return pin(aggregate(files, ["dataset"], **role_exprs))


def listed_files(manifest: DataFrame) -> DataFrame:
    """Unpivot a manifest into one row of ``dataset``, ``role`` and ``file_path`` per file."""
    paths = ", ".join(f"'{role}', {role}_path" for role in ROLES)
    return manifest.selectExpr(
        "dataset", f"stack({len(ROLES)}, {paths}) AS (role, file_path)"
    )


def sound(*roles: str) -> str:
    """Return a SQL predicate on a catalog that checks the files for all ``roles`` are present and valid."""
    return " AND ".join(
        f"{role} IS NOT NULL AND {role}.problem IS NULL" for role in roles
    )


def build_read_requests(
    catalog: DataFrame, role: str, *extra_columns: str
) -> DataFrame:
    """Build requests to read each dataset's ``role`` file in full."""
    return catalog.selectExpr(
        "dataset",
        *extra_columns,
        *(f"{role}.{name}" for name in ("file_path", "layout", "dim", "n_rows")),
    )


def verify(store: FileStore, catalog: CheckpointedFrame) -> DataFrame:
    """Validate each dataset, adding its shape columns, ``errors``, ``warnings`` and the resulting ``status``.

    Only ground-truth files are read; the other checks use file sizes, headers and commit records.
    """
    ground_truth = decode(
        store.read(build_read_requests(catalog.frame.where(sound("base", "gt")), "gt")),
        ["dataset"],
        "int",
    )
    id_ranges = aggregate(
        ground_truth,
        ["dataset"],
        min_id="min(array_min(embedding))",
        max_id="max(array_max(embedding))",
    )
    commit_states = f"({', '.join(f'{role}.commit' for role in ROLES)})"
    warnings = {
        "query_missing": "query IS NULL",
        "gt_missing": "gt IS NULL",
        "changed_since_commit": f"'{CHANGED}' IN {commit_states}",
    }
    errors = {
        "unfinished": f"'{UNFINISHED}' IN {commit_states}",
        "base_missing": "base IS NULL",
        **{f"{role}_corrupt": f"{role}.problem IS NOT NULL" for role in ROLES},
        "dim_mismatch": f"{sound('base', 'query')} AND base.dim != query.dim",
        "gt_rows": f"{sound('query', 'gt')} AND gt.n_rows != query.n_rows",
        "gt_id_too_big": "max_id >= base.n_rows",
        "gt_id_negative": "min_id < 0",
    }
    return catalog.frame.join(
        catalog.as_lookup(id_ranges), "dataset", "left"
    ).selectExpr(
        *catalog.frame.columns,
        f"IF({sound('base')}, int(base.dim), NULL) AS dim",
        f"IF({sound('base')}, base.n_rows, NULL) AS n_base",
        f"IF({sound('query')}, query.n_rows, NULL) AS n_query",
        f"IF({sound('gt')}, int(gt.dim), NULL) AS gt_k",
        f"{all_matching_labels(errors)} AS errors",
        f"{all_matching_labels(warnings)} AS warnings",
        f"{STATUS_EXPR} AS status",
    )


def summarise_validation(verified: DataFrame) -> DataFrame:
    """Aggregate the validation results of all datasets into a single summary row."""
    return aggregate(verified, [], **SUMMARY_AGGREGATES)
