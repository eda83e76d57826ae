"""Resolve recipes into input and output files, or into the reason they cannot be built.

A recipe's ``flow`` specifies how its dataset is sourced:

* ``split``: a publisher's base and queries, with ground truth computed here;
* ``corpus``: one binary collection, from which queries are held out;
* ``headed_text`` and ``plain_text``: like ``corpus``, but read from word-vector text files;
* ``published``: base, queries, learn set and ground truth as published;
* ``subset``: the first rows of a published ``parent``, with its queries and new ground truth.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from nearmark.functions.files import dataset_file_path, file_extension, signature
from nearmark.functions.sql import first_matching_label, over, with_columns
from nearmark.sources.layouts import (
    VECTOR_LAYOUTS,
    infer_file_shapes,
    infer_ground_truth_layout,
)

TEXT_FLOWS = ("headed_text", "plain_text")
HOLDOUT_FLOWS = ("corpus", *TEXT_FLOWS)
FLOWS = ("split", *HOLDOUT_FLOWS, "published", "subset")
IS_TEXT = f"flow IN {TEXT_FLOWS}"
DEFAULT_HOLDOUT_SIZE = 1000

# Maps each role to (path column, row limit expression, predicate for the recipes that require it).
ROLE_SPECS = {
    "base": ("base_path", "base_limit", f"flow IN {FLOWS}"),
    "query": ("query_path", "query_limit", "flow IN ('split', 'published', 'subset')"),
    "learn": (
        "learn_path",
        "learn_limit",
        "flow IN ('published', 'subset') AND learn_path IS NOT NULL",
    ),
    "groundtruth": ("gt_path", "bigint(NULL)", "flow = 'published'"),
}
SOURCE_LAYOUT_EXPR = f"IF(role = 'groundtruth', {infer_ground_truth_layout('file_path')}, {file_extension('file_path')})"


def select_recipes(
    recipes: DataFrame, flow: str | None = None, names: Collection[str] | None = None
) -> DataFrame:
    """Filter recipes by flow and dataset name, including the parents of any selected subsets."""
    selected = recipes
    if flow is not None:
        selected = selected.where(selected.flow == flow)
    if names is not None:
        selected = selected.where(selected.dataset.isin(list(names)))
    if selected is recipes or flow not in (None, "subset"):
        return selected
    required_parents = selected.where("flow = 'subset'").selectExpr("parent AS dataset")
    return selected.union(
        recipes.where("flow = 'published'").join(
            required_parents, "dataset", "left_semi"
        )
    ).distinct()


def resolve_recipes(recipes: DataFrame) -> DataFrame:
    """Resolve subset paths from their parents, and derive each recipe's row limits and holdout size ``n_held``."""
    parents = recipes.where("flow = 'published'").selectExpr(
        "dataset AS parent", "struct(*) AS origin"
    )
    path_exprs = [
        f"IF(flow = 'subset', origin.{path}, {path}) AS {path}"
        for path, _, _ in ROLE_SPECS.values()
    ]
    error_conditions = {
        "unknown_flow": f"flow NOT IN {FLOWS}",
        "unknown_parent": "flow = 'subset' AND origin IS NULL",
        "no_subset_size": "flow = 'subset' AND num_vectors IS NULL",
        "limit_below_one": "least(base_limit, query_limit) < 1",
    }
    return recipes.join(parents, "parent", "left").selectExpr(
        "dataset",
        "flow",
        "IF(flow = 'subset', parent, NULL) AS parent",
        *path_exprs,
        """CASE WHEN flow IN ('published', 'headed_text') THEN num_vectors
                WHEN flow = 'subset' THEN least(num_vectors, origin.num_vectors) END AS base_limit""",
        "CASE flow WHEN 'published' THEN num_queries WHEN 'subset' THEN origin.num_queries END AS query_limit",
        "IF(flow = 'subset', num_vectors, NULL) AS learn_limit",
        "IF(flow = 'subset', num_vectors, NULL) AS n_asked",
        f"IF(flow IN {HOLDOUT_FLOWS}, coalesce(num_queries, {DEFAULT_HOLDOUT_SIZE}), NULL) AS n_held",
        f"{first_matching_label(error_conditions)} AS recipe_problem",
    )


def list_required_sources(resolved_recipes: DataFrame) -> DataFrame:
    """Return one row per recipe and ``role`` with its ``file_path`` and ``row_limit``, or a null row if it needs no source."""
    source_structs = ", ".join(
        f"IF({is_required}, struct('{role}' AS role, {path} AS file_path, {limit} AS row_limit), NULL)"
        for role, (path, limit, is_required) in ROLE_SPECS.items()
    )
    return resolved_recipes.selectExpr(
        "dataset",
        "flow",
        "parent",
        "n_asked",
        "n_held",
        "recipe_problem",
        f"inline_outer(array_compact(array({source_structs})))",
    )


def _validate_sources(sources: DataFrame) -> DataFrame:
    """Infer each source's shape, apply its row limit, and propagate any ``problem`` to all sources of its dataset."""
    dataset_window = over(["dataset"])
    needs_search = "flow != 'published'"
    error_conditions = {
        "wrong_layout": f"bool_or(flow IN ('split', 'corpus') AND layout NOT IN {VECTOR_LAYOUTS}) {dataset_window}",
        "dim_mismatch": f"{needs_search} AND min(search_dim) {dataset_window} != max(search_dim) {dataset_window}",
        "impossible_query_count": "n_held NOT BETWEEN 1 AND n_rows - 1",
    }
    limited_sources = with_columns(
        infer_file_shapes(sources, SOURCE_LAYOUT_EXPR),
        n_rows="least(n_rows, row_limit)",
        search_dim="IF(role IN ('base', 'query'), dim, NULL)",
        problem=f"IF({IS_TEXT} AND problem = 'missing', 'no_usable_lines', concat(role, '_', problem))",
    )
    return with_columns(
        limited_sources,
        problem=f"coalesce(recipe_problem, min(problem) {dataset_window}, {first_matching_label(error_conditions)})",
    )


def plan_outputs(sources: DataFrame, sampling_method: str) -> DataFrame:
    """Return one row per output file, given the required sources with their file listing columns and a ``version``.

    ``source`` is the read request, and ``file_path``, ``layout``, ``dim``, ``n_rows`` and
    ``signature`` describe the output. All rows of a dataset that cannot be built have a ``problem``.
    ``sampling_method`` identifies how queries are held out, so that changing it changes the signature.
    """
    layout_conditions = {
        "bvecs": "source.layout = 'bvecs'",
        "ivecs": "source.layout IN ('ivecs', 'ibin') AND flow = 'published'",
    }
    outputs = _validate_sources(sources).selectExpr(
        "dataset",
        "flow",
        "parent",
        "problem",
        "n_asked",
        "n_held",
        f"IF(n_held IS NULL, version, concat(version, '{sampling_method}')) AS version",
        "struct(file_path, layout, dim, n_rows) AS source",
        "explode(IF(n_held IS NULL, array(role), array('base', 'query'))) AS role",
    )
    return outputs.selectExpr(
        "* EXCEPT (version)",
        first_matching_label(layout_conditions, "'fvecs'") + " AS layout",
        "source.dim",
        "coalesce(IF(role = 'base', try_subtract(source.n_rows, n_held), n_held), source.n_rows) AS n_rows",
        f"{dataset_file_path('dataset', 'role', 'layout')} AS file_path",
        f"{signature('source', 'version', 'role', 'n_held')} AS signature",
    )
