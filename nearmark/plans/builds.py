"""Jobs that build benchmark datasets from the ``recipes`` table; see :class:`~nearmark.plans.building.Build`.

Their ``settings`` are ``k`` (ground-truth neighbours per query), and the ``seed`` and ``sampler`` for held-out queries.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import aggregate, first_matching_label, with_columns
from nearmark.operators import recipes
from nearmark.operators.recipes import IS_TEXT
from nearmark.operators.sampling import DEFAULT_SEED
from nearmark.plans.building import Build
from nearmark.runtime import frees_scratch, pin
from nearmark.sources.downloads import TableDownloadSource
from nearmark.sources.layouts import infer_file_shapes
from nearmark.sources.tables import read_table


def _create_build(
    spark: SparkSession, tables: str, output: str | None, settings: dict, **filters
) -> Build:
    recipes_df = recipes.select_recipes(read_table(spark, tables, "recipes"), **filters)
    return Build(recipes_df, TableDownloadSource(spark, tables), output, **settings)


@frees_scratch
def build_all_datasets(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    names: Collection[str] | None = None,
    prune: bool = False,
    **settings,
) -> DataFrame:
    """Build all recipes, or those in ``names`` and their parents, and return a summary of each dataset.

    A recipe that cannot be built gets the ``status`` 'failed', with the reason in the ``failed_datasets``
    report. A rerun with the same ``output`` only writes files that are missing or have changed.
    ``prune`` also retracts datasets previously built in the folder from any other recipe.
    """
    build = _create_build(spark, tables, output, settings, names=names).run()
    return (build.prune() if prune else build).summary()


@frees_scratch
def build_from_split(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Build from publishers' base and query files and return the exact ground truth, which replaces theirs.

    Both files must be valid fvecs or bvecs with the same dimension. Ids are row positions in those files.
    """
    return (
        _create_build(spark, tables, output, settings, flow="split").run().neighbors()
    )


@frees_scratch
def build_from_corpus(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Build from single binary collections by holding out queries, and return the ground truth.

    Query and base rows are renumbered from 0; the source ids are their positions in the collection.
    """
    return (
        _create_build(spark, tables, output, settings, flow="corpus")
        .run()
        .traced_neighbors()
    )


@frees_scratch
def repeat_published_draw(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reproduce the publisher's split of each binary corpus, so that results stay comparable with published ones.

    Query sampling matches NumPy's generator, reseeded for each dataset. Writes the query and base files without
    computing ground truth, and returns every record's new id, position in the corpus and digest as read back.
    """
    build = _create_build(
        spark, tables, output, {"seed": seed, "sampler": "numpy"}, flow="corpus"
    )
    return build.run(search=False).traced_records()


@frees_scratch
def build_from_headed_text(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Build from word-vector text with a count header and return the ground truth with tokens."""
    return (
        _create_build(spark, tables, output, settings, flow="headed_text")
        .run()
        .named_neighbors()
    )


@frees_scratch
def build_from_plain_text(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Build from headerless word-vector text and return the ground truth with tokens."""
    return (
        _create_build(spark, tables, output, settings, flow="plain_text")
        .run()
        .named_neighbors()
    )


@frees_scratch
def build_subset(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Build smaller benchmarks by truncating published parent datasets, and return their ground truth.

    The ground truth must be recomputed because the parent's may reference rows outside the subset.
    """
    return (
        _create_build(spark, tables, output, settings, flow="subset").run().neighbors()
    )


@frees_scratch
def build_from_published(
    spark: SparkSession, tables: str, output: str | None = None, **settings
) -> DataFrame:
    """Import published benchmarks without recomputing ground truth, and return a digest of every written record.

    Matrices are converted to fvecs or ivecs and other files are copied. The base and queries are truncated to
    the recipe's row counts.
    """
    return (
        _create_build(spark, tables, output, settings, flow="published")
        .run()
        .record_digests()
    )


@frees_scratch
def check_published_ground_truth(spark: SparkSession, tables: str) -> DataFrame:
    """Check, before an import, that each published ground truth is valid for the truncated base and queries."""
    recipes_df = recipes.select_recipes(
        read_table(spark, tables, "recipes"), flow="published"
    )
    return Build(recipes_df, TableDownloadSource(spark, tables)).shipped_truth_fit()


@frees_scratch
def check_presence(spark: SparkSession, tables: str) -> DataFrame:
    """Check, before a long build, that each source referenced by a recipe exists and is readable.

    The ``status`` is 'ok', 'missing' or 'corrupt', and ``n_rows`` is the source's row count before truncation.
    """
    recipes_df = read_table(spark, tables, "recipes").where(
        f"flow IN {recipes.FLOWS} AND flow != 'subset'"
    )
    required_sources = pin(
        recipes.list_required_sources(recipes.resolve_recipes(recipes_df))
    )
    downloads = TableDownloadSource(spark, tables)
    listing_df = downloads.binary(required_sources.as_lookup()).files()
    lines_df = downloads.lines(required_sources.as_lookup())
    binary_df = infer_file_shapes(
        required_sources.frame.where(f"NOT {IS_TEXT}").join(
            required_sources.as_lookup(listing_df), "file_path", "left"
        ),
        recipes.SOURCE_LAYOUT_EXPR,
    )
    line_counts_df = aggregate(
        lines_df, ["file_path"], n_rows="count(DISTINCT line_no)"
    )
    text_df = with_columns(
        required_sources.frame.where(IS_TEXT).join(
            required_sources.as_lookup(line_counts_df), "file_path", "left"
        ),
        problem="IF(n_rows IS NULL, 'missing', NULL)",
    )
    status_expr = first_matching_label(
        {"ok": "problem IS NULL", "missing": "problem = 'missing'"}, "'corrupt'"
    )
    return binary_df.unionByName(text_df, allowMissingColumns=True).selectExpr(
        "dataset",
        "role",
        "file_path",
        f"{status_expr} AS status",
        "IF(problem IS NULL, n_rows, NULL) AS n_rows",
    )
