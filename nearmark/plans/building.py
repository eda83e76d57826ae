"""Pipeline steps that build benchmark folders from recipes."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame

from nearmark.functions.files import signature
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.operators import recipes
from nearmark.operators.file_holdout import FileHoldout
from nearmark.operators.recipes import IS_TEXT
from nearmark.operators.sampling import DEFAULT_SEED
from nearmark.operators.search import DEFAULT_K, explode_neighbors
from nearmark.plans.converted_texts import ConvertedTexts
from nearmark.runtime import CheckpointedFrame, output_folder, pin
from nearmark.sinks.benchmarks import OUTPUT_KEYS, BenchmarkFolder, plan_searches
from nearmark.sinks.commits import DatasetCommit
from nearmark.sinks.reports import report
from nearmark.sinks.vector_files import write_files
from nearmark.sources.downloads import DownloadSource
from nearmark.sources.layouts import ROW_BYTES
from nearmark.sources.slabs import decode, split_records, transcode
from nearmark.sources.store import REQUEST_COLUMNS, FileStore

NEIGHBOR_COLUMNS = ["dataset", "query_id", "rank", "neighbor_id", "dist"]

# Aggregates over the build plan, used to skip steps that have no work and to size the others.
PLAN_METRICS = {
    "n_files": "count_if(problem IS NULL)",
    "n_copied": "count_if(problem IS NULL AND n_held IS NULL)",
    "n_from_corpus": "count_if(problem IS NULL AND flow = 'corpus')",
    "n_searched": "count_if(problem IS NULL AND flow != 'published')",
    "n_subsets": "count_if(flow = 'subset')",
    "file_bytes": f"sum(IF(problem IS NULL, n_rows * {ROW_BYTES}, 0))",
    "text_bytes": f"sum(IF(problem IS NULL AND {IS_TEXT}, n_rows * {ROW_BYTES}, 0))",
    "subset_bytes": f"sum(IF(problem IS NULL AND flow = 'subset', n_rows * {ROW_BYTES}, 0))",
    "holdout_rows": "sum(IF(problem IS NULL AND n_held IS NOT NULL, n_rows, 0))",
    "most_held": "max(IF(problem IS NULL, n_held, 0))",
}


def _read_in_output_layout(
    store: FileStore, outputs_df: DataFrame, nbytes: int | None = None
) -> DataFrame:
    """Read each output's ``source`` and transcode it to the output's layout."""
    requests_df = outputs_df.selectExpr(
        "dataset", "role", "layout AS new_layout", "source.*"
    )
    return transcode(store.read(requests_df, nbytes)).drop("file_path", "n_rows")


def _with_output_metadata(
    slabs_df: DataFrame, pending_files: CheckpointedFrame
) -> DataFrame:
    """Keep the slabs of ``pending_files`` and add each file's path, signature and row count."""
    return slabs_df.join(
        pending_files.as_lookup().select("dataset", "role", *OUTPUT_KEYS, "n_rows"),
        ["dataset", "role"],
    )


class Build:
    """A single build of the recipes in ``recipes_df``, which must include the parents of any subsets.

    Each step processes all recipes together, so the number of Spark jobs does not depend on the
    number of datasets. A dataset that cannot be built is listed in the ``failed_datasets`` report
    and does not block the others. A rerun with the same ``output`` only does the remaining work.

    Each dataset is committed as a unit; see :mod:`~nearmark.sinks.commits`. Stale files from an earlier
    build that are not in the current plan are retracted, such as a base in another layout, a learn set
    removed from the recipe, or all files of a recipe that now fails.
    """

    def __init__(
        self,
        recipes_df: DataFrame,
        downloads: DownloadSource,
        output: str | None = None,
        *,
        k: int = DEFAULT_K,
        seed: int = DEFAULT_SEED,
        sampler: str = "hash",
    ):
        self._k = k
        self._seed = seed
        self._sampler = sampler
        self._target = BenchmarkFolder(
            recipes_df.sparkSession,
            output_folder(recipes_df.sparkSession, output, "benchmarks"),
        )
        self._commit = DatasetCommit(self._target.folder, "build")
        required_sources = pin(
            recipes.list_required_sources(recipes.resolve_recipes(recipes_df)),
            n_texts=f"count_if({IS_TEXT})",
        )
        n_texts = required_sources.measures["n_texts"]
        self._texts = ConvertedTexts(
            required_sources.where(IS_TEXT, n_texts), downloads, self._target
        )
        self._binary_needs = required_sources.where(
            f"NOT {IS_TEXT}", required_sources.rows - n_texts
        )
        self._stored = downloads.binary(self._binary_needs.as_lookup())

    def run(self, search: bool = True) -> Build:
        """Convert text, validate recipes, import sources, extract subsets and, if ``search``, compute ground truth.

        Published datasets are committed as soon as they are imported, before their subsets are extracted.
        """
        self._texts.convert()
        self._report()
        metrics = self._plan.measures
        search = search and metrics["n_searched"] > 0
        path_expr = "IF(problem IS NULL, file_path, NULL) AS file_path"
        planned_df = self._plan.gathered.selectExpr(
            "dataset", path_expr, "signature", "flow = 'published' AS is_import"
        )
        if search:
            planned_df = planned_df.union(
                self._searches.gathered.selectExpr("dataset", *OUTPUT_KEYS, "false")
            )
        pending_files = self._target.unfinished(self._files)
        self._commit.begin(
            planned_df,
            (
                _with_output_metadata(self._from_sources(pending_files), pending_files)
                if pending_files.rows
                else None
            ),
        )
        if metrics["n_files"] > metrics["n_searched"]:
            self._commit.finish(planned_df.where("is_import"))
        if pending_files.rows and metrics["n_subsets"]:
            write_files(
                _with_output_metadata(self._from_parents(pending_files), pending_files),
                self._target.folder,
            )
        if metrics["n_searched"]:
            ground_truth = (
                self._target.write_ground_truth(
                    self._target.store, self._searches, self._k
                )
                if search
                else None
            )
            self._commit.finish(planned_df.where("NOT is_import"), ground_truth)
        return self

    def prune(self) -> Build:
        """Retract datasets previously built in this folder whose recipes are not part of this build."""
        self._commit.retract_all_but(self._plan.frame)
        return self

    @cached_property
    def _plan(self) -> CheckpointedFrame:
        source_dfs = [self._texts.as_sources()] if self._texts else []
        binary_sources = self._binary_needs
        if binary_sources.rows or not source_dfs:
            listing_df = with_columns(
                self._stored.files(), version=signature("modified_at", "file_bytes")
            )
            source_dfs.append(
                binary_sources.frame.join(
                    binary_sources.as_lookup(listing_df.drop("signature", "job")),
                    "file_path",
                    "left",
                )
            )
        outputs_df = recipes.plan_outputs(
            reduce(DataFrame.unionByName, source_dfs), f"{self._sampler}:{self._seed}"
        )
        return pin(outputs_df, **PLAN_METRICS)

    @cached_property
    def _files(self) -> CheckpointedFrame:
        return self._plan.where("problem IS NULL", self._plan.measures["n_files"])

    @cached_property
    def _searches(self) -> CheckpointedFrame:
        return plan_searches(self._files.gathered.where("flow != 'published'"), self._k)

    @cached_property
    def _holdout(self) -> FileHoldout:
        corpora_df = self._files.frame.where("n_held IS NOT NULL AND role = 'base'")
        sizes_df = corpora_df.select("dataset", "source.n_rows", "n_held")
        metrics = self._plan.measures
        return FileHoldout(
            sizes_df,
            metrics["holdout_rows"],
            metrics["most_held"],
            self._seed,
            self._sampler,
        )

    def _report(self) -> None:
        datasets_df = self._plan.frame.where("role IS NULL OR role = 'base'")
        folder = self._target.folder
        report(
            datasets_df.where("problem IS NOT NULL").select("dataset", "problem"),
            folder,
            "failed_datasets",
        )
        if self._plan.measures["n_subsets"]:
            short_subsets_df = datasets_df.where("problem IS NULL AND n_rows < n_asked")
            report(
                short_subsets_df.select("dataset", "n_asked", "n_rows"),
                folder,
                "short_subsets",
            )

    def _parent_files(self) -> DataFrame:
        return self._files.as_lookup().selectExpr(
            "dataset AS parent", "role", "struct(file_path, layout) AS origin"
        )

    def _from_sources(self, pending_files: CheckpointedFrame) -> DataFrame:
        """Read the slabs for direct copies and holdout splits, including subsets whose parent failed."""

        def select_corpora(condition: str) -> DataFrame:
            return (
                pending_files.frame.where(condition)
                .select("dataset", "source.*")
                .distinct()
            )

        slab_dfs, metrics = [], self._plan.measures
        if metrics["n_copied"]:
            copies_df = pending_files.frame.where("n_held IS NULL")
            if metrics["n_subsets"]:
                copies_df = copies_df.join(
                    self._parent_files(), ["parent", "role"], "left_anti"
                )
            slab_dfs.append(_read_in_output_layout(self._stored, copies_df))
        if metrics["n_from_corpus"]:
            slab_dfs.append(
                self._holdout.split(
                    self._stored.read(select_corpora("flow = 'corpus'"))
                )
            )
        if metrics["text_bytes"]:
            slab_dfs.append(
                self._holdout.split(
                    self._target.store.read(
                        select_corpora(IS_TEXT), metrics["text_bytes"]
                    )
                )
            )
        return reduce(DataFrame.unionByName, slab_dfs)

    def _from_parents(self, pending_files: CheckpointedFrame) -> DataFrame:
        """Read each subset's slabs from the leading rows of its parent's completed files."""
        subsets_df = pending_files.frame.join(self._parent_files(), ["parent", "role"])
        outputs_df = with_columns(
            subsets_df, source="struct(origin.file_path, origin.layout, dim, n_rows)"
        )
        return _read_in_output_layout(
            self._target.store, outputs_df, self._plan.measures["subset_bytes"]
        )

    def summary(self) -> DataFrame:
        """Return each recipe's ``status`` and, if it was built, the dimensions and row counts of its files."""

        def max_for_role(role: str, column: str) -> str:
            return f"max({column}) FILTER (WHERE problem IS NULL AND role = '{role}')"

        return aggregate(
            self._plan.frame,
            ["dataset"],
            status="IF(count(problem) = 0, 'built', 'failed')",
            dim=f"int({max_for_role('base', 'dim')})",
            n_base=max_for_role("base", "n_rows"),
            n_query=max_for_role("query", "n_rows"),
            n_learn=max_for_role("learn", "n_rows"),
            gt_k=f"IF(count(problem) = 0, int(coalesce({max_for_role('groundtruth', 'dim')}, {self._k})), NULL)",
        )

    def shipped_truth_fit(self) -> DataFrame:
        """Check each importable published recipe's ground truth against its truncated base and queries.

        Does not require :meth:`run`.
        """
        published_df = self._files.frame.where("flow = 'published'")
        size_exprs = {
            f"n_{role}": f"max(IF(role = '{role}', n_rows, NULL)) {over(['dataset'])}"
            for role in ("base", "query")
        }
        ground_truth_df = (
            with_columns(published_df, **size_exprs)
            .where("role = 'groundtruth'")
            .select("dataset", *size_exprs, "source.*")
        )
        lists_df = decode(
            self._stored.read(ground_truth_df), ["dataset", *size_exprs], "int"
        )
        counts_df = aggregate(
            lists_df,
            ["dataset", *size_exprs],
            n_lists="count(*)",
            n_lists_out_of_range="count_if(array_min(embedding) < 0 OR array_max(embedding) >= n_base)",
        )
        return with_columns(
            counts_df, fits="n_lists = n_query AND n_lists_out_of_range = 0"
        )

    def record_digests(self) -> DataFrame:
        """Read back the vector files and published ground truth, and return an MD5 digest of each record."""
        requests_df = self._files.frame.select("dataset", "role", *REQUEST_COLUMNS)
        slabs_df = self._target.store.read(
            requests_df, self._plan.measures["file_bytes"]
        )
        records_df = split_records(slabs_df, ["dataset", "role", "layout"])
        return records_df.selectExpr(
            "dataset", "role", "vec_id", "layout", "md5(record) AS record_md5"
        )

    def traced_records(self) -> DataFrame:
        """Return the record digests of holdout datasets, with each record's original position in its corpus."""
        origins_by_role = {
            "query": self._holdout.query_origins(),
            "base": self._holdout.base_origins(),
        }
        origin_dfs = (
            df.selectExpr(
                "dataset", f"'{role}' AS role", "new_id AS vec_id", "source_id"
            )
            for role, df in origins_by_role.items()
        )
        joined_df = self.record_digests().join(
            DataFrame.union(*origin_dfs).hint("merge"), ["vec_id", "dataset", "role"]
        )
        return joined_df.select("dataset", "role", "vec_id", "source_id", "record_md5")

    def neighbors(self) -> DataFrame:
        """Return the computed ground truth, with distances."""
        return explode_neighbors(self._target.neighbor_lists(self._searches))

    def traced_neighbors(self) -> DataFrame:
        """Return the ground truth of holdout datasets, with the corpus position of each query and neighbour."""
        query_origins_df = pin(
            self._holdout.query_origins().toDF("dataset", "query_id", "query_source_id")
        ).as_lookup()
        base_origins_df = self._holdout.base_origins().toDF(
            "dataset", "neighbor_id", "neighbor_source_id"
        )
        lists_df = self._target.neighbor_lists(self._searches).join(
            query_origins_df, ["query_id", "dataset"]
        )
        neighbors_df = explode_neighbors(lists_df).join(
            base_origins_df, ["neighbor_id", "dataset"]
        )
        return neighbors_df.select(
            *NEIGHBOR_COLUMNS, "query_source_id", "neighbor_source_id"
        )

    def named_neighbors(self) -> DataFrame:
        """Return the ground truth of text datasets, with the token of each query and neighbour."""
        words_df = self._texts.words()
        neighbors_df = self.traced_neighbors()
        for prefix in ("query", "neighbor"):
            tokens_df = words_df.selectExpr(
                "dataset",
                f"source_id AS {prefix}_source_id",
                f"token AS {prefix}_token",
            )
            neighbors_df = neighbors_df.join(
                tokens_df, [f"{prefix}_source_id", "dataset"]
            )
        return neighbors_df.select(*NEIGHBOR_COLUMNS, "query_token", "neighbor_token")
