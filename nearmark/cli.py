"""The command line: ``python -m nearmark COMMAND``, or ``spark-submit nearmark/__main__.py COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Sequence

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from nearmark import files
from nearmark.functions.distances import METRICS
from nearmark.operators import inspection
from nearmark.operators.audit import Sample
from nearmark.operators.file_holdout import SAMPLERS
from nearmark.operators.recipes import DEFAULT_HOLDOUT_SIZE, select_recipes
from nearmark.operators.sampling import DEFAULT_SEED
from nearmark.operators.search import DEFAULT_K
from nearmark.plans import refreshes, releases, validation
from nearmark.plans.building import Build
from nearmark.runtime import Scratch, output_folder, pin
from nearmark.sinks.benchmarks import BenchmarkFolder
from nearmark.sinks.leftovers import find_orphan_files
from nearmark.sinks.vector_files import FORM_SETTING, FORMS
from nearmark.sources.downloads import FolderDownloadSource, TableDownloadSource
from nearmark.sources.folders import FolderStore
from nearmark.sources.layouts import LAYOUTS
from nearmark.sources.tables import SCHEMAS, read_table
from nearmark.storage import Folder

MAX_DISPLAY_ROWS = 200


def _present(rows: DataFrame, save: str | None, *order: str) -> None:
    """Write all rows to the Parquet folder ``save``, or else show the first ones and say if there are more."""
    if save:
        rows.write.parquet(save)
        return
    result = pin(rows)
    result.frame.orderBy(*order).show(MAX_DISPLAY_ROWS, truncate=False)
    if result.rows > MAX_DISPLAY_ROWS:
        print(f"{result.rows} rows in all; use --save FOLDER to get every one")


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build benchmarks from recipes, resuming earlier work; fails if any recipe does."""
    if args.recipes:
        recipes = spark.read.json(
            Folder.at(args.recipes).uri, SCHEMAS["recipes"], mode="FAILFAST"
        )
        downloads = FolderDownloadSource(spark, args.sources)
    else:
        recipes = read_table(spark, args.sources, "recipes")
        downloads = TableDownloadSource(spark, args.sources)
    chosen = select_recipes(recipes, names=args.only)
    if args.only and (
        unknown := set(args.only)
        - {row.dataset for row in chosen.select("dataset").collect()}
    ):
        raise ValueError(f"There is no recipe for {', '.join(sorted(unknown))}")
    built = Build(
        chosen, downloads, args.output, k=args.k, seed=args.seed, sampler=args.sampler
    ).run()
    summary = (built.prune() if args.prune else built).summary()
    _present(summary, args.save, "dataset")
    return int(not summary.where("status = 'failed'").isEmpty())


def verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check every dataset folder; fails if one has an error or there is none."""
    store = FolderStore(spark, args.folder)
    reports = output_folder(spark, args.report, "validation")
    listed = (
        spark.read.json(
            Folder.at(args.catalog).uri, SCHEMAS["recipes"], mode="FAILFAST"
        )
        if args.catalog
        else None
    )
    sample = (
        Sample(args.audit, args.metric, args.seed, args.sampler) if args.audit else None
    )
    verdict = validation.validate_datasets(store, reports, listed=listed, sample=sample)
    _present(verdict.frame, args.save, "status", "dataset")
    return int(not verdict.measures["passed"])


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the datasets that pass validation to a release folder, with checksums, and keep it in step."""
    _present(
        releases.release(FolderStore(spark, args.folder), Folder.at(args.target)),
        args.save,
        "dataset",
        "role",
    )


def checksums(spark: SparkSession, args: argparse.Namespace) -> int:
    """Read every committed file again; fails if one is damaged or a dataset unfinished, or if there is none."""
    findings = pin(
        releases.verify_committed_files(spark, args.folder),
        passed="every(finding = 'ok')",
    )
    _present(findings.frame, args.save, "folder", "file_name")
    return int(not findings.measures["passed"])


def leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what earlier runs have left in an output folder and no reader needs; deletes nothing."""
    _present(find_orphan_files(spark, args.folder), args.save, "kind", "path")


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute, in place, the ground truth that is missing, broken or out of date."""
    target = BenchmarkFolder(spark, Folder.at(args.folder))
    refreshes.refresh(target.store, target, k=args.k)


def inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe a file, or all files in a folder."""
    folder, name = Folder.around(args.path)
    if not folder.holds(name):
        raise FileNotFoundError(args.path)
    store = FolderStore(spark, folder, [name])
    described = (
        inspection.check_record_headers(store)
        if args.headers
        else inspection.profile(store)
    )
    _present(described, args.save and f"{args.save}/files", "file_path")
    if args.rows:
        _present(
            inspection.preview_records(store, args.rows),
            args.save and f"{args.save}/rows",
            "file_path",
            "vec_id",
        )


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a file, or cut its first rows, to the layout that the target's extension names."""
    files.convert_file(spark, args.source, args.target, args.layout, args.limit)


def unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn an HDF5 benchmark into a dataset folder; needs h5py on the executors."""
    files.convert_hdf5(spark, args.source, args.folder, args.k)


def holdout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a collection into seeded queries and a compacted base."""
    draw = args.count, args.seed, args.sampler
    files.hold_out_queries(
        spark,
        args.source,
        args.base,
        args.queries,
        *draw,
        truth_target=args.truth,
        k=args.k,
    )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the exact ground truth of a base and a query file."""
    files.write_ground_truth(
        spark, args.base, args.queries, args.truth, args.k, args.metric, args.progress
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over a folder of tables, named like plans.profiles.query_hardness."""
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"nearmark.{module}"), name)
    result = job(spark, args.tables, **({"output": args.output} if args.output else {}))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="nearmark", description="Build and audit nearest-neighbour benchmarks."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    depth = argparse.ArgumentParser(add_help=False)
    draw = argparse.ArgumentParser(add_help=False)
    saving = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--form",
        choices=FORMS,
        help="write plain files (default on mounted storage) or shards",
    )
    saving.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet instead of showing it",
    )
    depth.add_argument(
        "-k",
        type=int,
        default=DEFAULT_K,
        help="neighbours per query (default %(default)s)",
    )
    draw.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of draws (default %(default)s)",
    )
    draw.add_argument(
        "--sampler", choices=SAMPLERS, default=SAMPLERS[0], help="how queries are drawn"
    )

    def command(action, positional: str, *shared: argparse.ArgumentParser):
        added = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            parents=shared,
        )
        added.set_defaults(action=action)
        for name in positional.split():
            added.add_argument(name)
        return added.add_argument

    option = command(build, "sources output", depth, draw, saving)
    option(
        "--recipes",
        help="JSON lines of recipes; with it, SOURCES holds plain files and not tables",
    )
    option(
        "--only",
        nargs="+",
        metavar="DATASET",
        help="build just these datasets and their parents",
    )
    option(
        "--prune",
        action="store_true",
        help="withdraw earlier builds of all other datasets",
    )
    option = command(verify, "folder", draw, saving)
    option(
        "--catalog",
        help="JSON lines of dataset, base_path, query_path and gt_path, relative to FOLDER",
    )
    option(
        "--audit",
        type=int,
        nargs="?",
        const=Sample.size,
        default=0,
        metavar="N",
        help="search N sampled queries again",
    )
    option(
        "--metric", choices=METRICS, default=METRICS[0], help="the metric of the audit"
    )
    option("--report", metavar="FOLDER", help="where to keep the findings")
    command(release, "folder target", saving)
    command(checksums, "folder", saving)
    command(leftovers, "folder", saving)
    command(refresh, "folder", depth)
    option = command(inspect, "path", saving)
    option(
        "--rows", type=int, default=0, help="also show this many vectors of each file"
    )
    option("--headers", action="store_true", help="check the header of every record")
    option = command(convert, "source target")
    option(
        "--layout",
        choices=[*LAYOUTS, *files.TEXT_FORMATS],
        help="the source's layout, if not its extension",
    )
    option("--limit", type=int, help="keep only this many leading rows")
    command(unpack, "source folder", depth)
    option = command(holdout, "source base queries", depth, draw)
    option(
        "--count",
        type=int,
        default=DEFAULT_HOLDOUT_SIZE,
        help="number of queries (default %(default)s)",
    )
    option("--truth", metavar="FILE", help="also write ground truth")
    option = command(search, "base queries truth", depth)
    option("--metric", choices=METRICS, default=METRICS[0])
    option(
        "--progress",
        metavar="FOLDER",
        help="keep the progress there, so that a stopped search can go on",
    )
    option = command(run, "job tables", saving)
    option("--output", metavar="FOLDER", help="where a job that writes keeps its files")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("nearmark").setLevel(logging.INFO)
    settings = (
        SparkConf()
        .setIfMissing("spark.ui.enabled", "false")
        .setIfMissing("spark.app.name", "nearmark")
    )
    if args.form:
        settings.set(FORM_SETTING, args.form)
    try:
        with Scratch():
            return (
                args.action(
                    SparkSession.builder.config(conf=settings).getOrCreate(), args
                )
                or 0
            )
    except (ValueError, FileNotFoundError) as error:
        logging.getLogger("nearmark").error("%s: %s", type(error).__name__, error)
        return 2
