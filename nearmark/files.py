"""Operations on individual vector files: read, write, convert, truncate, hold out queries and search.

Paths are URIs or are resolved against the session's default file system. The file extension determines the layout.
Unlike the catalog-wide jobs, these functions raise an exception on an invalid file.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from nearmark.functions.files import dataset_file_path, signature
from nearmark.functions.sql import aggregate, with_columns
from nearmark.functions.vectors import is_scorable
from nearmark.operators.containers import KNOWN_ARRAYS, ROLE_EXPR, missing_arrays
from nearmark.operators.file_holdout import FileHoldout
from nearmark.operators.ordering import repartition_by_position
from nearmark.operators.recipes import DEFAULT_HOLDOUT_SIZE
from nearmark.operators.sampling import DEFAULT_SEED
from nearmark.operators.search import DEFAULT_K, SizedQueries
from nearmark.operators.shard_folders import assign_shard_offsets
from nearmark.runtime import (
    CheckpointedFrame,
    frees_scratch,
    pin,
    repartition_for_expansion,
    task_count,
)
from nearmark.sinks.benchmarks import build_ground_truth_slabs
from nearmark.sinks.commits import DatasetCommit
from nearmark.sinks.reports import report
from nearmark.sinks.search_progress import ResumableSearch
from nearmark.sinks.vector_files import shard_number_sql, write_files
from nearmark.sources import hdf5, text
from nearmark.sources.folders import FolderStore
from nearmark.sources.layouts import (
    LAYOUT_FROM_EXTENSION,
    LAYOUTS,
    RECORD_LAYOUTS,
    ROW_BYTES,
    infer_file_shapes,
)
from nearmark.sources.slabs import decode, encode, transcode
from nearmark.storage import Folder

log = logging.getLogger(__name__)

TEXT_FORMATS = ("vec", "txt")
SPARK_TYPES = {
    "float32": "float",
    "uint8": "smallint",
    "int8": "tinyint",
    "int32": "int",
}


def _get_extension(path: str) -> str:
    return str(path).rpartition(".")[2].lower()


def _get_output_format(path: str) -> str:
    if _get_extension(path) not in RECORD_LAYOUTS:
        raise ValueError(
            f"Cannot write {path}: the extension must be one of {RECORD_LAYOUTS}"
        )
    return _get_extension(path)


def _create_dataframe(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _write_vector_file(slabs_df: DataFrame, path: str) -> None:
    folder, name = Folder.around(path)
    if not write_files(slabs_df.withColumn("file_path", lit(name)), folder).rows:
        raise ValueError(f"Cannot write {path}: there are no vectors")


@dataclass(frozen=True)
class VectorDataset:
    """A validated binary vector file, or a folder of shards ordered by name."""

    store: FolderStore
    ranges: DataFrame
    layout: str
    dim: int
    n_rows: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        layout: str | None = None,
        limit: int | None = None,
    ) -> VectorDataset:
        """Open and validate ``path``. A matrix file, such as a partial download, only needs ``limit`` rows if set."""
        if limit is not None and limit < 1:
            raise ValueError(f"limit must be positive, not {limit}")
        if layout is not None and layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {tuple(LAYOUTS)}, not {layout!r}")
        folder, name = Folder.around(path)
        if not folder.holds(name):
            raise FileNotFoundError(path)
        store = FolderStore(spark, folder, [name])
        files_df = infer_file_shapes(
            store.files(),
            repr(layout) if layout else LAYOUT_FROM_EXTENSION,
            needed_rows=limit,
        )
        supported_df = with_columns(
            files_df.where(f"layout IN {tuple(LAYOUTS)}"),
            folder="split_part(file_path, '/', 1)",
        )
        shards = pin(
            assign_shard_offsets(supported_df),
            **{
                col_name: f"max({col_name})"
                for col_name in ("layout", "dim", "problem")
            },
            n_rows="sum(n_rows)",
        )
        stats = shards.measures
        if not shards.rows or stats["problem"]:
            raise ValueError(
                f"Cannot read {path}: {stats['problem'] or 'unknown_layout'}"
            )
        n_rows = min(stats["n_rows"], limit or stats["n_rows"])
        if n_rows < (limit or 0):
            log.warning("%s has only %d rows, not %d", path, n_rows, limit)
        requests_df = with_columns(
            shards.frame.drop("folder", "problem"),
            n_rows=f"least(n_rows, {n_rows} - first_id)",
        )
        ranges_df = store.ranges(requests_df.where("n_rows > 0"))
        global_ranges_df = with_columns(
            ranges_df,
            first_row="first_id + first_row",
            n_rows=f"{n_rows}L",
            dataset="''",
        )
        return cls(
            store,
            global_ranges_df.drop("first_id"),
            stats["layout"],
            stats["dim"],
            n_rows,
        )

    @property
    def nbytes(self) -> int:
        return self.n_rows * LAYOUTS[self.layout].row_bytes(self.dim)

    @property
    def slabs(self) -> DataFrame:
        return self.store.fetch(repartition_for_expansion(self.ranges, self.nbytes))

    def as_shards(self, layout: str) -> DataFrame:
        """Transcode the slabs to ``layout``. Each is read by the task that will write it, to avoid a data shuffle."""
        spark = self.ranges.sparkSession
        shard_expr = shard_number_sql(spark, str(LAYOUTS[layout].row_bytes(self.dim)))
        ranges_df = with_columns(
            self.ranges, shard=f"int({shard_expr})", new_layout=repr(layout)
        )
        partitioned_df = ranges_df.repartitionById(
            task_count(spark, self.nbytes), "shard"
        ).sortWithinPartitions("first_row")
        return transcode(self.store.fetch(partitioned_df))


@frees_scratch
def read_vectors(
    spark: SparkSession, path: str, layout: str | None = None, limit: int | None = None
) -> DataFrame:
    """Read a file's first ``limit`` rows as ``vec_id`` and ``embedding``, plus ``token`` for text formats.

    ``layout`` overrides the extension. Integer layouts produce integer components.
    """
    if (layout or _get_extension(path)) not in TEXT_FORMATS:
        dataset = VectorDataset.open(spark, path, layout, limit)
        return decode(
            dataset.slabs, [], SPARK_TYPES[LAYOUTS[dataset.layout].element_type]
        )
    lines_df = text.read_lines(spark, Folder.at(path).uri)
    word_vectors_df, unreadable_df = text.read_word_vectors(
        lines_df, (layout or _get_extension(path)) == "vec", limit
    )
    if not unreadable_df.isEmpty():
        raise ValueError(f"Cannot read {path}: no_dimension")
    return word_vectors_df.drop("file_path")


@frees_scratch
def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write the ``embedding`` column to ``path``. ``vec_id`` must be contiguous from 0; rows may be in any order."""
    _write_vector_file(
        encode(
            repartition_by_position(
                vectors.select("vec_id", "embedding"), [], "vec_id"
            ),
            _get_output_format(path),
        ),
        path,
    )


@frees_scratch
def convert_file(
    spark: SparkSession,
    source: str,
    target: str,
    layout: str | None = None,
    limit: int | None = None,
) -> None:
    """Convert ``source`` to the layout of ``target``, keeping only the first ``limit`` rows if set."""
    target_layout = _get_output_format(target)
    if (layout or _get_extension(source)) in TEXT_FORMATS:
        _write_vector_file(
            encode(
                read_vectors(spark, source, layout, limit).drop("token"), target_layout
            ),
            target,
        )
    else:
        _write_vector_file(
            VectorDataset.open(spark, source, layout, limit).as_shards(target_layout),
            target,
        )


def _locate_hdf5_arrays(spark: SparkSession, source: str) -> DataFrame:
    folder, name = Folder.around(source)
    return hdf5.list_arrays(_create_dataframe(spark, [{"file_path": name}]), folder)


def _read_hdf5_slabs(arrays: CheckpointedFrame, source: str) -> DataFrame:
    """Read the arrays as slabs. Each is read by the task that writes its shard, to avoid shuffling vectors."""
    spark = arrays.frame.sparkSession
    ranges_df = with_columns(
        hdf5.plan_row_ranges(arrays.frame), shard=f"int({shard_number_sql(spark)})"
    )
    partitioned_df = ranges_df.repartitionById(
        task_count(spark, arrays.measures["file_bytes"]), "shard"
    )
    return hdf5.fetch(
        partitioned_df.sortWithinPartitions("array_name", "first_row"),
        Folder.around(source)[0],
    )


@frees_scratch
def read_hdf5(spark: SparkSession, source: str, array_name: str = "train") -> DataFrame:
    """Read a two-dimensional HDF5 array as rows of ``vec_id`` and a float ``embedding``."""
    selected_df = with_columns(
        _locate_hdf5_arrays(spark, source).where(col("array_name") == array_name),
        layout="'fvecs'",
    )
    arrays = pin(selected_df, file_bytes=f"sum(n_rows * {ROW_BYTES})")
    if not arrays.rows:
        raise ValueError(
            f"{source} has no numeric two-dimensional array {array_name!r}"
        )
    partitioned_df = repartition_for_expansion(
        hdf5.plan_row_ranges(arrays.frame), arrays.measures["file_bytes"]
    )
    return decode(hdf5.fetch(partitioned_df, Folder.around(source)[0]), [])


@frees_scratch
def convert_hdf5(
    spark: SparkSession, source: str, dataset_folder: str, k: int = DEFAULT_K
) -> None:
    """Convert the arrays of an HDF5 benchmark to ``NAME_base.fvecs`` etc. and commit them to the folder ``NAME``.

    The ground truth is truncated to ``k`` ids. A missing or empty array is recorded in the ``missing_arrays``
    report, and any file written for it by an earlier conversion is removed from the dataset.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    (output_dir, dataset_name), hdf5_file = Folder.around(dataset_folder), Folder.at(
        source
    )
    file_info = hdf5_file.fs.get_file_info(hdf5_file.path)
    known_arrays_df = _locate_hdf5_arrays(spark, source).where(
        f"array_name IN {KNOWN_ARRAYS} AND n_rows > 0 AND dim > 0"
    )
    file_specs_df = known_arrays_df.withColumn("dataset", lit(dataset_name)).selectExpr(
        "* EXCEPT (dim)",
        f"{ROLE_EXPR} AS role",
        "IF(role = 'groundtruth', 'ivecs', 'fvecs') AS layout",
        f"IF(role = 'groundtruth', least(dim, {k}), dim) AS dim",
        f"{dataset_file_path('dataset', 'role', 'layout')} AS file_path",
        signature(
            "container",
            f"'{file_info.size}:{file_info.mtime_ns}'",
            f"IF(layout = 'ivecs', {k}, 0)",
        )
        + " AS signature",
    )
    arrays = pin(file_specs_df, file_bytes=f"sum(n_rows * {ROW_BYTES})")
    plan_df = arrays.gathered.unionByName(
        _create_dataframe(spark, [{"dataset": dataset_name}]), allowMissingColumns=True
    )
    report(
        missing_arrays(with_columns(plan_df, container="dataset")),
        output_dir,
        "missing_arrays",
    )
    commit = DatasetCommit(output_dir, "convert_hdf5")
    commit.begin(plan_df, _read_hdf5_slabs(arrays, source))
    commit.finish(plan_df)


@frees_scratch
def hold_out_queries(
    spark: SparkSession,
    source: str,
    base_target: str,
    query_target: str,
    num_queries: int = DEFAULT_HOLDOUT_SIZE,
    seed: int = DEFAULT_SEED,
    sampler: str = "hash",
    truth_target: str | None = None,
    k: int = DEFAULT_K,
) -> None:
    """Split a collection into ``num_queries`` sampled queries and a compacted base, both in file order.

    If ``truth_target`` is set, also write the ground truth for the split.
    """
    # Write the queries first, so the base can overwrite the source even when the two are written separately.
    outputs_by_folder = defaultdict(list)
    for role, path in (("query", query_target), ("base", base_target)):
        folder, name = Folder.around(path)
        outputs_by_folder[folder].append(
            {"role": role, "file_path": name, "new_layout": _get_output_format(path)}
        )
    corpus = VectorDataset.open(spark, source)
    if not 0 < num_queries < corpus.n_rows:
        raise ValueError(
            f"num_queries must lie between 1 and {corpus.n_rows - 1}, not {num_queries}"
        )
    sizes_df = _create_dataframe(
        spark, [{"dataset": "", "n_rows": corpus.n_rows, "n_held": num_queries}]
    )
    splits_df = FileHoldout(sizes_df, corpus.n_rows, num_queries, seed, sampler).split(
        corpus.slabs
    )
    for folder, outputs in outputs_by_folder.items():
        write_files(
            transcode(
                splits_df.join(broadcast(_create_dataframe(spark, outputs)), "role")
            ),
            folder,
        )
    if truth_target is not None:
        write_ground_truth(spark, base_target, query_target, truth_target, k)


def _search_with_checkpoints(
    base: VectorDataset, queries: SizedQueries, progress: str
) -> DataFrame:
    """Run a resumable search, keyed by the base files' paths, sizes and mtimes and by the queries, k and metric."""
    files_df = base.store.files().withColumn("root", lit(base.store.root.uri))
    version_df = aggregate(
        files_df,
        [],
        version="bit_xor(xxhash64(root, file_path, file_bytes, modified_at))",
    )
    signature_df = with_columns(
        version_df,
        dataset="''",
        signature=signature("version", f"'{queries.checksum}'"),
    )
    return ResumableSearch(
        base.store, pin(signature_df), queries, Folder.at(progress)
    ).lists(base.ranges, base.nbytes)


@frees_scratch
def write_ground_truth(
    spark: SparkSession,
    base: str,
    queries: str,
    target: str,
    k: int = DEFAULT_K,
    metric: str = "l2",
    progress: str | None = None,
) -> None:
    """Write the base row indices of each query's ``k`` nearest neighbours as ivecs, padded with -1.

    If a ``progress`` folder is given, an interrupted search resumes from its last completed checkpoint.
    """
    if _get_extension(target) != "ivecs":
        raise ValueError(
            f"Cannot write {target}: ground truth needs the extension ivecs"
        )
    base_dataset = VectorDataset.open(spark, base)
    query_dataset = VectorDataset.open(spark, queries)
    if base_dataset.dim != query_dataset.dim:
        raise ValueError(
            f"The base has {base_dataset.dim} dimensions and the queries have {query_dataset.dim}"
        )
    queries_df = decode(query_dataset.slabs, ["dataset"]).where(
        is_scorable("embedding", repr(metric))
    )
    sized_queries = SizedQueries(
        queries_df.withColumnRenamed("vec_id", "query_id"), k, metric
    )
    if progress is None:
        neighbours_df = sized_queries.after_pilot(
            base_dataset.slabs, base_dataset.nbytes
        ).nearest(base_dataset.slabs)
    else:
        neighbours_df = _search_with_checkpoints(base_dataset, sized_queries, progress)
    query_count_df = _create_dataframe(
        spark, [{"dataset": "", "n_rows": query_dataset.n_rows}]
    )
    _write_vector_file(
        build_ground_truth_slabs(
            query_count_df, neighbours_df, k, query_dataset.n_rows
        ),
        target,
    )
