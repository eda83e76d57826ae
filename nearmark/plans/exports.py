"""Jobs that export tables to files for other tools. A rerun replaces all of the job's outputs in its folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.files import dataset_file_path, sanitize_name, signature
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.functions.vectors import is_valid_vector, pad_ids
from nearmark.operators.cleaning import ERROR_REASON_EXPR, usable, with_dim
from nearmark.operators.ordering import DenseIdIndex
from nearmark.operators.sampling import DEFAULT_SEED, assign_roles, sample_ids
from nearmark.operators.search import DEFAULT_K, explode_neighbors
from nearmark.plans.inputs import read_vectors_by_role
from nearmark.plans.validation import validate_datasets
from nearmark.runtime import CheckpointedFrame, frees_scratch, output_folder, pin
from nearmark.sinks.benchmarks import OUTPUT_KEYS, BenchmarkFolder, plan_searches
from nearmark.sinks.commits import DatasetCommit
from nearmark.sinks.ledger import OutputLedger
from nearmark.sinks.reports import report
from nearmark.sinks.vector_files import read_published_slabs
from nearmark.sources.slabs import encode, split_records, decode_neighbors
from nearmark.sources.tables import read_table
from nearmark.storage import Folder

ROLE_KEYS = ["dataset", "role"]


def _export_vectors(
    vectors: DataFrame, id_mapping: DataFrame, layout: str, folder: Folder
) -> DataFrame:
    """Write one file of ``embedding`` values per group, ordered by ``record_no``, and read the records back.

    ``id_mapping`` has the group column, an id column and ``record_no``, in that order. Returns it with each record's
    byte offset and MD5 hash.
    """
    group_column, id_column, _ = id_mapping.columns
    slabs = encode(
        vectors.selectExpr(group_column, "record_no AS vec_id", "embedding"), layout
    )
    ledger = OutputLedger(vectors.sparkSession, folder, f"write_{layout}")
    written_files = ledger.replace(
        with_columns(
            slabs, file_path=f"concat({sanitize_name(group_column)}, '.{layout}')"
        )
    )
    records = split_records(
        read_published_slabs(written_files, folder), [group_column]
    ).selectExpr(
        group_column,
        "vec_id AS record_no",
        "vec_id * length(record) AS byte_offset",
        "md5(record) AS record_md5",
    )
    records_with_ids = records.join(id_mapping, ["record_no", group_column])
    return records_with_ids.select(
        group_column, "record_no", id_column, "byte_offset", "record_md5"
    )


def _export_base(
    vectors: DataFrame, reason_expr: str, layout: str, folder: Folder
) -> DataFrame:
    """Export the vectors for which the SQL ``reason_expr`` is null, and list the rest in the ``rows_left_out`` report.

    Ids are numbered separately per reason, so a single scan yields both the record positions and the report.
    """
    validated = with_columns(vectors, reason=f"coalesce({reason_expr}, '')").select(
        "dataset", "reason", "vec_id", "embedding"
    )
    id_index = DenseIdIndex(validated, ["dataset", "reason"], "vec_id")
    ids = id_index.ids("record_no")
    report(
        ids.where("reason != ''").select("dataset", "vec_id", "reason"),
        folder,
        "rows_left_out",
    )
    id_mapping = ids.where("reason = ''").select("dataset", "vec_id", "record_no")
    return _export_vectors(
        id_index.place(validated.where("reason = ''"), "record_no"),
        id_mapping,
        layout,
        folder,
    )


@frees_scratch
def write_fvecs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export every base collection as ``DATASET.fvecs`` and return the records read back from the files.

    Records are written in id order without gaps. Unusable vectors are listed in the ``rows_left_out`` report.
    """
    vectors = with_dim(
        read_table(spark, tables, "base_vectors"),
        read_table(spark, tables, "vector_sets"),
    )
    return _export_base(
        vectors, ERROR_REASON_EXPR, "fvecs", output_folder(spark, output, "export")
    )


@frees_scratch
def write_bvecs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the uint8 collections as ``DATASET.bvecs``, excluding vectors with values outside 0..255."""
    uint8_sets = read_table(spark, tables, "vector_sets").where("elem_type = 'uint8'")
    vectors = read_table(spark, tables, "base_vectors").join(uint8_sets, "dataset")
    reason_expr = f"coalesce({ERROR_REASON_EXPR}, IF(array_min(embedding) < 0 OR array_max(embedding) > 255, 'out_of_range', NULL))"
    return _export_base(
        vectors, reason_expr, "bvecs", output_folder(spark, output, "export")
    )


@frees_scratch
def write_ivecs(
    spark: SparkSession, tables: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Export the published neighbor lists as ``SUITE.ivecs``, padded to ``k``.

    A suite with an id outside the int32 range is rejected.
    """
    published = read_table(spark, tables, "neighbor_lists").where(
        "origin = 'published'"
    )
    padded_lists = published.selectExpr(
        "suite", "query_id", f"{pad_ids('neighbor_ids', k)} AS embedding"
    )
    id_index = DenseIdIndex(padded_lists, ["suite"], "query_id")
    id_mapping = id_index.ids("record_no").drop("total")
    return _export_vectors(
        id_index.place(padded_lists, "record_no"),
        id_mapping,
        "ivecs",
        output_folder(spark, output, "export"),
    )


def _plan_role_files(row_digests: DataFrame) -> CheckpointedFrame:
    """Plan the base and query files of each dataset that has both roles, from each row's ``dim`` and ``digest``."""
    role_stats = aggregate(
        row_digests.distinct(),
        ROLE_KEYS,
        dim="bigint(max(dim))",
        n_rows="count(*)",
        checksum="bit_xor(digest)",
    )
    paired_roles = with_columns(
        role_stats, n_sides=f"count(*) {over(['dataset'])}", layout="'fvecs'"
    ).where("n_sides = 2")
    path_expr = dataset_file_path("dataset", "role", "layout")
    return pin(
        with_columns(
            paired_roles, file_path=path_expr, signature=signature("n_rows", "checksum")
        )
    )


def _build_role_slabs(
    vectors: DataFrame, ids: DataFrame, pending: CheckpointedFrame
) -> DataFrame:
    numbered_vectors = DenseIdIndex(ids, ROLE_KEYS, "row_id").place(
        vectors.join(pending.as_lookup(), ROLE_KEYS, "left_semi"), "vec_id"
    )
    slabs = encode(numbered_vectors.select(*ROLE_KEYS, "vec_id", "embedding"), "fvecs")
    return slabs.join(
        pending.as_lookup().select(*ROLE_KEYS, *OUTPUT_KEYS, "n_rows"), ROLE_KEYS
    )


def publish_benchmarks(
    vectors: DataFrame, target: BenchmarkFolder, job_name: str, k: int = DEFAULT_K
) -> CheckpointedFrame:
    """Commit and validate a benchmark folder for each dataset that has both base and query vectors.

    ``vectors`` must contain only usable vectors, with columns ``dataset``, ``role`` ('base' or
    'query'), ``row_id`` and ``embedding``. A file's signature is a checksum of its rows, so a rerun
    rewrites only what has changed. It also retracts datasets published under the same ``job_name``
    that are no longer in the input. Returns the planned searches, which identify each dataset's
    ground-truth file.
    """
    row_digests = pin(
        vectors.selectExpr(
            *ROLE_KEYS,
            "row_id",
            "size(embedding) AS dim",
            "xxhash64(row_id, embedding) AS digest",
        )
    )
    role_files = _plan_role_files(row_digests.frame)
    commit = DatasetCommit(target.folder, job_name)
    searches = plan_searches(role_files.gathered, k)
    planned_outputs = DataFrame.union(
        *(
            outputs.gathered.select("dataset", *OUTPUT_KEYS)
            for outputs in (role_files, searches)
        )
    )
    commit.retract_all_but(planned_outputs)
    pending = target.unfinished(role_files)
    commit.begin(
        planned_outputs,
        (
            _build_role_slabs(vectors, row_digests.frame, pending)
            if pending.rows
            else None
        ),
    )
    commit.finish(planned_outputs, target.write_ground_truth(target.store, searches, k))
    validate_datasets(target.store, target.folder)
    return searches


@frees_scratch
def export_benchmark(
    spark: SparkSession, tables: str, output: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Publish the stored base and query tables as benchmarks and return the ground truth read back from the files.

    Base and query vectors are both renumbered, because ground-truth files refer to vectors by position.
    """
    target = BenchmarkFolder(spark, output_folder(spark, output, "benchmarks"))
    vectors = usable(
        read_vectors_by_role(spark, tables, "base", "query"),
        read_table(spark, tables, "vector_sets"),
    )
    searches = publish_benchmarks(
        vectors.select(*ROLE_KEYS, "row_id", "embedding"), target, "export_benchmark", k
    )
    gt_files = searches.frame.selectExpr(
        "dataset", "file_path", "'ivecs' AS layout", f"{k}L AS dim", "query.n_rows"
    )
    return decode_neighbors(target.store.read(gt_files), ["dataset"]).where(
        "neighbor_id >= 0"
    )


@frees_scratch
def build_from_embeddings(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    num_queries: int = 20,
    k: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a benchmark from the ``embeddings`` table by holding out queries, and return its ground truth.

    The dimension is inferred from the first non-empty vector. No benchmark is written if holding out the queries
    leaves no base vectors.
    """
    embeddings = read_table(spark, tables, "embeddings")
    dim = (
        aggregate(
            embeddings.where("array_size(embedding) > 0"),
            [],
            dim="min_by(size(embedding), vec_id)",
        )
        .first()
        .dim
    )
    vectors = embeddings.where(
        is_valid_vector("embedding", str(dim or 0))
    ).withColumnRenamed("vec_id", "row_id")
    query_ids = pin(sample_ids(vectors, [], "row_id", num_queries, seed))
    vectors_with_roles = with_columns(
        assign_roles(vectors, query_ids), dataset="'embeddings'"
    )
    target = BenchmarkFolder(spark, output_folder(spark, output, "benchmarks"))
    return explode_neighbors(
        target.neighbor_lists(
            publish_benchmarks(vectors_with_roles, target, "build_from_embeddings", k)
        )
    ).drop("dataset")
