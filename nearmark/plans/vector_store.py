"""A Parquet table that mirrors the base and query files of all finished datasets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nearmark.functions.sql import is_in, with_columns
from nearmark.operators.catalog import discover
from nearmark.plans.validation import DATASETS_PREFIX, open_dataset_store
from nearmark.runtime import frees_scratch, empty_dataframe, output_folder, pin
from nearmark.sinks.reports import report
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.layouts import ELEMENT_TYPE, infer_file_shapes
from nearmark.sources.slabs import decode
from nearmark.sources.store import REQUEST_COLUMNS, FileStore
from nearmark.storage import Folder

PARTITION = ["dataset", "role", "load_id"]
MAX_LISTED_PARTITIONS = 100_000
VERSION_COLUMNS = ["dataset", "role", "file_path", "modified_at", "file_bytes"]
LEDGER_SCHEMA = (
    "dataset string, role string, file_path string, modified_at timestamp, file_bytes bigint, "
    "elem_type string, load_id string"
)
VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<float>, dataset string, role string, load_id string"
)


def _describe_role_files(store: FileStore, root: str) -> DataFrame:
    """Return the metadata and ``role`` of each base and query file of the datasets under ``root``."""
    datasets = discover(infer_file_shapes(store.files()), root)
    role_files = datasets.selectExpr(
        "dataset", "stack(2, 'base', base, 'query', query) AS (role, file)"
    )
    return with_columns(
        role_files.where("file IS NOT NULL").select("dataset", "role", "file.*"),
        elem_type=ELEMENT_TYPE,
    )


class VectorStore:
    """A vector table partitioned by dataset, role and load ID, with a ledger of the active loads.

    A load appends partitions and then commits by replacing the ledger. Readers see only the
    partitions listed in the ledger, so they never see a partially loaded or superseded file.
    """

    def __init__(self, spark: SparkSession, folder: str | Folder):
        self._spark = spark
        self._folder = Folder.at(folder)
        self.ledger = VersionedTable(spark, self._folder / "ledger", LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current vectors. Partition pruning skips superseded loads and applies to ``dataset`` and ``role``."""
        if self._folder.holds("vectors"):
            vectors = self._spark.read.schema(VECTORS_SCHEMA).parquet(
                (self._folder / "vectors").uri
            )
        else:
            vectors = empty_dataframe(self._spark, VECTORS_SCHEMA)
        ledger = self.ledger.read()
        partition_hash = f"xxhash64({', '.join(PARTITION)})"
        active_hashes = [
            row[0]
            for row in ledger.selectExpr(partition_hash).take(MAX_LISTED_PARTITIONS + 1)
        ]
        if len(active_hashes) <= MAX_LISTED_PARTITIONS:
            vectors = vectors.where(is_in(partition_hash, active_hashes))
        return vectors.join(ledger, PARTITION).select(
            "dataset", "role", "vec_id", "elem_type", "embedding"
        )

    def synchronise(self, store: FileStore, root: str = "") -> None:
        """Load new and changed files of the datasets under ``root``, and drop deleted files from the ledger.

        Invalid files are listed in the ``unreadable_files`` report.
        """
        file_diff = pin(
            _describe_role_files(store, root).join(
                self.ledger.read().drop("elem_type"), VERSION_COLUMNS, "full"
            ),
            n_new="count_if(load_id IS NULL AND problem IS NULL)",
            n_gone="count_if(layout IS NULL)",
        )
        source_files = file_diff.frame.where("layout IS NOT NULL")
        report(
            source_files.where("problem IS NOT NULL").select("file_path", "problem"),
            self._folder,
            "unreadable_files",
        )
        valid_files = source_files.where("problem IS NULL")
        load_id = f"'load-{uuid.uuid4().hex[:12]}'"
        if file_diff.measures["n_new"]:
            slabs = store.read(
                valid_files.where("load_id IS NULL").select(
                    "dataset", "role", *REQUEST_COLUMNS
                )
            )
            vectors = with_columns(decode(slabs, ["dataset", "role"]), load_id=load_id)
            vectors.write.parquet(
                (self._folder / "vectors").uri, mode="append", partitionBy=PARTITION
            )
        if file_diff.measures["n_new"] or file_diff.measures["n_gone"]:
            self.ledger.replace(
                valid_files.selectExpr(
                    *VERSION_COLUMNS,
                    "elem_type",
                    f"coalesce(load_id, {load_id}) AS load_id",
                )
            )


@frees_scratch
def load_vector_store(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sync the :class:`VectorStore` in ``output`` with the finished datasets and return its rows."""
    vector_store = VectorStore(spark, output_folder(spark, output, "vector-store"))
    vector_store.synchronise(open_dataset_store(spark, tables), DATASETS_PREFIX)
    return vector_store.read()
