"""Spark session utilities: the shared folder, checkpoints and size-checked broadcasts."""

from __future__ import annotations

import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
)

from nearmark.storage import Folder

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_SETTING = "spark.nearmark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
TASK_BYTES = 64 << 20
MIN_TASK_BYTES = 1 << 20
TASKS_PER_SLOT = 4
# Spark reports a very large sizeInBytes when the actual size is unknown.
UNKNOWN_SIZE_THRESHOLD = 1 << 56


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="nearmark-"))
    return Folder.at(sc.getCheckpointDir())


def output_folder(spark: SparkSession, output: str | Folder | None, job: str) -> Folder:
    """Return the ``output`` folder, defaulting to a uniquely named subfolder of the shared folder."""
    if output is not None:
        return Folder.at(output)
    return shared_folder(spark) / f"{job}-{uuid.uuid4().hex[:12]}"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class _SelfContainedPickle:
    """A wrapper that unpickles as ``value``, even where the value's classes cannot be imported."""

    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, since executors may not have this package."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def task_slots(spark: SparkSession) -> int:
    """Return the session's configured task concurrency, even before all executors have registered."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    )


def task_count(spark: SparkSession, nbytes: int) -> int:
    """Return a task count for ``nbytes`` of data that utilizes the cluster and bounds the size of each task."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(nbytes / MIN_TASK_BYTES)
    )
    return max(1, useful_parallelism, math.ceil(nbytes / TASK_BYTES))


def cpu_bound_task_count(spark: SparkSession, nbytes: int) -> int:
    """Like :func:`task_count`, but for CPU-bound work that should use every core even on small inputs."""
    return max(spark.sparkContext.defaultParallelism, task_count(spark, nbytes))


def _plan_leaves(frame: DataFrame) -> list:
    """Return the leaf nodes of the analyzed plan of ``frame``, including those of its subqueries."""

    def to_list(scala_seq: Any) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = frame._jdf.queryExecution().analyzed()
    return [
        leaf
        for subplan in (plan, *to_list(plan.subqueriesAll()))
        for leaf in to_list(subplan.collectLeaves())
    ]


def stored_bytes(frame: DataFrame) -> int:
    """Estimate the input size of ``frame`` from plan statistics, ignoring inputs of unknown size."""
    sizes = (int(str(leaf.stats().sizeInBytes())) for leaf in _plan_leaves(frame))
    return sum(size for size in sizes if size < UNKNOWN_SIZE_THRESHOLD)


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return _empty_dataframe_without_stats(spark, schema).limit(0)


def _empty_dataframe_without_stats(
    spark: SparkSession, schema: str | StructType
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schema)


def repartition_for_expansion(df: DataFrame, nbytes: int) -> DataFrame:
    """Repartition a small DataFrame, such as row ranges, that tasks will expand into ``nbytes`` of data.

    Spark would estimate the expanded size from the small input and broadcast it in joins. A union with
    an empty DataFrame of unknown size costs nothing and makes Spark wait for runtime statistics.
    """
    n_tasks = task_count(df.sparkSession, nbytes)
    return (
        df
        if n_tasks == 1
        else df.repartition(n_tasks).union(
            _empty_dataframe_without_stats(df.sparkSession, df.schema)
        )
    )


def for_each_row(df: DataFrame, action: Callable[[dict], None]) -> None:
    """Call ``action`` on every row, on the executors. It must be idempotent, since tasks can be retried."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(row)
            yield batch

    df.mapInArrow(process_partition, df.schema).write.save(format="noop", mode="append")


def _value_size_sql(name: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType):
        element_bytes = (
            4 if isinstance(data_type.elementType, (FloatType, IntegerType)) else 8
        )
        return f"16L + {element_bytes}L * coalesce(array_size({name}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_size_sql(f"{name}.`{field.name}`", field.dataType)
            for field in data_type
        )
    return "8L"


def row_bytes(frame: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of ``frame``."""
    return " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )


def get_checkpoint_dirs(frame: DataFrame) -> set[str]:
    """Return the checkpoint directories that ``frame`` reads from."""
    checkpoint_dirs = (
        leaf.rdd().getCheckpointFile()
        for leaf in _plan_leaves(frame)
        if leaf.nodeName() == "LogicalRDD"
    )
    return {
        checkpoint_dir.get()
        for checkpoint_dir in checkpoint_dirs
        if checkpoint_dir.isDefined()
    }


class _ScopeStack(threading.local):
    """A thread-local stack of open scopes, innermost last. It pickles as empty, so scopes never reach executors."""

    def __init__(self) -> None:
        self.stack: list[Scratch] = []

    def __reduce__(self) -> tuple:
        return type(self), ()


_OPEN = _ScopeStack()


class Scratch:
    """A context manager that deletes this thread's :func:`pin` checkpoints on exit, even after an exception.

    Checkpoints read by a result passed to :meth:`keep` are transferred to the enclosing scope instead, or retained if
    there is none. Checkpoints created before the scope was entered, or by other means, are never deleted. To clean up
    all of a job's checkpoints, consume its result inside your own scope::

        with Scratch():
            knn_exact(spark, tables).write.parquet(target)
    """

    def __init__(self) -> None:
        self.made: set[str] = set()
        self._kept: set[str] = set()

    def keep(self, result: DataFrame) -> DataFrame:
        self._kept |= get_checkpoint_dirs(result) if self.made else set()
        return result

    def __enter__(self) -> Scratch:
        _OPEN.stack.append(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _OPEN.stack.pop()
        if _OPEN.stack:
            _OPEN.stack[-1].made |= self.made & self._kept
        for checkpoint_dir in self.made - self._kept:
            sc = SparkSession.active().sparkContext
            path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def frees_scratch[Job: Callable[..., DataFrame | None]](job: Job) -> Job:
    """Wrap ``job`` in a :class:`Scratch` that keeps only the checkpoints its result, if any, depends on."""

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame | None:
        with Scratch() as scope:
            result = job(*args, **kwargs)
            return None if result is None else scope.keep(result)

    return wrapper


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics observed while materializing it."""

    frame: DataFrame
    rows: int
    nbytes: int
    measures: dict[str, Any]
    measured_by: dict[str, str]

    @property
    def is_small(self) -> bool:
        return self.nbytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def gathered(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if it is too small to parallelize, so grouping needs no shuffle."""
        return (
            self.frame.coalesce(1)
            if self.is_small and self.nbytes <= MIN_TASK_BYTES
            else self.frame
        )

    def as_lookup(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return this DataFrame, or a similarly sized ``derived_df``, with a join hint.

        Uses a broadcast join if the measured size is within the limit, and a sort-merge join otherwise.
        """
        frame = self.frame if derived_df is None else derived_df
        return frame.hint("broadcast" if self.is_small else "merge")

    def where(self, condition: str, rows: int) -> CheckpointedFrame:
        """Filter by ``condition``. ``rows`` is the number of matching rows, already known from an observed metric."""
        return replace(self, frame=self.frame.where(condition), rows=rows)


def pin(frame: DataFrame, **measures: str) -> CheckpointedFrame:
    """Checkpoint ``frame`` in the shared folder, computing its size and the given SQL aggregates in the same pass.

    Null aggregates, such as a sum over no rows, default to 0. Excess small partitions are coalesced
    on read. The checkpoint is owned by the innermost open :class:`Scratch`.
    """
    shared_folder(frame.sparkSession)
    aggregates = {"rows": "count(*)", "nbytes": f"sum({row_bytes(frame)})", **measures}
    observation = Observation()
    columns = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    checkpointed_df = frame.observe(observation, *columns).checkpoint()
    if _OPEN.stack:
        _OPEN.stack[-1].made |= get_checkpoint_dirs(checkpointed_df)
    metrics = {
        name: 0 if value is None else value for name, value in observation.get.items()
    }
    max_partitions = TASKS_PER_SLOT * cpu_bound_task_count(
        frame.sparkSession, metrics["nbytes"]
    )
    return CheckpointedFrame(
        checkpointed_df.coalesce(max_partitions),
        metrics.pop("rows"),
        metrics.pop("nbytes"),
        metrics,
        measures,
    )
