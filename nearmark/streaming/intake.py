"""Streaming jobs that validate and ingest base vectors and compute daily ingestion metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nearmark.functions.sql import aggregate, with_columns
from nearmark.functions.vectors import norm
from nearmark.operators.cleaning import ERROR_REASON_EXPR, IS_USABLE_VECTOR, with_dim
from nearmark.runtime import frees_scratch, output_folder
from nearmark.sinks.tables import VersionedTable
from nearmark.sources.tables import SCHEMAS, read_table
from nearmark.storage import Folder
from nearmark.streaming.repeats import deduplicate_stream
from nearmark.streaming.running import run_available_now, read_table_stream

INGESTED_SCHEMA = f"{SCHEMAS['base_vectors']}, reason string, area string"
DAILY_INTAKE_SCHEMA = "dataset string, write_date date, n_rows bigint, n_unusable bigint, mean_norm double"
NULL_TIME_SENTINEL = f"{2**63 - 1}L"
UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(written_at) / 86400)))"


def ingest(
    vector_stream: DataFrame, vector_sets: DataFrame, folder: Folder
) -> DataStreamWriter:
    """Write each vector exactly once: to ``area=store`` if valid, otherwise to ``area=quarantine`` with a reason.

    Both partitions share one file sink, so a micro-batch commits to them atomically.
    """
    # Pandas conflates null and NaN and shifts timestamps, so serialize invalid vectors as JSON and timestamps as non-null integers.
    serialized = with_columns(
        with_dim(vector_stream, vector_sets), reason=ERROR_REASON_EXPR
    ).selectExpr(
        "dataset",
        "vec_id",
        "reason",
        "IF(reason IS NULL, embedding, NULL) AS embedding",
        "IF(reason IS NULL, NULL, to_json(embedding)) AS damaged",
        f"coalesce(unix_micros(written_at), {NULL_TIME_SENTINEL}) AS micros",
    )
    routed = deduplicate_stream(serialized, ["dataset"], "vec_id").selectExpr(
        "dataset",
        "vec_id",
        "coalesce(embedding, from_json(damaged, 'array<float>')) AS embedding",
        f"timestamp_micros(nullif(micros, {NULL_TIME_SENTINEL})) AS written_at",
        "reason",
        "IF(reason IS NULL, 'store', 'quarantine') AS area",
    )
    return (
        routed.writeStream.format("parquet")
        .partitionBy("area")
        .option("path", folder.uri)
    )


@frees_scratch
def stream_ingest_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run :func:`ingest` into ``vectors`` and return the accepted and quarantined row counts per dataset.

    Each row is counted once, even if it arrives late or is duplicated.
    """
    folder = output_folder(spark, output, "ingest")
    vector_stream = read_table_stream(spark, tables, "base_vectors", folder)
    run_available_now(
        spark,
        ingest(
            vector_stream, read_table(spark, tables, "vector_sets"), folder / "vectors"
        ),
        folder,
    )
    return aggregate(
        spark.read.schema(INGESTED_SCHEMA).parquet((folder / "vectors").uri),
        ["dataset"],
        n_accepted="count_if(area = 'store')",
        n_rejected="count_if(area = 'quarantine')",
        min_vec_id="min(vec_id) FILTER (WHERE area = 'store')",
        max_vec_id="max(vec_id) FILTER (WHERE area = 'store')",
    )


def daily_intake(vector_stream: DataFrame, vector_sets: DataFrame) -> DataFrame:
    """Compute the row count, unusable row count and mean norm of usable vectors per dataset and UTC write date.

    Vectors are reduced to their norm before the shuffle. Late rows update the date they were written on.
    """
    norms = with_dim(
        vector_stream.where("written_at IS NOT NULL"), vector_sets
    ).selectExpr(
        "dataset",
        "vec_id",
        f"{UTC_DAY} AS write_date",
        f"IF({IS_USABLE_VECTOR}, {norm('embedding')}, NULL) AS norm",
    )
    return aggregate(
        deduplicate_stream(norms, ["dataset"], "vec_id"),
        ["dataset", "write_date"],
        n_rows="count(*)",
        n_unusable="count_if(norm IS NULL)",
        mean_norm="avg(norm)",
    )


@frees_scratch
def stream_daily_intake(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the :func:`daily_intake` metrics into the ``daily_intake`` table and return the table."""
    folder = output_folder(spark, output, "intake")
    table = VersionedTable(
        spark, folder / "daily_intake", DAILY_INTAKE_SCHEMA, ["dataset", "write_date"]
    )
    daily_metrics = daily_intake(
        read_table_stream(spark, tables, "base_vectors", folder),
        read_table(spark, tables, "vector_sets"),
    )
    run_available_now(
        spark,
        daily_metrics.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
    )
    return table.read()
