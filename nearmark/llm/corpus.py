"""Text table schemas and helpers shared by all operators: document identity, the holdout split and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from nearmark.llm.joins import bloom_filtered_join
from nearmark.runtime import pin
from nearmark.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
UNDETERMINED = "und"
NUM_FOLDS = 5


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, either a single file or a directory, from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def is_held_out() -> Column:
    """Flag the 20% of documents that are excluded from classifier training and reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def sanitize_text(column: str = "text") -> Column:
    """Replace malformed UTF-8 in the column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def uniform_draw(seed: int, *columns: str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived only from ``seed`` and the values of ``columns``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def thinned(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows for classifier training. Smaller inputs are kept whole."""
    return df.where(uniform_draw(0, *df.columns) * df.count() < sample_size)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that use it as a key.

    Rows with a null ``doc_id`` are dropped. Among rows with the same id, the one with the lexicographically
    greatest text is kept. Only ids are shuffled unless duplicates exist.
    """
    non_null_df = documents.where("doc_id IS NOT NULL")
    if not non_null_df.groupBy("doc_id").count().where("count > 1").count():
        return non_null_df
    packed_df = non_null_df.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return packed_df.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts_by_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, convert null texts to empty strings and apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_df`` on ``doc_id``, preserving all columns and their order."""
    packed_df = documents.select("doc_id", struct("*").alias("row"))
    return bloom_filtered_join(
        packed_df, pin(excluded_df.select("doc_id")), "doc_id", how="left_anti"
    ).select("row.*")
