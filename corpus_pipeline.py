"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, including
extra ones, drop rows with a null id, and deduplicate by id, keeping the row with the greatest text value. Null text
is treated as empty, long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nearmark.llm import bpe
from nearmark.llm.corpus import deduplicate_by_id, exclude_documents
from nearmark.llm.exact_duplicates import find_copies
from nearmark.llm.jobs import load_default_vocabulary
from nearmark.llm.mixing import mix_to_targets, profile_documents
from nearmark.llm.near_duplicates import find_near_copies
from nearmark.llm.quality import evaluate_quality
from nearmark.runtime import Scratch, output_folder
from nearmark.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their language's perplexity range.

    Empty text counts as too short. Rows with a null language form their own group. Perplexity bounds are inclusive.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, evaluate_quality(docs).where("NOT kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest id. Empty texts count as duplicates."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, find_copies(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match when their five-word shingle similarity is at least 80%. Texts with no words are always kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_copies(docs, shingle_words=5, threshold=0.8).where("NOT kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the distribution over sources, languages and topics.

    A null source or language is treated as "unknown". Empty texts contribute no tokens, and each document's random
    draw depends only on its id.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, mix_to_targets(profile_documents(docs)).documents.where("NOT sampled")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and the SHA-256 of the decoded tokens, which matches that of the input text.

    Every row is encoded, including duplicates and rows with a null id. Empty text produces no tokens.
    """
    return bpe.encode(docs, load_default_vocabulary(), round_trip=True).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is written as Parquet under the stage name and read back as input to the next stage. Results
    go to the new directory ``output`` or, by default, to one under the shared directory. A stage's checkpoints are
    released as soon as its result is written.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for stage_name, stage in STAGES:
        with Scratch():
            stage_df, stage_path = (
                stage(spark, docs, sf_dir),
                (output_dir / stage_name).uri,
            )
            stage_df.write.parquet(stage_path)
        docs = spark.read.schema(stage_df.schema).parquet(stage_path)
    return docs
