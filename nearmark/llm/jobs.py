"""Job entry points for the corpus operators. Each job reads a full table from a directory and reports on every row."""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, sha2, size

from nearmark.llm import bpe
from nearmark.llm.corpus import is_held_out, read_table
from nearmark.llm.exact_duplicates import find_copies
from nearmark.llm.extraction import MainTextExtractor
from nearmark.llm.language import LanguageIdentifier
from nearmark.llm.licences import scan_licences, train_classifier
from nearmark.llm.mixing import MixtureConfig, mix_to_targets, profile_documents
from nearmark.llm.near_duplicates import find_near_copies
from nearmark.llm.quality import evaluate_quality
from nearmark.llm.substrings import remove_repeated_passages
from nearmark.llm.toxicity import ToxicityModel
from nearmark.runtime import frees_scratch

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_default_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``directory``, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        Path(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


@frees_scratch
def mix_sources(
    spark: SparkSession, tables: str, recipe: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Sample half of all tokens, flattening the source, language and topic distributions.

    Return one row per document with doc_id, source, lang, topic, n_tokens, the sampling probability, whether the
    document was sampled, and missed_targets.
    """
    return mix_to_targets(
        profile_documents(read_table(spark, tables, "documents")), recipe
    ).with_misses()


@frees_scratch
def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each document's length, repetition and perplexity; see :func:`evaluate_quality`."""
    return evaluate_quality(read_table(spark, tables, "documents"))


@frees_scratch
def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on the training split and predict each document's language. Return doc_id, held_out, lang_pred and score."""
    documents = read_table(spark, tables, "documents")
    predictions = LanguageIdentifier.fit(documents.where(~is_held_out())).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


@frees_scratch
def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove sequences of 13 or more words that also occur in an earlier document.

    Return one row per document with doc_id, n_words, n_removed and the SHA-256 of the remaining space-joined words.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, tables, "documents"), window=13, keep_layout=False
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


@frees_scratch
def html_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text without boilerplate. Return page_id, url, text and its length n_chars."""
    pages = read_table(spark, tables, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")
    )


@frees_scratch
def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams. Return doc_id, n_shingles, component_id and kept."""
    return find_near_copies(
        read_table(spark, tables, "documents"), shingle_words=2, threshold=0.8
    )


@frees_scratch
def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. Return doc_id, keep_id, group_size, kept and text_sha256."""
    duplicate_groups = find_copies(read_table(spark, tables, "documents"))
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    ids = lists.values.to_numpy().astype("<i4", copy=False)
    offsets = lists.offsets.to_pylist()
    return pa.array(
        [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


@frees_scratch
def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document.

    Return doc_id, n_tokens and the SHA-256 digests of the 32-bit token ids and of the decoded bytes.
    """
    encoded = bpe.encode(
        read_table(spark, tables, "documents"),
        load_default_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@frees_scratch
def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on the training labels and score each document. Return doc_id, held_out, score, predicted and n_clauses."""
    documents = read_table(spark, tables, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, tables, "labels").where(~is_held_out())
    )
    scored = model.score(documents).withColumn("held_out", is_held_out())
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(clauses) AS n_clauses",
    )


@frees_scratch
def licence_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licence notices in each document; see :func:`scan_licences`."""
    documents = read_table(spark, tables, "documents")
    return scan_licences(documents, train_classifier(documents))
