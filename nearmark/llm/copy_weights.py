"""Down-weight duplicates so that exact copies sum to a weight of 1, and near-duplicate groups to roughly 1.

A row's weight is 1 / (number of rows with the same text) / (number of distinct texts in its largest HyperMinHash LSH
bucket). Only bucket sizes are computed and no candidate pairs are generated, so the cost is linear in group size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, first, greatest, lit, xxhash64

from nearmark.functions.arrow import to_list_array
from nearmark.llm.hyperminhash import LshBanding, shingle_sets, compute_sketches
from nearmark.llm.joins import attach, salted_join, bloom_filtered_join
from nearmark.llm.words import chunks
from nearmark.runtime import CheckpointedFrame, pin

# Texts whose word bigrams reach this Jaccard similarity share an LSH bucket, with false negative rate MISS.
SHINGLE_WORDS, SIMILARITY, MISS = 2, 0.8, 0.05
# Must exceed the floating-point error in a sum of weights.
ROUNDING_TOLERANCE = 1e-4


def row_key() -> Column:
    """Hash doc_id, lang and text into a row key that works even when ids are null or duplicated."""
    return xxhash64("doc_id", "lang", "text").alias("row_key")


def ceil_weight(weight: Column) -> Column:
    """Round a sum of weights up to an integer, so that anything that occurs gets a count of at least 1."""
    return greatest(ceil(weight - ROUNDING_TOLERANCE), lit(1))


def _compute_band_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    banding = LshBanding(SIMILARITY, MISS)
    for chunk in chunks(batches):
        band_keys = banding.keys(
            compute_sketches(shingle_sets(chunk["text"], SHINGLE_WORDS))
        )
        yield chunk.drop_columns("text").append_column(
            "bands", to_list_array(band_keys.view(np.int64))
        )


def compute_duplicate_weights(texts: DataFrame) -> CheckpointedFrame:
    """Return row_key and weight for rows of ``texts`` (doc_id, lang, text) with duplicates in the same language."""
    keyed_df = texts.select(
        row_key(), xxhash64("lang", "text").alias("text_key"), "lang", "text"
    )
    bands_df = pin(
        keyed_df.mapInArrow(
            _compute_band_keys,
            "row_key bigint, text_key bigint, lang string, bands array<bigint>",
        )
    ).frame
    buckets_col = first(expr("transform(bands, band -> xxhash64(lang, band))")).alias(
        "buckets"
    )
    members_df = (
        bands_df.groupBy("text_key")
        .agg(buckets_col)
        .selectExpr("text_key", "explode(array_distinct(buckets)) AS bucket")
    )
    shared_buckets = pin(members_df.groupBy("bucket").count().where("count > 1"))
    near_counts_df = (
        salted_join(members_df, shared_buckets, "bucket")
        .groupBy("text_key")
        .agg(F.max("count").alias("near"))
    )
    counts_df = attach(
        bands_df.groupBy("text_key").count(),
        pin(near_counts_df),
        "text_key",
        how="left",
    )
    weights = pin(
        counts_df.selectExpr(
            "text_key", "1D / count / coalesce(near, 1) AS weight"
        ).where("weight < 1")
    )
    return pin(
        salted_join(
            bands_df.select("row_key", "text_key").distinct(), weights, "text_key"
        ).drop("text_key")
    )


def attach_weights(df: DataFrame, weights: CheckpointedFrame) -> DataFrame:
    """Left join ``weights`` onto ``df``, default missing weights to 1.0 and drop the row_key column."""
    return (
        bloom_filtered_join(df, weights, "row_key", how="left")
        .fillna({"weight": 1.0})
        .drop("row_key")
    )
