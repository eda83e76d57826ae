"""Split large groups of similar texts by prefix filtering, with no false negatives (Xiao, Wang, Lin and Yu, 2008).

Pages generated from the same template share most of their LSH bands, although few of them are near-duplicates. To
separate them, all shingles are ordered by ascending frequency. If one of two sets has ``rest`` shingles remaining
from their first shared shingle onward, their overlap is at most ``rest``. This bounds the size of the sets it can
match, and that bound is its ``reach`` at that shingle. For a page with enough unique text, the bound rules out every
match before the ordering gets to the template's shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions.arrow import select_and_append
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.llm.hyperminhash import shingle_sets
from nearmark.llm.joins import salted_join
from nearmark.llm.words import chunks
from nearmark.runtime import frees_scratch, pin

OCCURRENCES_SCHEMA = "doc_id bigint, component bigint, n_shingles bigint, key bigint"
SPANS_MULTIPLE_COMPONENTS = "min(component) < max(component)"


def _emit_shingle_occurrences(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        doc_shingles = shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        row_indices = np.repeat(np.arange(len(doc_shingles)), sizes)
        keys = np.concatenate(doc_shingles).view(np.int64)
        yield select_and_append(
            chunk,
            ["doc_id", "component"],
            row_indices,
            n_shingles=sizes[row_indices],
            key=keys,
        )


def _max_match_size_sql(threshold: Fraction) -> str:
    """Return SQL for the size of the largest set that can match on ``rest`` shared shingles. Decimals keep it exact."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"(rest * {numerator + denominator}BD) DIV {numerator}BD - n_shingles"


@frees_scratch
def rare_buckets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Assign each row of ``texts`` (doc_id, component, text) to one bucket for each of its rarest shingles.

    Returns key, doc_id, reach and hub, the bucket member with the largest ``reach - n_shingles``. Any two documents
    from different components with a similarity of at least ``threshold`` share a bucket in which each one's reach is
    at least the other's size. Shingles that occur in only one component rank as the rarest and need no bucket.
    """
    occurrences = texts.mapInArrow(
        partial(_emit_shingle_occurrences, width), OCCURRENCES_SCHEMA
    )
    counts = aggregate(
        occurrences, ["key"], frequency="count(*)", is_mixed=SPANS_MULTIPLE_COMPONENTS
    )
    shared_shingles = salted_join(
        occurrences, pin(counts.where("is_mixed").drop("is_mixed")), "key"
    )
    ranked = with_columns(
        shared_shingles, rest=f"row_number() {over(['doc_id'], 'frequency DESC, key')}"
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefix_shingles = with_columns(ranked, reach=_max_match_size_sql(threshold)).where(
        f"reach * {denominator}BD >= n_shingles * {numerator}BD"
    )
    members = pin(prefix_shingles.drop("frequency", "rest")).frame
    bucket_stats = aggregate(
        members,
        ["key"],
        is_mixed=SPANS_MULTIPLE_COMPONENTS,
        smallest="min(n_shingles)",
        furthest="max(reach)",
        hub="min(struct(n_shingles - reach, doc_id)).doc_id",
    )
    with_stats = salted_join(
        members, pin(bucket_stats.where("is_mixed AND smallest <= furthest")), "key"
    )
    candidates = with_stats.where("reach >= smallest AND n_shingles <= furthest")
    return pin(candidates.select("key", "doc_id", "reach", "hub")).frame
