"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over byte n-grams, fitted per language.

Working on bytes avoids word segmentation and a vocabulary limit. Spark counts every n-gram of every document and
estimates the model without pruning. Duplicates share a total weight of 1 so that the model does not memorise them.
For scoring, the most frequent n-grams are sent to the executors as a sorted hash array, and the rest are looked up
with a join.

Key layout, from the most significant bits down: language, order, context flag, and the n-gram's bytes (little-endian).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    log2,
    monotonically_increasing_id,
)

from nearmark.llm.copy_weights import (
    compute_duplicate_weights,
    row_key,
    attach_weights,
    ceil_weight,
)
from nearmark.llm.hashing import HashArray, changes
from nearmark.llm.joins import attach, salted_join
from nearmark.llm.words import (
    LANE_MASKS,
    byte_lengths,
    chunks,
    concat_bytes,
    uint64_lanes,
    sum_by_text,
)
from nearmark.runtime import CheckpointedFrame, broadcast_limit, pin

MAX_ORDER = 5
CONTEXT_SHIFT = 40
ORDER_SHIFT = 41
LANGUAGE_SHIFT = 44
UNKNOWN_LANGUAGE = (1 << 16) - 1
# Left-pads each text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
NGRAMS_PER_MERGE = 1 << 21
HASH_ARRAY_BYTES_PER_ENTRY = 24
# Costs are fixed-point integers (millionths of a nat), so sums do not depend on the order of addition.
COST_UNITS_PER_NAT = 1_000_000


def _ngram_keys(batch: pa.RecordBatch, languages: pa.Array, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each byte of each text."""
    data = concat_bytes(batch["text"], before=bytes([PADDING]) * (order - 1))
    ngrams = uint64_lanes(data)[: len(data) - order + 1] & LANE_MASKS[order]
    language_ids = (
        pc.index_in(batch["lang"], languages)
        .fill_null(UNKNOWN_LANGUAGE)
        .to_numpy()
        .astype(np.int64)
    )
    prefixes = np.repeat(
        (language_ids << LANGUAGE_SHIFT) | (order << ORDER_SHIFT),
        byte_lengths(batch["text"]),
    )
    return ngrams[ngrams < PADDING << 8 * (order - 1)].view(np.int64) | prefixes


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(changes(keys[sort_indices]))
    return keys[sort_indices[group_starts]], np.add.reduceat(
        counts[sort_indices], group_starts
    )


def _count(
    languages: pa.Array, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate weighted n-gram counts within a task, flushing partial sums to bound memory use."""
    partials = []
    for chunk in chunks(batches):
        ngrams = _ngram_keys(chunk, languages, order)
        weights = np.repeat(chunk["weight"].to_numpy(), byte_lengths(chunk["text"]))
        is_duplicate = weights < 1
        distinct, counts = np.unique(ngrams[~is_duplicate], return_counts=True)
        partials += [
            (distinct, counts.astype(float)),
            _merge_counts([(ngrams[is_duplicate], weights[is_duplicate])]),
        ]
        if sum(len(keys) for keys, _ in partials) > NGRAMS_PER_MERGE:
            partials = [_merge_counts(partials)]
            if len(partials[0][0]) > NGRAMS_PER_MERGE // 2:
                yield pa.RecordBatch.from_arrays(list(partials.pop()), ["key", "n"])
    if partials:
        yield pa.RecordBatch.from_arrays(list(_merge_counts(partials)), ["key", "n"])


def _key(language: str, order: str, is_context: int, ngram: str) -> str:
    """Build the SQL expression for the key of an n-gram, or of its context if ``is_context`` is 1."""
    masked_bytes = f"({ngram} & (shiftleft(1L, 8 * ({order} - {is_context})) - 1))"
    type_bits = f"shiftleft(CAST({order} AS BIGINT), {ORDER_SHIFT}) | {is_context << CONTEXT_SHIFT}L"
    return f"(shiftleft({language}, {LANGUAGE_SHIFT}) | {type_bits} | {masked_bytes})"


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    ngram = f"key & {(1 << CONTEXT_SHIFT) - 1} AS gram"
    levels = [
        raw_counts.selectExpr(
            f"shiftright(key, {LANGUAGE_SHIFT}) AS language",
            f"{order} AS order",
            ngram,
            "n",
        )
    ]
    while len(levels) < order:
        suffixes = levels[-1].selectExpr(
            "language", "order - 1 AS order", "shiftright(gram, 8) AS gram"
        )
        levels.append(suffixes.groupBy(*suffixes.columns).agg(count("*").alias("n")))
    return reduce(DataFrame.union, levels)


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and its context's backoff weight (``backoff``)."""
    counts_of_counts = (count_if(col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))
    frequencies = counts.groupBy("language", "order").agg(*counts_of_counts)
    estimates = [
        f"{k}D - {k + 1}D * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    ]
    discount_exprs = [
        f"if({expr} > 0, {expr}, {fallback}D)"
        for expr, fallback in zip(estimates, FALLBACK_DISCOUNTS)
    ]
    discounts = frequencies.selectExpr(
        "language", "order", f"array({', '.join(discount_exprs)}) AS discounts"
    )
    by_context = Window.partitionBy(F.expr(_key("language", "order", 1, "gram")))
    bucket = least("n", lit(3)) - 1
    total_discount = sum(
        count_if(bucket == k).over(by_context) * col("discounts")[k] for k in range(3)
    )
    return counts.join(broadcast(discounts), ["language", "order"]).select(
        *counts.columns,
        ((col("n") - col("discounts")[bucket]) / F.sum("n").over(by_context)).alias(
            "share"
        ),
        (total_discount / F.sum("n").over(by_context)).alias("backoff"),
    )


def _interpolate_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's interpolated probability ``p``, from the lowest order up.

    At most 256 n-grams share a suffix, so the join key is not skewed.
    """
    base_cols = ("language", "order", "gram", "n")
    levels = [
        ngrams.where("order = 1").selectExpr(*base_cols, "share + backoff / 256 AS p")
    ]
    while len(levels) < order:
        lower_order = pin(levels.pop())
        suffixes = replace(
            lower_order,
            frame=lower_order.frame.selectExpr(
                "language", "gram AS suffix", "p AS lower"
            ),
        )
        higher_order = ngrams.where(f"order = {len(levels) + 2}").selectExpr(
            "*", "shiftright(gram, 8) AS suffix"
        )
        joined = attach(higher_order, suffixes, "language", "suffix")
        levels += [
            lower_order.frame,
            joined.selectExpr(*base_cols, "share + backoff * lower AS p"),
        ]
    return reduce(DataFrame.union, levels)


@dataclass(frozen=True)
class FrequentNgrams:
    """An in-memory lookup of the model's most frequent n-grams, sent to every executor."""

    languages: pa.Array
    order: int
    costs: HashArray

    def score(self, batch: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        """Return, per (lang, text) row, the total ``cost`` of the n-grams found and the keys of the ``missed`` ones."""
        keys = _ngram_keys(batch, self.languages, self.order)
        lengths = byte_lengths(batch["text"])
        costs = self.costs[keys]
        missed = np.flatnonzero(costs < 0)
        costs[missed] = 0
        offsets = np.searchsorted(missed, np.r_[0, lengths.cumsum()]).astype(np.int32)
        return {
            "cost": sum_by_text(costs, lengths),
            "missed": pa.ListArray.from_arrays(offsets, keys[missed]),
        }


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``entries`` has a key, a cost (negative log probability or backoff weight) and a count n."""

    languages: list[str]
    order: int
    entries: CheckpointedFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        order: int = MAX_ORDER,
        weights: CheckpointedFrame | None = None,
    ) -> KneserNeyModel:
        """Fit one model per language on all rows of ``texts`` (doc_id, plus valid, non-null lang and text).

        Pass ``weights`` to reuse an existing result of :func:`compute_duplicate_weights` for ``texts``.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 1 and {MAX_ORDER}")
        languages = [
            row.lang
            for row in texts.select("lang")
            .distinct()
            .orderBy("lang")
            .take(UNKNOWN_LANGUAGE + 1)
        ]
        if len(languages) > UNKNOWN_LANGUAGE:
            raise ValueError(f"The column lang has more than {UNKNOWN_LANGUAGE} values")
        count_ngrams = partial(_count, pa.array(languages, pa.string()), order)
        weighted = attach_weights(
            texts.select(row_key(), "lang", "text"),
            weights or compute_duplicate_weights(texts),
        )
        grouped = weighted.mapInArrow(count_ngrams, "key bigint, n double").groupBy(
            "key"
        )
        counts = pin(
            _adjusted_counts(
                pin(grouped.agg(ceil_weight(F.sum("n")).alias("n"))).frame, order
            )
        ).frame
        discounted = pin(_apply_discounts(counts)).frame

        def to_entries(
            df: DataFrame, is_context: int, value_col: str, count_sql: str
        ) -> DataFrame:
            cost = f"CAST(rint(-ln({value_col}) * {COST_UNITS_PER_NAT}) AS INT) AS cost"
            return df.selectExpr(
                f"{_key('language', 'order', is_context, 'gram')} AS key",
                cost,
                f"{count_sql} AS n",
            )

        ngrams = to_entries(
            _interpolate_probabilities(discounted, order),
            0,
            "p",
            f"if(order = {order}, n, 0)",
        )
        return cls(
            languages,
            order,
            pin(ngrams.union(to_entries(discounted, 1, "backoff", "0L").distinct())),
        )

    def frequent(self) -> FrequentNgrams:
        """Collect the most frequent highest-order n-grams that fit within the broadcast limit."""
        top_ngrams = self.entries.frame.where("n > 0").withColumn(
            "magnitude", floor(log2("n"))
        )
        max_entries = (
            broadcast_limit(top_ngrams.sparkSession) // HASH_ARRAY_BYTES_PER_ENTRY
        )
        if self.entries.rows > max_entries:
            histogram = sorted(
                top_ngrams.groupBy("magnitude").count().collect(), reverse=True
            )
            running_totals = accumulate(size for _, size in histogram)
            magnitudes = [
                row.magnitude
                for row, total in zip(histogram, running_totals)
                if total <= max_entries
            ]
            top_ngrams = top_ngrams.where(col("magnitude").isin(magnitudes))
        table = top_ngrams.select("key", "cost").toArrow()
        costs = HashArray(table["key"].to_numpy(), table["cost"].to_numpy(), -1)
        return FrequentNgrams(pa.array(self.languages, pa.string()), self.order, costs)

    def costs_of(self, ngrams: DataFrame) -> DataFrame:
        """Compute the cost of each distinct key in the ``gram`` column, backing off to the longest observed suffix."""
        language = f"shiftright(gram, {LANGUAGE_SHIFT})"
        suffix = (
            f"shiftright(gram & {(1 << CONTEXT_SHIFT) - 1}, 8 * ({self.order} - order))"
        )
        keys = f"stack(2, false, {_key(language, 'order', 0, suffix)}, true, {_key(language, 'order', 1, suffix)})"
        exploded = (
            ngrams.select("gram")
            .distinct()
            .selectExpr("gram", f"explode(sequence(1, {self.order})) AS order")
        )
        joined = salted_join(
            exploded.selectExpr("*", f"{keys} AS (is_context, key)"),
            self.entries,
            "key",
            how="left",
        )
        matches = "sort_array(collect_list(if(cost IS NULL, NULL, struct(order, NOT is_context AS is_seen, cost))))"
        uniform_cost = round(math.log(256) * COST_UNITS_PER_NAT)
        cost_sql = f"aggregate({matches}, {uniform_cost}L, (lower, entry) -> entry.cost + if(entry.is_seen, 0L, lower))"
        return joined.groupBy("gram").agg(F.expr(cost_sql).alias("gram_cost"))

    def add_missed(self, scored: DataFrame) -> DataFrame:
        """Add the cost of the n-grams that :meth:`FrequentNgrams.score` did not find and drop the ``missed`` column."""
        indexed = pin(
            scored.withColumn("row_no", monotonically_increasing_id()),
            n_missed="sum(size(missed))",
        )
        if not indexed.measures["n_missed"]:
            return indexed.frame.drop("row_no", "missed")
        misses = indexed.frame.selectExpr(
            "row_no", "posexplode(missed) AS (place, gram)"
        )
        miss_costs = salted_join(misses, pin(self.costs_of(misses)), "gram")
        extra_costs = pin(
            miss_costs.groupBy("row_no").agg(F.sum("gram_cost").alias("extra"))
        )
        joined = attach(indexed.frame.drop("missed"), extra_costs, "row_no", how="left")
        return joined.withColumn("cost", F.expr("cost + coalesce(extra, 0)")).drop(
            "row_no", "extra"
        )
