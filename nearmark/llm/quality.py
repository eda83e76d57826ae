"""Filter documents with heuristic rules and per-language perplexity bounds.

Unusually high perplexity under the language's model indicates garbled text, and unusually low perplexity indicates
spam or templated text. Random noise also scores low under a model trained on it, because no other text shares its
contexts. Each language gets bounds around its own median. Duplicates and near-duplicates share the weight of a single
document, in both the model and the bounds, so a text cannot shift the bounds by being frequent.

Perplexity is normalized per alphanumeric byte. Symbols and padding therefore add cost but no length, so text with many
of them is an outlier even when it is common enough for the model to have learned its pattern.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    make_valid_utf8,
    percentile,
    try_divide,
)

from nearmark.llm.copy_weights import (
    compute_duplicate_weights,
    row_key,
    attach_weights,
    ceil_weight,
)
from nearmark.llm.corpus import UNDETERMINED, sanitize_text
from nearmark.llm.hashing import GOLDEN_GAMMA, first_occurrences
from nearmark.llm.joins import salted_join
from nearmark.llm.kneser_ney import COST_UNITS_PER_NAT, KneserNeyModel
from nearmark.llm.words import Words, as_bytes, chunks, sequence_hashes, sum_by_text
from nearmark.runtime import broadcast_model, pin

SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
IQR_PER_STDDEV = 1.349
BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    The perplexity bounds lie ``deviations_below`` and ``deviations_above`` robust standard deviations of log
    perplexity from the median, with the deviation floored at ``least_deviation``. Short texts are noisier, so
    the variance is scaled by 1 + ``short_bytes`` / length.
    """

    fewest_words: int = 20
    repeat_window: int = 8
    most_repeated_percent: int = 30
    deviations_below: float = 10.0
    deviations_above: float = 7.0
    least_deviation: float = 0.03
    short_bytes: int = 500

    def base_failed(self) -> Column:
        return expr(
            f"n_words < {self.fewest_words} OR 100 * n_repeat_words > {self.most_repeated_percent} * n_words"
        )


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    """Count the words of each text covered by an n-gram of ``window`` words that occurs more than once in it."""
    text_indices, _, starts = words.windows(window)
    first_indices = first_occurrences(
        sequence_hashes(words.hashes(), window)[starts]
        + text_indices.view(np.uint64) * GOLDEN_GAMMA
    )
    repeated = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    newly_covered = np.minimum(np.diff(starts[repeated], prepend=-window), window)
    return np.bincount(text_indices[repeated], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _compute_base_metrics(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    words, counts_per_text = Words.of(texts), []
    for text in as_bytes(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_continuation_bytes, n_symbols = (
            len(text) - len(text.translate(None, byte_set))
            for byte_set in (CONTINUATION_BYTES, SYMBOLS)
        )
        counts_per_text.append(
            (n_continuation_bytes, n_symbols, len(lines) - len(set(lines)))
        )
    n_continuation_bytes, n_symbols, n_dup_lines = np.array(counts_per_text).T
    word_chars = sum_by_text(words.lengths, words.counts) - n_continuation_bytes
    return dict(
        zip(
            BASE_COLUMNS,
            (
                words.counts,
                word_chars,
                n_symbols,
                n_dup_lines,
                _count_repeated_words(words, window),
            ),
        )
    )


def _count_letter_bytes(texts: pa.Array) -> list[int]:
    """Count each text's bytes, excluding non-alphanumeric ASCII. A non-empty text counts as at least one byte."""
    return [
        len(text.translate(None, NON_ALPHANUMERIC_BYTES) or text[:1])
        for text in as_bytes(texts)
    ]


def select_training_texts(documents: DataFrame) -> DataFrame:
    """Select doc_id, lang and text in the form expected by :meth:`KneserNeyModel.fit`."""
    language = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED)).alias("lang")
    return documents.select(col("doc_id").cast("bigint"), language, sanitize_text())


def _compute_text_metrics(
    texts: DataFrame, model: KneserNeyModel, window: int
) -> DataFrame:
    """Compute the base metrics and language model cost of every text in a single pass."""
    model_broadcast = broadcast_model(texts.sparkSession, model.frequent())

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            columns = {
                "doc_id": chunk["doc_id"],
                "lang": chunk["lang"],
                "n_bytes": _count_letter_bytes(chunk["text"]),
            }
            columns |= {"row_key": chunk["row_key"]} | _compute_base_metrics(
                chunk["text"], window
            )
            yield pa.RecordBatch.from_pydict(
                columns | model_broadcast.value.score(chunk)
            )

    bigint_fields = ", ".join(
        f"{name} bigint" for name in ("n_bytes", "row_key", *BASE_COLUMNS, "cost")
    )
    keyed_texts = texts.select("*", row_key())
    return model.add_missed(
        keyed_texts.mapInArrow(
            score_batches,
            f"doc_id bigint, lang string, {bigint_fields}, missed array<bigint>",
        )
    )


def _typical(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's log perplexity median and deviation from a histogram of rows that pass the base rules."""
    grouped = metrics.where("NOT base_failed").groupBy(
        "lang", F.round("log_perplexity", 3).alias("value")
    )
    # Round the running totals rather than each bin; otherwise near-duplicates would count once per bin they fall in.
    lang_window = Window.partitionBy("lang").orderBy("value")
    totals = grouped.agg(F.sum("weight").alias("weight")).withColumn(
        "total", ceil_weight(F.sum("weight").over(lang_window))
    )
    histogram = totals.withColumn(
        "votes", col("total") - lag("total", default=0).over(lang_window)
    )
    quartiles = histogram.groupBy("lang").agg(
        percentile("value", [0.25, 0.5, 0.75], col("votes")).alias("q")
    )
    deviation = f"greatest((q[2] - q[0]) / {IQR_PER_STDDEV}D, {rules.least_deviation}D)"
    return quartiles.selectExpr("lang", "q[1] AS median", f"{deviation} AS deviation")


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics and a filter decision for every row of ``documents`` (doc_id, lang, text).

    If ``model`` is not given, one is fitted on all of the documents.

    Returns doc_id; n_words (split on ASCII whitespace), word_chars, n_symbols, n_dup_lines and n_repeat_words;
    base_failed; kept; the rejection reason; and lang, the per-byte perplexity and its lower and upper bounds.

    A null text is treated as empty, so it fails the base rules and has a null perplexity. Texts are never truncated.
    Rows with a null language are grouped under "und". The perplexity bounds are inclusive. Duplicate rows and rows
    with a null id are evaluated like any other, extra columns are ignored, and empty input returns no rows.
    """
    texts = select_training_texts(documents)
    weights = compute_duplicate_weights(texts)
    metrics = _compute_text_metrics(
        texts, model or KneserNeyModel.fit(texts, weights=weights), rules.repeat_window
    ).withColumns(
        {
            "base_failed": rules.base_failed(),
            "log_perplexity": try_divide("cost", "n_bytes") / COST_UNITS_PER_NAT,
        }
    )
    scaled_deviation = f"deviation * sqrt(1 + try_divide({rules.short_bytes}, n_bytes))"
    with_bounds = salted_join(
        metrics,
        pin(_typical(attach_weights(metrics, weights), rules)),
        "lang",
        how="left",
    ).selectExpr(
        "*",
        "exp(log_perplexity) AS perplexity",
        f"exp(median - {rules.deviations_below}D * {scaled_deviation}) AS lowest_perplexity",
        f"exp(median + {rules.deviations_above}D * {scaled_deviation}) AS highest_perplexity",
    )
    reason = """CASE WHEN base_failed THEN 'base_rules' WHEN perplexity < lowest_perplexity THEN 'too_predictable'
                     WHEN perplexity > highest_perplexity THEN 'too_surprising' END"""
    decision_cols = ("base_failed", "reason IS NULL AS kept", "reason")
    perplexity_cols = ("lang", "perplexity", "lowest_perplexity", "highest_perplexity")
    return with_bounds.withColumn("reason", expr(reason)).selectExpr(
        "doc_id", *BASE_COLUMNS, *decision_cols, *perplexity_cols
    )
