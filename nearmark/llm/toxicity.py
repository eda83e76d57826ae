"""Score toxicity per clause with a weighted finite-state grammar.

Training learns two things from labels: which words and stems are insults, in any language, and how to map a
document's clause scores to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from nearmark.functions.arrow import select_and_append, to_list_array, to_matrix
from nearmark.functions.sql import aggregate
from nearmark.llm.abuse_grammar import (
    COMMA,
    COMMON_INSULTS,
    END,
    GRAMMAR_WORDS,
    INSULT,
    OTHER,
    QUOTE,
    RUDE,
    TRIGGERS,
    clause_grammar,
)
from nearmark.llm.corpus import thinned, sanitize_text
from nearmark.llm.hashing import GOLDEN_GAMMA, HashArray, first_occurrences, mix64
from nearmark.llm.joins import attach
from nearmark.llm.learning import fit_logistic, sigmoid
from nearmark.llm.transducers import Transducer
from nearmark.llm.words import LANE_MASKS, Words, chunks, uint64_lanes
from nearmark.runtime import pin

CLAUSE_DELIMITERS = b".!?;\n"
STEM_BYTES = 6
# Document features and their weights before training.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "log_total_score": 4.0,
    "log_worst_clause": 0.5,
    "log_words": -0.25,
}
PRIOR_STRENGTH = 0.5
# Thresholds for learning a term as rude, and the minimum precision for classifying it as an insult.
MIN_TOXIC_DOCUMENTS = 3
LEAST_CREDIT, COST_OF_MISS = 0.2, 0.05
LEAST_PRECISION, INSULT_PRECISION = 0.6, 0.8
CLAUSES_TYPE = "array<struct<clause: string, score: double>>"


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag letters, digits, inner apostrophes and non-ASCII bytes, except Latin-1 symbols and general punctuation."""
    mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    apostrophes = np.flatnonzero(data == ord("'"))
    mask[apostrophes] = mask[apostrophes - 1] & mask[apostrophes + 1]
    return mask


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.replace_substring_regex(pc.utf8_lower(texts), "’", "'"), "[“”„]", '"'
    )
    return Words.of(normalized, _word_byte_mask)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the indices of words longer than ``STEM_BYTES``, and those words' stem hashes."""
    stemmed_idx = np.flatnonzero(words.lengths > STEM_BYTES)
    return (
        words.hashes(),
        stemmed_idx,
        mix64(
            uint64_lanes(words.data)[words.starts[stemmed_idx]] & LANE_MASKS[STEM_BYTES]
        ),
    )


def _find_triggered_clauses(
    words: Words, symbols: np.ndarray
) -> Iterator[tuple[int, str, list[int]]]:
    """Yield (text index, clause text, input symbols) for each clause with a trigger word; all others score zero.

    An open quotation carries over to the next clause, but not past the end of the line.
    """
    ends = np.flatnonzero(
        np.logical_or.reduce(
            [words.data == delimiter for delimiter in CLAUSE_DELIMITERS]
        )
    )
    triggered = np.unique(ends.searchsorted(words.starts[np.isin(symbols, TRIGGERS)]))
    spans = np.column_stack([np.r_[0, ends + 1][triggered], ends[triggered]])
    quote_offsets = np.flatnonzero(words.data == ord('"'))
    line_offsets = np.r_[0, ends[words.data[ends] == ord("\n")] + 1]
    punct_offsets = np.flatnonzero((words.data == ord('"')) | (words.data == ord(",")))
    word_spans = words.starts.searchsorted(spans)
    punct_spans = punct_offsets.searchsorted(spans)
    line_starts = line_offsets[line_offsets.searchsorted(spans[:, 0], "right") - 1]
    n_preceding_quotes = quote_offsets.searchsorted(
        spans[:, 0]
    ) - quote_offsets.searchsorted(line_starts)
    text_indices = words.counts.cumsum().searchsorted(word_spans[:, 0], "right")
    for clause_idx, text_idx in enumerate(text_indices.tolist()):
        byte_slice, word_slice, punct_slice = (
            slice(*ranges[clause_idx]) for ranges in (spans, word_spans, punct_spans)
        )
        clause_symbols = symbols[word_slice]
        offsets = punct_offsets[punct_slice]
        if len(offsets):
            punct_symbols = np.where(words.data[offsets] == ord(","), COMMA, QUOTE)
            clause_symbols = np.insert(
                clause_symbols,
                words.starts[word_slice].searchsorted(offsets),
                punct_symbols,
            )
        open_quote = [QUOTE] if n_preceding_quotes[clause_idx] % 2 else []
        yield text_idx, words.data[byte_slice].tobytes().decode().strip(), [
            *open_quote,
            *clause_symbols.tolist(),
            END,
        ]


def _build_lexicon(words_by_symbol: dict[int, str]) -> dict[int, int]:
    hashes = {
        symbol: _words(pa.array([words])).hashes().view(np.int64)
        for symbol, words in words_by_symbol.items()
    }
    return {term: symbol for symbol, terms in hashes.items() for term in terms.tolist()}


def _extract_distinct_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct words and stems, with the number of distinct word ``forms`` each one covers."""
    for chunk in chunks(batches):
        words = _words(chunk["text"])
        hashes, stemmed_idx, stem_hashes = _hash_terms(words)
        terms = np.r_[hashes, stem_hashes]
        text_indices = np.r_[words.owners(), words.owners()[stemmed_idx]]
        first_idx = first_occurrences(
            terms + text_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        is_first = first_idx == np.arange(len(terms))
        form_counts = np.bincount(
            first_idx[np.r_[is_first[: len(hashes)], is_first[stemmed_idx]]],
            minlength=len(terms),
        )
        distinct_idx = np.flatnonzero(is_first)
        yield select_and_append(
            chunk,
            ["doc_id", "toxic"],
            text_indices[distinct_idx],
            term=terms[distinct_idx].view(np.int64),
            forms=form_counts[distinct_idx],
        )


def _learn_terms(sample: DataFrame) -> dict[int, int]:
    """Learn the words and stems that indicate toxicity, and map each to its grammar symbol.

    A stem counts once per distinct form in a document, so sustained abuse outweighs a mention in a non-toxic text.

    Each toxic document splits one unit of credit among its candidate terms in proportion to their odds. The many
    words of a toxic text with near-duplicates therefore get little credit each, while an insult accumulates credit
    from every text that uses it. A term needs 0.2 units, so at most five are learned per toxic document in the sample.
    """
    terms = sample.mapInArrow(
        _extract_distinct_terms, "doc_id bigint, toxic int, term bigint, forms bigint"
    )
    counts = aggregate(
        terms,
        ["term"],
        texts="sum(toxic)",
        hits="sum(forms * toxic)",
        misses="sum(forms) - hits",
    )
    n_toxic, n_documents = sample.agg(
        coalesce(F.sum("toxic"), lit(0)), count("*")
    ).first()
    # Downweight toxic documents so that they account for at most a quarter of the sample.
    scale = min(1.0, (n_documents - n_toxic) / max(3 * n_toxic, 1))
    term_stats = counts.selectExpr(
        "*", f"{scale}D * hits / (misses + 1) AS odds", "odds / (odds + 1) AS precision"
    )
    candidates = pin(
        term_stats.where(
            f"texts >= {MIN_TOXIC_DOCUMENTS} AND precision >= {LEAST_PRECISION}"
        )
    )
    occurrences = attach(
        sample.where("toxic = 1").mapInArrow(_extract_distinct_terms, terms.schema),
        candidates,
        "term",
    )
    doc_credits = occurrences.withColumn(
        "credit", col("odds") / F.sum("odds").over(Window.partitionBy("doc_id"))
    )
    net_credit = F.round(F.sum("credit") - COST_OF_MISS * col("misses"), 6)
    term_credits = doc_credits.groupBy("term", "precision", "misses").agg(
        net_credit.alias("credit")
    )
    learned = term_credits.where(f"credit >= {LEAST_CREDIT}").collect()
    return {
        row.term: INSULT if row.precision >= INSULT_PRECISION else RUDE
        for row in learned
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier made of a lexicon (term hash to symbol), a clause grammar and logistic regression weights.

    The default, untrained lexicon contains the grammar's English words and some common English insults.
    """

    lexicon: dict[int, int] = field(
        default_factory=lambda: _build_lexicon(GRAMMAR_WORDS | COMMON_INSULTS)
    )
    grammar: Transducer = field(default_factory=clause_grammar)
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, sample_size: int = 20_000
    ) -> ToxicityModel:
        """Train on at most ``sample_size`` of the ``labels`` (doc_id, toxic), without using the built-in insults.

        Null labels are skipped, duplicates count once, and a document with conflicting labels is treated as toxic.
        """
        doc_labels = (
            labels.where("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(expr("int(toxic != 0)")).alias("toxic"))
        )
        sampled_labels = pin(
            thinned(doc_labels, sample_size)
            .orderBy(xxhash64("doc_id"))
            .limit(sample_size)
        )
        labelled = attach(
            documents.select(col("doc_id").cast("bigint"), sanitize_text()),
            sampled_labels,
            "doc_id",
        )
        sample = pin(
            labelled.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
        ).frame
        model = cls(_learn_terms(sample) | _build_lexicon(GRAMMAR_WORDS))
        features_df = sample.mapInArrow(
            model._describe, "toxic int, features array<double>"
        )
        table = (
            features_df.orderBy(xxhash64("features"), "toxic")
            .limit(sample_size)
            .toArrow()
        )
        if not len(table):
            return model
        features = to_matrix(table["features"])
        targets = table["toxic"].to_numpy()
        weights = fit_logistic(
            features, targets, np.array(model.weights), PRIOR_STRENGTH
        )
        return replace(model, weights=tuple(weights.tolist()))

    def _matched_clauses(
        self, words: Words, symbol_lookup: HashArray
    ) -> Iterator[tuple[int, str, float]]:
        """Yield (text index, clause text, score) for each clause that the grammar matches."""
        hashes, stemmed_idx, stem_hashes = _hash_terms(words)
        symbols = symbol_lookup[hashes]
        symbols[stemmed_idx] = np.where(
            symbols[stemmed_idx] == OTHER,
            symbol_lookup[stem_hashes],
            symbols[stemmed_idx],
        )
        for text_idx, clause_text, clause_symbols in _find_triggered_clauses(
            words, symbols
        ):
            if (score := round(self.grammar.run(clause_symbols)[1], 6)) > 0:
                yield text_idx, clause_text, score

    def _read(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[list], np.ndarray]]:
        """Yield each chunk with its matched clauses per row and its feature matrix in ``PRIOR_WEIGHTS`` order."""
        symbol_lookup = HashArray(
            np.fromiter(self.lexicon, np.int64),
            np.fromiter(self.lexicon.values(), np.int8),
            OTHER,
        )
        for chunk in chunks(batches):
            words, clauses = _words(chunk["text"]), [[] for _ in range(len(chunk))]
            for text_idx, clause, score in self._matched_clauses(words, symbol_lookup):
                clauses[text_idx].append((clause, score))
            scores = [[0.0, *(score for _, score in matched)] for matched in clauses]
            log_features = np.log1p(
                [list(map(sum, scores)), list(map(max, scores)), words.counts]
            )
            yield chunk, clauses, np.column_stack([np.ones(len(chunk)), *log_features])

    def _describe(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, features in self._read(batches):
            yield pa.RecordBatch.from_pydict(
                {"toxic": chunk["toxic"], "features": to_list_array(features)}
            )

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clauses_type = pa.list_(
            pa.struct({"clause": pa.string(), "score": pa.float64()})
        )
        for chunk, clauses, features in self._read(batches):
            scores = sigmoid(features @ self.weights)
            yield select_and_append(
                chunk, ["doc_id"], score=scores, clauses=pa.array(clauses, clauses_type)
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, score (the toxicity probability) and the matched clauses with scores, without a shuffle.

        Null and empty texts are scored as having no matches, and long texts are not truncated. Identical texts
        get identical scores. Duplicate rows and rows with a null id are scored normally, extra columns are
        ignored, and empty input returns no rows.
        """
        texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
        return texts.mapInArrow(
            self._score, f"doc_id bigint, score double, clauses {CLAUSES_TYPE}"
        )
