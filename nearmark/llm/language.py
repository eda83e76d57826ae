"""Language identification with a byte-level convolutional network applied to fixed-length windows of the full text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from nearmark.functions.arrow import positions_in_runs
from nearmark.llm.byte_network import ByteNetwork, NetworkShape
from nearmark.llm.corpus import UNDETERMINED, uniform_draw, sanitize_text
from nearmark.llm.joins import attach
from nearmark.llm.words import byte_lengths, chunks, concat_bytes
from nearmark.runtime import pin

LETTER_PATTERN = r"\p{L}"
WINDOWS_PER_DOCUMENT = 4
TRUNCATED_FRACTION = 0.3
MIN_BYTES = 6


def _extract_windows(
    texts: pa.Array, shape: NetworkShape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into windows that overlap so that the convolution filters cover every position.

    Return the windows, each window's weight in bytes, and the number of windows per text.
    """
    lengths = byte_lengths(texts) + 1
    stride = shape.window - max(shape.widths) + 1
    counts = -(-lengths // stride)
    offsets = positions_in_runs(counts) * stride
    starts = (
        np.repeat((lengths + shape.window).cumsum() - lengths - shape.window, counts)
        + offsets
    )
    data = concat_bytes(pc.ascii_lower(texts), before=b" ", after=b" " * shape.window)
    weights = np.minimum(np.repeat(lengths, counts) - offsets, stride)
    return sliding_window_view(data, shape.window)[starts], weights, counts


def _sample_training_windows(
    labelled: DataFrame, max_windows: int, width: int, seed: int
) -> pa.Table:
    """Sample up to ``max_windows`` distinct windows at random offsets, roughly balanced across languages."""
    texts = labelled.select(sanitize_text(), "lang").where("lang IS NOT NULL")
    lang_counts = pin(texts.groupBy("lang").count())
    docs_per_lang = max_windows / WINDOWS_PER_DOCUMENT / max(lang_counts.rows, 1)
    sampled = attach(texts, lang_counts, "lang").where(
        uniform_draw(seed, "text") * col("count") < docs_per_lang
    )
    start_sql = f"1 + pmod(xxhash64(text, draw), greatest(1, octet_length(text) - {width // 2}))"
    window_sql = f"substr(CAST(' ' || text AS BINARY), {start_sql}, {width})"
    array_sql = f"transform(sequence(1, {WINDOWS_PER_DOCUMENT}), draw -> {window_sql})"
    windows = sampled.where(col("text").rlike(LETTER_PATTERN)).selectExpr(
        "lang", f"explode({array_sql}) AS window"
    )
    return (
        windows.distinct()
        .orderBy(xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: list[str]
    shape: NetworkShape
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_windows: int = 40_000,
        steps: int = 1000,
        shape: NetworkShape = NetworkShape(),
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on up to ``max_windows`` windows sampled from the text of rows with a non-null lang."""
        sample = _sample_training_windows(labelled, max_windows, shape.window, seed)
        rng = np.random.default_rng(seed)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        network = ByteNetwork(shape, max(len(languages), 1), rng)
        if len(languages) > 1:
            # Truncate some windows, because the last window of a text is usually partial.
            is_truncated = rng.random(len(sample)) < TRUNCATED_FRACTION
            lengths = np.where(
                is_truncated,
                rng.integers(MIN_BYTES, shape.window, len(sample)),
                shape.window,
            )
            windows_with_lengths = zip(sample["window"].to_pylist(), lengths)
            padded = (
                window[:length].lower().ljust(shape.window)
                for window, length in windows_with_lengths
            )
            network.train(
                np.frombuffer(b"".join(padded), np.uint8).reshape(len(sample), -1),
                labels,
                steps,
                rng,
            )
        return cls(languages.tolist(), shape, network)

    def _predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED])
        for chunk in chunks(batches):
            windows, weights, counts = _extract_windows(chunk["text"], self.shape)
            totals = np.add.reduceat(
                self.network.probabilities(windows) * weights[:, None],
                counts.cumsum() - counts,
            )
            has_letter = pc.match_substring_regex(
                chunk["text"], LETTER_PATTERN
            ).to_numpy(zero_copy_only=False)
            can_predict = has_letter & bool(self.languages)
            predictions = labels.take(
                np.where(can_predict, totals.argmax(axis=1), len(self.languages))
            )
            scores = can_predict * totals.max(axis=1) / totals.sum(axis=1)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred and score (the language's mean probability over all bytes) without a shuffle.

        Texts that are null or contain no letters get "und" with a score of 0, as do all texts if there was no
        training data. Texts are never truncated, and ties are broken alphabetically by language. Duplicate rows
        and null ids are processed like any other row, extra columns are ignored, and empty input returns no rows.
        """
        texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
        return texts.mapInArrow(
            self._predict, "doc_id bigint, lang_pred string, score double"
        )
