"""Deduplicate passages that already occur in earlier documents, using relative Lempel-Ziv parsing.

Documents are split into blocks that overlap by ``window - 1`` words, so each window is fully contained in the block
where it starts. Every block serves as a reference for all documents with a larger id.

1. Filter out blocks that share no minimizer with another document, since they cannot share a window.
2. Index the windows of the remaining blocks to find, for each block, reference blocks with all its repeated windows.
3. Greedily factorize each block against its references by comparing bytes. Factors of at least ``window`` words
   become the spans to remove.

Hashes are only used to select references, so a hash collision never causes a word to be removed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    listagg,
    octet_length,
    sort_array,
    struct,
)

from nearmark.functions.arrow import ddl_to_arrow_schema
from nearmark.llm.corpus import select_texts_by_id
from nearmark.llm.hashing import changes, mix64
from nearmark.llm.joins import salted_join, bloom_filtered_join
from nearmark.llm.postings import Postings, find_repeats
from nearmark.llm.words import Words, as_bytes, chunks, is_not_space, sequence_hashes
from nearmark.runtime import CheckpointedFrame, pin

BLOCK_WINDOWS = 128
TYPICAL_WORD_BYTES = 6
BLOCKS_SCHEMA = "doc_id bigint, place bigint, text string"
FACTORS_SCHEMA = "doc_id bigint, start bigint, end bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
CLEANED_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)

Batches = Iterable[pa.RecordBatch]


def find_long_factors(
    block: bytes, references: bytes, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the word ranges of the greedy factors of ``block`` that have at least ``window`` words.

    ``block`` and ``references`` must have a space on both sides of every word. A window that crosses the end of a
    factor may be a duplicate even if the part after the factor is short, so parsing resumes at the first such window.
    """
    space_offsets = np.flatnonzero(np.frombuffer(block, np.uint8) == ord(" ")).tolist()

    def is_unmatched(start_word: int, end_word: int) -> bool:
        return (
            block[space_offsets[start_word] : space_offsets[end_word] + 1]
            not in references
        )

    start, suffix_len = 0, min(2, window)
    while (end := start + window) < len(space_offsets):
        if is_unmatched(end - suffix_len, end):
            start = end - suffix_len + 1
        elif is_unmatched(start, end):
            start += 1
        else:
            end = (
                bisect_left(
                    range(len(space_offsets)),
                    True,
                    lo=end + 1,
                    key=partial(is_unmatched, start),
                )
                - 1
            )
            yield start, end
            start = end - window + 1


def _anchor_word_count(window: int) -> int:
    return window // 2 + 1


def _compute_minimizers(window: int, batches: Batches) -> Iterator[Postings]:
    """Yield each block's minimizers: the minimum hash of the short word n-grams in each of its windows."""
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        row_indices, positions, starts = words.windows(window)
        min_hashes = sequence_hashes(words.hashes(), _anchor_word_count(window))
        for _ in range(window - _anchor_word_count(window)):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        postings = Postings(
            min_hashes[starts],
            chunk["doc_id"].to_numpy()[row_indices],
            positions // BLOCK_WINDOWS,
        )
        postings = postings.at(np.flatnonzero(changes(*postings)))
        yield postings._replace(keys=mix64(postings.keys))


def _extract_blocks(
    window: int, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        blocks = []
        rows = zip(
            chunk["doc_id"].to_pylist(),
            chunk["places"].to_pylist(),
            as_bytes(chunk["text"]),
        )
        for doc_id, block_indices, text in rows:
            words = text.split()
            for block_index in block_indices:
                block_words = words[
                    block_index * BLOCK_WINDOWS : (block_index + 1) * BLOCK_WINDOWS
                    + window
                    - 1
                ]
                blocks.append(
                    (doc_id, block_index, b" ".join([b"", *block_words, b""]))
                )
        yield _to_record_batch(blocks, schema)


def _build_window_postings(window: int, batches: Batches) -> Iterator[Postings]:
    for chunk in chunks(batches):
        words = Words.of(chunk["text"])
        row_indices, _, starts = words.windows(window)
        keys = sequence_hashes(words.hashes(), window)[starts]
        postings = Postings(
            keys,
            chunk["doc_id"].to_numpy()[row_indices],
            chunk["place"].to_numpy()[row_indices],
        )
        yield postings.at(changes(*postings))


def _parse(
    window: int, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "references"):
        offsets = (chunk["place"].to_numpy() * BLOCK_WINDOWS).tolist()
        rows = zip(
            chunk["doc_id"].to_pylist(),
            offsets,
            as_bytes(chunk["text"]),
            as_bytes(chunk["references"]),
        )
        factors = [
            (doc_id, offset + start, offset + end)
            for doc_id, offset, block, references in rows
            for start, end in find_long_factors(block, references, window)
        ]
        if factors:
            yield _to_record_batch(factors, schema)


def _merge_spans(factors: list[dict[str, int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for factor in factors:
        if spans and factor["start"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], factor["end"]))
        else:
            spans.append((factor["start"], factor["end"]))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans`` from ``text``, along with their trailing whitespace."""
    if not spans:
        return text
    word_boundaries = np.flatnonzero(
        np.diff(is_not_space(np.frombuffer(text, np.uint8)), prepend=False)
    )
    slice_offsets = [
        0,
        *np.append(word_boundaries[0::2], len(text))[np.ravel(spans)].tolist(),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in batched(slice_offsets, 2))


def _clean_documents(
    keep_layout: bool, schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        cleaned_rows = []
        rows = zip(
            chunk["doc_id"].to_pylist(),
            chunk["factors"].to_pylist(),
            as_bytes(chunk["text"]),
        )
        for doc_id, factors, text in rows:
            spans = _merge_spans(factors or [])
            cleaned_text = _remove_spans(text, spans)
            n_removed = sum(end - start for start, end in spans)
            words = cleaned_text.split()
            cleaned_rows.append(
                (
                    doc_id,
                    len(words) + n_removed,
                    n_removed,
                    spans,
                    cleaned_text if keep_layout else b" ".join(words),
                )
            )
        yield _to_record_batch(cleaned_rows, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to a record batch. Texts are passed as bytes without UTF-8 validation, as Spark stores them."""
    columns = [
        (
            pa.array(values, pa.binary()).view(pa.string())
            if field.name == "text"
            else pa.array(values, field.type)
        )
        for field, values in zip(schema, zip(*rows))
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _find_candidate_blocks(documents: DataFrame, window: int) -> CheckpointedFrame:
    """Return the blocks that share a minimizer with another document."""
    estimated_words = (
        documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) / TYPICAL_WORD_BYTES
    density = 2 / (window - _anchor_word_count(window) + 2)
    compute_minimizers = partial(_compute_minimizers, window)
    repeats = find_repeats(
        documents,
        compute_minimizers,
        estimated_words * density,
        key_type=np.uint32,
        with_origins=True,
    )
    block_ids = repeats.select("doc_id", "place").distinct()
    blocks_by_doc = pin(
        block_ids.groupBy("doc_id").agg(collect_list("place").alias("places"))
    )
    extract_blocks = partial(
        _extract_blocks, window, ddl_to_arrow_schema(BLOCKS_SCHEMA)
    )
    return pin(
        bloom_filtered_join(documents, blocks_by_doc, "doc_id").mapInArrow(
            extract_blocks, BLOCKS_SCHEMA
        )
    )


def _compute_factors(blocks: CheckpointedFrame, window: int) -> DataFrame:
    """Compute the long factors of all blocks. A block has at most one reference per window."""
    block_keys = ("doc_id", "place")
    matches = find_repeats(
        blocks.frame,
        partial(_build_window_postings, window),
        blocks.nbytes / TYPICAL_WORD_BYTES,
        block_keys,
    )
    reference_blocks = replace(
        blocks, frame=blocks.frame.toDF("earlier_id", "earlier_place", "reference")
    )
    matched_blocks = salted_join(
        pin(matches.distinct()).frame, reference_blocks, "earlier_id", "earlier_place"
    )
    references = (
        matched_blocks.repartition(*block_keys)
        .groupBy(*block_keys)
        .agg(listagg("reference", "\n").alias("references"))
    )
    with_references = references.join(blocks.frame.hint("merge"), list(block_keys))
    return with_references.mapInArrow(
        partial(_parse, window, ddl_to_arrow_schema(FACTORS_SCHEMA)), FACTORS_SCHEMA
    )


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, and a passage that is repeated only within one document is kept.

    Returns one row per document with doc_id, n_words, n_removed, spans (the removed word ranges, zero-based and
    end-exclusive) and the remaining text. The text keeps its original whitespace if ``keep_layout`` is true and is
    joined with single spaces otherwise. A null text is treated as empty, and texts are never truncated. Rows with a
    null id are dropped, duplicate ids keep the lexicographically greatest text, extra columns are ignored, and
    empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    documents = select_texts_by_id(documents)
    factors = _compute_factors(_find_candidate_blocks(documents, window), window)
    factors_by_doc = pin(
        factors.groupBy("doc_id").agg(
            sort_array(collect_list(struct("start", "end"))).alias("factors")
        )
    )
    with_factors = bloom_filtered_join(documents, factors_by_doc, "doc_id", how="left")
    return with_factors.mapInArrow(
        partial(_clean_documents, keep_layout, ddl_to_arrow_schema(CLEANED_SCHEMA)),
        CLEANED_SCHEMA,
    )
