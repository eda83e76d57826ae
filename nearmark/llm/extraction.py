"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier scores each text block with its log-odds of being content, which are used directly as the capacity of its
source or sink edge. Consecutive blocks and sibling blocks are connected by edges that are stronger the closer the
blocks are in the DOM tree. This keeps a short line inside an article and drops an isolated sentence among menus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from html import escape
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from nearmark.llm.block_features import FEATURES, TEXT_FEATURES, extract_block_features
from nearmark.llm.composed_pages import CONTENT, PageComposer
from nearmark.llm.corpus import thinned, sanitize_text
from nearmark.llm.learning import fit_logistic
from nearmark.llm.min_cut import min_cut_source_side
from nearmark.llm.page_blocks import Block, parse_page
from nearmark.llm.words import chunks

WEIGHT_DECAY = 0.1
# Penalties, in log-odds, for assigning different labels to adjacent blocks and to successive siblings, respectively.
ADJACENCY, SIBLINGHOOD = 1.5, 1.0
# Penalty multiplier for blocks with different markup features, since that indicates a boundary between page sections.
CONTRAST = 0.25
CAPACITY_PER_LOG_ODDS = 100


def _paragraphs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        blocks = (
            block
            for html in chunk["html"].to_pylist()
            for block in parse_page(html).blocks
        )
        texts = [block.text for block in blocks if block.element.tag == "p"]
        yield pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})


@dataclass(frozen=True)
class MainTextExtractor:
    """Holds logistic regression weights over :data:`~nearmark.llm.block_features.FEATURES` and the edge weights."""

    weights: tuple[float, ...]
    adjacency: float = ADJACENCY
    siblinghood: float = SIBLINGHOOD

    @classmethod
    def train(
        cls, paragraphs: Sequence[str] = (), num_pages: int = 1000
    ) -> MainTextExtractor:
        """Train on ``num_pages`` labelled synthetic pages generated from ``paragraphs``; see ``composed_pages``."""
        composer = PageComposer([escape(paragraph) for paragraph in paragraphs])
        pages = [parse_page(composer.page()) for _ in range(num_pages)]
        labels = np.array(
            [block.text.startswith(CONTENT) for page in pages for block in page.blocks]
        )
        features = np.concatenate([extract_block_features(page) for page in pages])
        return cls(
            tuple(
                fit_logistic(
                    features, labels, np.zeros(len(FEATURES)), WEIGHT_DECAY
                ).tolist()
            )
        )

    @classmethod
    def fit(cls, pages: DataFrame, max_paragraphs: int = 100) -> MainTextExtractor:
        """Sample up to ``max_paragraphs`` paragraphs from ``pages`` and pass them to :meth:`train` as example prose."""
        sample_df = thinned(
            pages.select("page_id", sanitize_text("html")), max_paragraphs
        )
        paragraphs_df = (
            sample_df.mapInArrow(_paragraphs, "text string")
            .distinct()
            .orderBy(xxhash64("text"))
        )
        return cls.train([row.text for row in paragraphs_df.take(max_paragraphs)])

    def _edges(
        self, blocks: list[Block], features: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        markup_keys = [row.tobytes() for row in features[:, len(TEXT_FEATURES) :]]
        last_child = {}

        def make_edge(u: int, v: int, weight: float) -> tuple[int, int, int]:
            return (
                u,
                v,
                round(
                    CAPACITY_PER_LOG_ODDS
                    * weight
                    * (1 if markup_keys[u] == markup_keys[v] else CONTRAST)
                ),
            )

        for index, block in enumerate(blocks):
            if index:
                yield make_edge(
                    index - 1, index, self.adjacency / max(1, block.steps - 1)
                )
            if block.element.parent in last_child:
                yield make_edge(
                    last_child[block.element.parent], index, self.siblinghood
                )
            last_child[block.element.parent] = index

    def main_text(self, html: str) -> str:
        """Return the text of the page's blocks on the content side of the minimum cut, one block per line."""
        page = parse_page(html)
        features = extract_block_features(page)
        capacities = np.rint(CAPACITY_PER_LOG_ODDS * (features @ self.weights)).astype(
            int
        )
        is_content = min_cut_source_side(
            capacities.tolist(), self._edges(page.blocks, features)
        )
        return "\n".join(block.text for block in compress(page.blocks, is_content))

    def _extract(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            texts = pa.array(
                [self.main_text(html) for html in chunk["html"].to_pylist()],
                pa.string(),
            )
            yield chunk.drop_columns("html").append_column("text", texts)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return page_id, url and the main text of every row of ``pages``, without a shuffle.

        Null or empty html and pages without content produce an empty string. Pages are parsed in full regardless of
        length or nesting depth. A block is dropped if both labels have the same cost. Duplicate rows and rows with
        null ids or URLs are processed normally. Other columns are ignored, and empty input returns no rows.
        """
        input_df = pages.select(
            col("page_id").cast("bigint"),
            col("url").cast("string"),
            sanitize_text("html"),
        )
        return input_df.mapInArrow(
            self._extract, "page_id bigint, url string, text string"
        )
