"""Approximate quantiles of all query-to-base distances, computed by merging per-task histograms.

Non-negative doubles sort in the same order as their bit patterns, so a distance's leading bits serve as its bin. The
first pass assigns every pair to a bin under 0.4% wide. A bin that contains a quantile and more than 1% of a dataset's
pairs is then refined using exact distances, until it holds at most 1% of the pairs or a single value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearmark.functions import arrow
from nearmark.functions.distances import ScoreEstimates, exact_scores
from nearmark.functions.sql import aggregate, over, with_columns
from nearmark.operators.search import SizedQueries
from nearmark.operators.side_input import BlockTask
from nearmark.runtime import CheckpointedFrame, pin

INITIAL_BIN_SHIFT = 44
REFINEMENT_BITS = 12
# Base rows per tile, chosen so that a tile stays in the CPU cache while it is binned.
TILE_COLUMNS = 512
QUANTILE_KEYS = ["dataset", "percent"]
BINS_SCHEMA = "dataset string, percent int, bin bigint, n bigint, low bigint, high bigint, dist double"
NEEDS_REFINEMENT = "n > n_pairs DIV 100 AND low < high"


def _iter_distance_tiles(
    queries: np.ndarray, block: pa.Table
) -> Iterator[tuple[ScoreEstimates, np.ndarray, slice, np.ndarray]]:
    """Yield tiles of estimated distances, each between a slice of the queries and a chunk of base rows."""
    base = arrow.to_matrix(block["embedding"])
    for start in range(0, len(base), TILE_COLUMNS):
        base_chunk = base[start : start + TILE_COLUMNS]
        estimates = ScoreEstimates(queries, base_chunk, double=True)
        for query_slice, tile in estimates.tiles():
            yield estimates, base_chunk, query_slice, np.add(
                tile, estimates.shift[query_slice, None], out=tile
            )


class _HistogramTask(BlockTask):
    """Builds a histogram of all pairs, binned by the leading bits of their estimated distance."""

    def __init__(self, queries: pa.Table):
        self._queries = queries
        self._vectors = arrow.to_matrix(queries["embedding"])
        self._counts = np.zeros(1 << (63 - INITIAL_BIN_SHIFT), np.int64)

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        for estimates, _, query_slice, tile in _iter_distance_tiles(
            self._vectors, block
        ):
            zero_tolerance = estimates.widened(query_slice, 0.0)
            min_dists = tile.min(axis=1)
            if np.any(min_dists <= zero_tolerance):
                tile[tile <= zero_tolerance[:, None]] = min_dists = 0.0
            bins = tile.reshape(-1).view(np.int64)
            first_bin = np.min(min_dists).view(np.int64) >> INITIAL_BIN_SHIFT
            bins >>= INITIAL_BIN_SHIFT
            bins -= first_bin
            counts = np.bincount(bins)
            self._counts[first_bin : first_bin + len(counts)] += counts
        return ()

    def finish(self) -> Iterator[pa.RecordBatch]:
        # Estimation error can push a distance across a bin edge, so each bin's bounds include both adjacent bins.
        bins = np.flatnonzero(self._counts)
        yield arrow.labelled(
            self._queries,
            ["dataset"],
            percent=pa.nulls(len(bins), pa.int32()),
            bin=bins,
            n=self._counts[bins],
            low=np.maximum(bins - 1, 0) << INITIAL_BIN_SHIFT,
            high=(bins + 2) << INITIAL_BIN_SHIFT,
            dist=(bins << INITIAL_BIN_SHIFT).view(np.float64),
        )


class _FineHistogram:
    """A histogram of exact distances with bit patterns from ``low`` to ``high``, plus underflow and overflow bins."""

    def __init__(self, percent: int, low: int, high: int):
        self.percent = percent
        self._low = low
        self._high = high
        self.least, self.most = np.array([low, high]).view(np.float64)
        self._shift = max(0, (high - low).bit_length() - REFINEMENT_BITS)
        self.counts = np.zeros((1 << REFINEMENT_BITS) + 2, np.int64)
        self.lows, self.highs = np.full_like(
            self.counts, np.iinfo(np.int64).max
        ), np.zeros_like(self.counts)
        self.lows[[0, -1]] = self.highs[[0, -1]] = low, high

    def add(self, n_below: int, dists: np.ndarray, n_above: int) -> None:
        bits = dists.view(np.int64)
        self.counts[[0, -1]] += n_below + np.sum(bits < self._low), n_above + np.sum(
            bits > self._high
        )
        bits = bits[(bits >= self._low) & (bits <= self._high)]
        bins = 1 + ((bits - self._low) >> self._shift)
        self.counts += np.bincount(bins, minlength=len(self.counts))
        np.minimum.at(self.lows, bins, bits)
        np.maximum.at(self.highs, bins, bits)


class _RefinementTask(BlockTask):
    """Builds a fine histogram for each range in the ``ranges`` column of a dataset's queries."""

    def __init__(self, queries: pa.Table):
        self._queries = queries
        self._vectors = arrow.to_matrix(queries["embedding"])
        self._divisions = [
            _FineHistogram(**bounds) for bounds in queries["ranges"][0].as_py()
        ]

    def add(self, block: pa.Table) -> Iterable[pa.RecordBatch]:
        for estimates, base_chunk, query_slice, tile in _iter_distance_tiles(
            self._vectors, block
        ):
            for histogram in self._divisions:
                is_below = (
                    tile
                    < (
                        2 * histogram.least
                        - estimates.widened(query_slice, histogram.least)
                    )[:, None]
                )
                is_above = (
                    tile > estimates.widened(query_slice, histogram.most)[:, None]
                )
                query_indices, base_indices = np.nonzero(~(is_below | is_above))
                dists = exact_scores(
                    self._vectors,
                    base_chunk,
                    query_indices + query_slice.start,
                    base_indices,
                )
                histogram.add(
                    np.count_nonzero(is_below), dists, np.count_nonzero(is_above)
                )
        return ()

    def finish(self) -> Iterator[pa.RecordBatch]:
        for histogram in self._divisions:
            bins = np.flatnonzero(histogram.counts)
            lows = histogram.lows[bins]
            percents = np.full(len(bins), histogram.percent, np.int32)
            columns = {
                "n": histogram.counts[bins],
                "low": lows,
                "high": histogram.highs[bins],
                "dist": lows.view(float),
            }
            yield arrow.labelled(
                self._queries, ["dataset"], percent=percents, bin=bins, **columns
            )


def _find_quantile_bins(
    partial_histograms: DataFrame, percents: Sequence[int]
) -> CheckpointedFrame:
    """Merge the per-task histograms and keep the bin containing each quantile. The bin count per dataset is bounded."""
    bins = aggregate(
        partial_histograms,
        [*QUANTILE_KEYS, "bin"],
        n="sum(n)",
        low="min(low)",
        high="max(high)",
        dist="min(dist)",
    )
    percent_expr = f"explode(IF(percent IS NULL, array({', '.join(map(str, percents))}), array(percent)))"
    cumulative_counts = with_columns(bins, percent=percent_expr).selectExpr(
        "*",
        f"sum(n) {over(QUANTILE_KEYS, 'bin')} AS up_to",
        f"sum(n) {over(QUANTILE_KEYS)} AS n_pairs",
    )
    quantile_bins = cumulative_counts.where(
        "100 * (up_to - n) < percent * n_pairs AND percent * n_pairs <= 100 * up_to"
    )
    return pin(quantile_bins, rough=f"count_if({NEEDS_REFINEMENT})")


def distance_quantiles(
    base: DataFrame, queries: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Return ``dataset``, ``percent``, ``n_pairs`` and the quantile ``dist``, with a rank error of at most 1% of all pairs."""
    quantile_bins = _find_quantile_bins(
        SizedQueries(queries, 1).compare(base, _HistogramTask, BINS_SCHEMA), percents
    )
    converged = quantile_bins.frame.where(f"NOT ({NEEDS_REFINEMENT})")
    while quantile_bins.measures["rough"]:
        ranges = aggregate(
            quantile_bins.frame.where(NEEDS_REFINEMENT),
            ["dataset"],
            ranges="collect_list(struct(percent, low, high))",
        )
        queries_with_ranges = SizedQueries(
            queries.join(quantile_bins.as_lookup(ranges), "dataset"),
            1,
            carried=["ranges"],
        )
        quantile_bins = _find_quantile_bins(
            queries_with_ranges.compare(base, _RefinementTask, BINS_SCHEMA), percents
        )
        converged = converged.union(
            quantile_bins.frame.where(f"NOT ({NEEDS_REFINEMENT})")
        )
    return converged.selectExpr(
        *QUANTILE_KEYS, "n_pairs", f"max(dist) {over(['dataset'], 'percent')} AS dist"
    )
