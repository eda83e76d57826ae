"""Exact nearest pairs between two blocks of vectors that fit in one task.

A single-precision matrix product estimates every score. Its rounding error has a known bound, so
it can rule out pairs but never decides a rank: the pairs that remain are scored again in double
precision, from the components themselves.

Smaller scores are better throughout, so inner products and cosines are negated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nearmark.functions.arrow import places_in_runs

METRICS = ("l2", "ip", "cosine")

CHUNK_ROWS = 1 << 16
PORTION_VALUES = 1 << 20
TILE_PAIRS = 1 << 23
SMALL_TILE_PAIRS = 1 << 17
TILE_ROWS = 256
RESCORED_COMPONENTS = 1 << 14
RESCORED_PAIRS = 1 << 17
# Beyond these, single precision overflows or its error bound says nothing.
LARGEST_SINGLE_VALUE = 1e15
LARGEST_SINGLE_DIM = 50_000


def _dot_in_order(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row-wise inner products added left to right, which is bit for bit what the SQL expressions give."""
    terms = np.multiply(left, right, dtype=np.float64)
    return np.cumsum(terms, axis=1, out=terms)[:, -1]


def exact_scores(
    left: np.ndarray,
    right: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    metric: str = "l2",
) -> np.ndarray:
    """The score of each pair of rows, worked out in portions that stay in the cache."""
    scores = np.empty(len(left_rows))
    step = max(1, RESCORED_COMPONENTS // left.shape[1])
    for start in range(0, len(scores), step):
        part = slice(start, start + step)
        a = left.take(left_rows[part], 0)
        b = right.take(right_rows[part], 0)
        if metric == "l2":
            gaps = np.subtract(a, b, dtype=np.float64)
            scores[part] = _dot_in_order(gaps, gaps)
        elif metric == "ip":
            scores[part] = -_dot_in_order(a, b)
        else:
            scores[part] = -_dot_in_order(a, b) / (
                np.sqrt(_dot_in_order(a, a)) * np.sqrt(_dot_in_order(b, b))
            )
    return scores


def chunks(rows: np.ndarray) -> list[np.ndarray]:
    """Even parts of ``rows``, each narrow enough for a tile to hold many queries."""
    return np.array_split(rows, -(-len(rows) // CHUNK_ROWS)) if len(rows) else []


def row_ranges(
    count: int, width: int, most_values: int = PORTION_VALUES
) -> Iterator[slice]:
    """Cut ``count`` rows of ``width`` values into ranges with ``most_values`` at most, or else with one row."""
    step = max(1, most_values // width)
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def typical_point(vectors: np.ndarray) -> np.ndarray:
    """A point amid the vectors. Moving it to the origin keeps expanded distances from cancelling."""
    spaced = vectors[:: max(1, len(vectors) // 64)]
    return np.sort(spaced, axis=0)[len(spaced) // 2]


class ScoreEstimates:
    """Scores in the form ``left @ right.T + shift``, with a bound on their error."""

    def __init__(
        self,
        queries: np.ndarray,
        base: np.ndarray,
        metric: str = "l2",
        *,
        double: bool = False,
    ):
        dim = base.shape[1]
        largest = np.max([queries.max(), -queries.min(), base.max(), -base.min()])
        if queries.shape[1] != dim:
            raise ValueError(
                f"Cannot compare vectors of {queries.shape[1]} and {dim} components"
            )
        if not np.isfinite(largest):
            raise ValueError(
                "Cannot compare vectors with null, NaN or infinite components"
            )
        double = double or largest > LARGEST_SINGLE_VALUE or dim > LARGEST_SINGLE_DIM
        precision = np.finfo(np.float64 if double else np.float32)
        self._relative_error = 8 * (dim + 2) * float(precision.eps)
        self._underflow = (dim + 2) * float(precision.tiny)
        if metric == "l2":
            self._expand_distances(queries, base, precision.dtype)
        else:
            self._expand_products(
                queries, base, precision.dtype, normalise=metric == "cosine"
            )

    def _expand_distances(
        self, queries: np.ndarray, base: np.ndarray, dtype: np.dtype
    ) -> None:
        origin = typical_point(base).astype(dtype)
        self.left = np.ones((len(queries), len(origin) + 1), dtype)
        self.right = np.empty((len(base), len(origin) + 1), dtype)
        moved_queries = np.subtract(queries, origin, out=self.left[:, :-1])
        self.right[:, -1] = squared_norms(
            np.subtract(base, origin, out=self.right[:, :-1])
        )
        self.shift = self._magnitude = squared_norms(moved_queries).astype(np.float64)
        moved_queries *= -2

    def _expand_products(
        self, queries: np.ndarray, base: np.ndarray, dtype: np.dtype, normalise: bool
    ) -> None:
        left = queries.astype(np.float64)
        right = base.astype(np.float64)
        if normalise:
            left /= np.sqrt(squared_norms(left))[:, None]
            right /= np.sqrt(squared_norms(right))[:, None]
        self.left, self.right = -left.astype(dtype), right.astype(dtype)
        self.shift = np.zeros(len(left))
        self._magnitude = np.sqrt(squared_norms(left) * squared_norms(right).max())

    def tiles(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Ranges of queries with their unshifted estimates against the whole base block."""
        step = max(
            1,
            SMALL_TILE_PAIRS // len(self.right),
            min(TILE_ROWS, TILE_PAIRS // len(self.right)),
        )
        tile = np.empty((min(step, len(self.left)), len(self.right)), self.left.dtype)
        for start in range(0, len(self.left), step):
            rows = slice(start, min(start + step, len(self.left)))
            yield rows, np.matmul(
                self.left[rows], self.right.T, out=tile[: rows.stop - start]
            )

    def widened(self, rows: slice, scores: np.ndarray | float) -> np.ndarray:
        """The most that a true score can be, given its estimate, and the other way around."""
        return (
            scores
            + self._relative_error * (self._magnitude[rows] + np.abs(scores))
            + self._underflow
        )

    def may_reach(
        self, rows: slice, tile: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Marks the pairs of a tile whose true score could be as good as their row's in ``scores``."""
        with np.errstate(over="ignore"):
            return (
                tile
                <= (self.widened(rows, scores) - self.shift[rows]).astype(tile.dtype)[
                    :, None
                ]
            )


def _kth_or_above(tile: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least ``k`` entries, and not many more, stay at or below.

    The ``k``-th smallest of the minima of groups of columns is such a value, and cheap to find.
    """
    rows, width = tile.shape
    if width < k:
        return np.full(rows, np.inf)
    folds = width // max(8 * k, 128)
    if folds > 1:
        tile = tile[:, : width - width % folds].reshape(rows, folds, -1).min(axis=1)
    return np.partition(tile, k - 1, axis=1)[:, k - 1]


def _few_marked(marks: np.ndarray) -> np.ndarray:
    """The flat places of a sparse mask. Looking at eight entries at a time is several times faster."""
    octets = np.packbits(marks)
    occupied = np.flatnonzero(octets != 0)
    bits = np.flatnonzero(np.unpackbits(octets[occupied]).view(bool))
    return 8 * occupied[bits >> 3] + (bits & 7)


def close_pairs(
    queries: np.ndarray,
    base: np.ndarray,
    k: int,
    metric: str = "l2",
    bounds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(query rows, base rows, exact scores)``, ordered by query row.

    Every query's ``k`` best pairs and all their ties are among them, except for pairs that score
    worse than its entry in ``bounds``. A query's pairs all come in the same batch, and
    batches hold fewer queries where masses of pairs tie.
    """
    estimates = ScoreEstimates(queries, base, metric)
    for rows, tile in estimates.tiles():
        worst = np.full(len(tile), np.inf) if bounds is None else bounds[rows]
        close = (
            estimates.may_reach(rows, tile, worst) if np.isfinite(worst).all() else None
        )
        if close is None or np.count_nonzero(close) > 2 * k * len(tile):
            kth = estimates.widened(
                rows, _kth_or_above(tile, k) + estimates.shift[rows]
            )
            close = estimates.may_reach(rows, tile, np.minimum(worst, kth))
        is_crowded = np.count_nonzero(close) > RESCORED_PAIRS
        for some in row_ranges(
            *close.shape, RESCORED_PAIRS if is_crowded else close.size
        ):
            query_rows, base_rows = np.divmod(_few_marked(close[some]), len(base))
            query_rows += rows.start + some.start
            if len(query_rows):
                yield query_rows, base_rows, exact_scores(
                    queries, base, query_rows, base_rows, metric
                )


def nearest_first(points: np.ndarray, centroids: np.ndarray, count: int) -> np.ndarray:
    """Each point's ``count`` nearest centroids, or all if there are fewer; ties go to the first."""
    count = min(count, len(centroids))
    nearest = np.empty((len(points), count), np.int32)
    for pairs in close_pairs(points, centroids, count):
        rows, candidates, scores = side_by_side(*pairs, count)
        nearest[rows] = best_of(candidates, scores, count)[0]
    return nearest


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Like :func:`nearest_first` for one centroid, but only close calls are scored exactly."""
    estimates = ScoreEstimates(points, centroids)
    cells = np.empty(len(points), np.int32)
    close_call = np.empty(len(points), bool)
    for rows, tile in estimates.tiles():
        entries = tile.reshape(-1)
        row_starts = np.arange(0, tile.size, len(centroids))
        cells[rows] = tile.argmin(axis=1)
        best = entries[row_starts + cells[rows]] + estimates.shift[rows]
        entries[row_starts + cells[rows]] = np.inf
        runner_up = entries[row_starts + tile.argmin(axis=1)] + estimates.shift[rows]
        close_call[rows] = runner_up <= estimates.widened(
            rows, estimates.widened(rows, best)
        )
    if close_call.any():
        cells[close_call] = nearest_first(points[close_call], centroids, 1)[:, 0]
    return cells


def centroid_distances(
    points: np.ndarray, centroids: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Each point's squared distance to the centroid of its cell."""
    return exact_scores(points, centroids, np.arange(len(points)), cells)


def side_by_side(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of the sorted ``rows``, each with a padded row that holds its ``k`` best pairs."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(starts, append=len(rows))
    if counts.max() > 4 * max(k, counts.mean()):
        # One query with masses of ties must not widen the rows of all others.
        best = np.lexsort((ids, scores, rows))[places_in_runs(counts) < k]
        ids = ids[best]
        scores = scores[best]
        counts = np.minimum(counts, k)
    filled = np.arange(counts.max()) < counts[:, None]
    padded_ids = np.full(filled.shape, -1)
    padded_scores = np.full(filled.shape, np.inf)
    padded_ids[filled], padded_scores[filled] = ids, scores
    return rows[starts], padded_ids, padded_scores


def best_of(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``k`` best distinct ids in (score, id) order. An infinite score is padding."""

    def reordered(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(
            scores, order, axis=1
        )

    ids, scores = reordered(np.lexsort((ids, scores), axis=1))
    repeated = (ids[:, 1:] == ids[:, :-1]) & np.isfinite(scores[:, 1:])
    if repeated.any():
        scores[:, 1:][repeated] = np.inf
        ids, scores = reordered(np.argsort(scores, axis=1, kind="stable"))
    return ids[:, :k], scores[:, :k]


def copy_groups(vectors: np.ndarray) -> np.ndarray:
    """Numbers the distinct vectors from 0 in order of appearance; -0.0 equals 0."""
    canonical = np.ascontiguousarray(vectors + 0)
    row_type = pa.binary(canonical.shape[1] * canonical.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(canonical), [None, pa.py_buffer(canonical)]
    )
    return rows.dictionary_encode().indices.to_numpy()


def may_have_copies(vectors: np.ndarray, count: int) -> bool:
    """A quick guess at whether some vector occurs more than ``count`` times."""
    with np.errstate(all="ignore"):
        shadows = np.sort(
            vectors @ np.cos(np.arange(vectors.shape[1], dtype=vectors.dtype))
        )
    return bool((shadows[count:] == shadows[:-count]).any())
