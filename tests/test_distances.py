"""The in-task distance helpers against direct computation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from nearmark.functions import distances as kernel
from nearmark.functions.arrow import to_matrix
from tests.brute_force import distances

COMPONENTS = st.sampled_from(
    [
        st.integers(0, 2),
        st.integers(0, 8).map(lambda step: 10000 + step / 1024),
        st.floats(width=32, allow_nan=False, allow_infinity=False),
        st.floats(-(2.0**-70), 2.0**-70, width=32),
        st.floats(-(2.0**40), 2.0**40, width=32),
    ]
)
EXAMPLES = settings(max_examples=300, deadline=None, database=None, derandomize=True)


@st.composite
def two_blocks(draw):
    dim = draw(st.integers(1, 6))
    components = draw(COMPONENTS)
    return [
        draw(arrays(np.float32, (draw(st.integers(1, most)), dim), elements=components))
        for most in (5, 30)
    ]


def assert_best_pairs_found(queries, base, k, metric):
    found = {
        pair
        for rows, columns, _ in kernel.close_pairs(queries, base, k, metric)
        for pair in zip(rows, columns)
    }
    for row in range(len(queries)):
        scores = kernel.exact_scores(
            queries, base, np.full(len(base), row), np.arange(len(base)), metric
        )
        assert {
            (row, column)
            for column in np.flatnonzero(scores <= np.sort(scores)[:k][-1])
        } <= found
    return len(found)


@EXAMPLES
@given(two_blocks(), st.integers(1, 8), st.sampled_from(kernel.METRICS))
def test_estimates_never_rule_out_a_best_pair_or_its_ties(blocks, k, metric):
    queries, base = (
        block[block.any(axis=1)] if metric == "cosine" else block for block in blocks
    )
    if len(queries) and len(base):
        assert_best_pairs_found(queries, base, k, metric)


@pytest.mark.parametrize("offset", [0, 10000])
def test_estimates_rule_out_nearly_all_other_pairs_despite_an_outlier(offset):
    points = (np.random.default_rng(1).normal(size=(5020, 24)) + offset).astype(
        np.float32
    )
    points[-1] = 1e12
    assert assert_best_pairs_found(points[:20], points[20:], 10, "l2") < 20 * 12


@EXAMPLES
@given(two_blocks())
def test_centroids_are_ordered_by_exact_distance_and_then_by_number(blocks):
    centroids, points = blocks
    order = np.array(
        [np.argsort(distances(centroids, point), kind="stable") for point in points]
    )
    assert kernel.nearest_centroid(points, centroids).tolist() == order[:, 0].tolist()
    assert kernel.nearest_first(points, centroids, 3).tolist() == order[:, :3].tolist()


@pytest.mark.parametrize(
    "lists", [[[1, 2], [np.nan, 0]], [[1, None]], [[1], [2]], [[1], [2, 3, 4]]]
)
def test_vectors_that_cannot_be_compared_are_an_error(lists):
    with pytest.raises(ValueError, match="components"):
        base = to_matrix(pa.array(lists, pa.list_(pa.float32())))
        list(kernel.close_pairs(np.zeros((1, 2), np.float32), base, 1))


def test_best_of_drops_repeated_ids_and_breaks_ties_by_id():
    ids, scores = kernel.best_of(
        np.array([[7, 3, 7, -1, 5]]), np.array([[1.0, 1.0, 1.0, np.inf, 2.0]]), 4
    )
    assert ids[0, :3].tolist() == [3, 7, 5] and scores.tolist() == [
        [1.0, 1.0, 2.0, np.inf]
    ]


def test_negative_zero_makes_no_new_vector():
    assert kernel.copy_groups(
        np.array([[0, 1], [1, 0], [-0.0, 1]], np.float32)
    ).tolist() == [0, 1, 0]
