"""Tests that the memory-efficient sampler matches NumPy's sampling without replacement."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from nearmark.operators import published_draw
from nearmark.operators.published_draw import sample_in_memory
from tests.comparing import assert_same_rows


def sample_with_numpy(n_rows, sample_size, seed=42):
    return sorted(
        np.random.default_rng(seed).choice(n_rows, sample_size, replace=False).tolist()
    )


def test_matches_known_samples():
    assert sample_in_memory(10, 3, 42).tolist() == [0, 6, 9]
    assert sample_in_memory(10_001, 201, 42)[:3].tolist() == [72, 223, 303]


@given(
    st.integers(1, 30_000).flatmap(lambda n: st.tuples(st.just(n), st.integers(1, n))),
    st.integers(0, 99),
)
@example((10_000, 9_999), 42)
@example((10_050, 201), 42)
@example((10_050, 202), 42)
@example((20_000, 20_000), 42)
@example((3 * 2**30, 5_000), 42)
@example((2**32 + 500, 1_000), 42)
@example((2**45, 1_000), 42)
def test_matches_numpy_for_shuffle_and_floyd_algorithms(sizes, seed):
    assert sample_in_memory(*sizes, seed).tolist() == sample_with_numpy(*sizes, seed)


def test_memory_scales_with_sample_size_not_population_size():
    tracemalloc.start()
    sample = sample_in_memory(5_000_000, 100_001, 42)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < 128 * 100_001 < 8 * 5_000_000 / 3
        and sample.tolist() == sample_with_numpy(5_000_000, 100_001)
    )


@pytest.mark.usefixtures("interpreted")
def test_sample_too_large_for_one_task_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(published_draw, "STEPS_AT_A_TIME", 333)
    cases = [
        ("shuffled", 10_001, 4_000),
        ("floyd", 900, 700),
        ("rejections", 3 * 2**30, 2_000),
        ("all", 5, 5),
    ]
    sample_df = published_draw.sample_like_numpy(
        spark.createDataFrame(cases, ["dataset", "n_rows", "n_held"]), 4_000, 42
    )
    assert_same_rows(
        sample_df,
        [
            (name, position)
            for name, *sizes in cases
            for position in sample_with_numpy(*sizes)
        ],
    )
