"""Tests for resuming segmented searches after simulated interruptions."""

import numpy as np
import pytest

from nearmark import files
from nearmark.cli import main
from nearmark.plans import builds
from nearmark.runtime import BROADCAST_LIMIT_SETTING
from nearmark.sinks.search_progress import (
    SEGMENT_SIZE_SETTING,
    ResumableSearch,
    get_segment_count,
)
from nearmark.sources import folders
from tests.brute_force import file_bytes, neighbors, read_file
from tests.comparing import assert_same_rows
from tests.making import write_file, make_stored_file_rows, write_tables

pytestmark = pytest.mark.usefixtures("interpreted")

# Using few distinct values produces many distance ties, including across segments.
POINTS = np.random.default_rng(11).integers(0, 3, (60, 3)).astype(float)
QUERIES = [[0, 0, 0], [np.nan, 1, 1], [2, 1, 2]]
RECORD_BYTES = 16


class SegmentRecorder:
    """Record the range start rows of each searched segment and interrupt the job after ``most`` segments."""

    def __init__(self):
        self.searched, self.most = [], None

    def watching(self, advance):
        def wrapper(search, ranges_df, *args, **kwargs):
            if len(self.searched) == self.most:
                raise KeyboardInterrupt
            self.searched.append(
                sorted(map(tuple, ranges_df.select("dataset", "first_row").collect()))
            )
            advance(search, ranges_df, *args, **kwargs)

        return wrapper


@pytest.fixture
def legs(monkeypatch):
    recorder = SegmentRecorder()
    monkeypatch.setattr(folders, "SLAB_BYTES", 20 * RECORD_BYTES)
    monkeypatch.setattr(
        ResumableSearch, "_advance", recorder.watching(ResumableSearch._advance)
    )
    return recorder


def test_interrupted_build_resumes_with_different_range_boundaries(
    spark, tmp_path, configure, monkeypatch, legs
):
    bases = {
        "long": POINTS,
        "short": POINTS[:2],
        "late": np.vstack([np.full((20, 3), np.nan), POINTS[:20]]),
    }
    sources = {
        f"{name}.fvecs": file_bytes(rows, "fvecs")
        for name, rows in {**bases, "query": QUERIES}.items()
    }
    recipes = [(name, "split", f"{name}.fvecs", "query.fvecs") for name in bases]
    tables = write_tables(
        tmp_path / "tables", recipes=recipes, **make_stored_file_rows(sources)
    )
    output_dir = tmp_path / "out"
    configure({SEGMENT_SIZE_SETTING: 700})
    legs.most = 1
    with pytest.raises(KeyboardInterrupt):
        builds.build_from_split(spark, tables, output_dir, k=5)
    assert legs.searched == [[("late", 0), ("long", 0), ("long", 20), ("short", 0)]]
    assert not (output_dir / "short/short_groundtruth.ivecs").exists()

    configure({SEGMENT_SIZE_SETTING: 10**6})
    monkeypatch.setattr(folders, "SLAB_BYTES", 30 * RECORD_BYTES)
    legs.most = None
    expected = [
        (name, *hit)
        for name, rows in bases.items()
        for hit in neighbors(rows, QUERIES, 5)
    ]
    assert_same_rows(builds.build_from_split(spark, tables, output_dir, k=5), expected)
    assert legs.searched[1:] == [[("late", 0), ("late", 30), ("long", 30)]]
    ground_truth = read_file(output_dir / "long/long_groundtruth.ivecs")
    assert ground_truth[[0, 2]].ravel().tolist() == [
        vec_id for _, _, vec_id, _ in neighbors(POINTS, QUERIES, 5)
    ]


def test_progress_is_reused_only_for_same_base_and_settings(
    spark, tmp_path, configure, legs
):
    base_path = write_file(tmp_path / "base.fbin", file_bytes(POINTS[:40], "fbin"))
    query_path = write_file(tmp_path / "query.fvecs", file_bytes(QUERIES[2:], "fvecs"))
    truth_path = str(tmp_path / "truth.ivecs")
    progress_dir = str(tmp_path / "progress")
    configure({SEGMENT_SIZE_SETTING: 300})
    for _ in range(2):
        assert (
            main(
                [
                    "search",
                    base_path,
                    query_path,
                    truth_path,
                    "-k",
                    "4",
                    "--progress",
                    progress_dir,
                ]
            )
            == 0
        )
        assert read_file(truth_path)[0].tolist() == [
            vec_id for _, _, vec_id, _ in neighbors(POINTS[:40], QUERIES[2:], 4)
        ]
        assert len(legs.searched) == 2

    def get_top_inner_product_ids(points):
        return np.argsort(-points @ QUERIES[2], kind="stable")[:4].tolist()

    files.write_ground_truth(
        spark, base_path, query_path, truth_path, 4, "ip", progress_dir
    )
    assert (
        read_file(truth_path)[0].tolist() == get_top_inner_product_ids(POINTS[:40])
        and len(legs.searched) == 4
    )

    write_file(tmp_path / "base.fbin", file_bytes(POINTS[20:], "fbin"))
    configure({BROADCAST_LIMIT_SETTING: 0})
    files.write_ground_truth(
        spark, base_path, query_path, truth_path, 4, "ip", progress_dir
    )
    assert (
        read_file(truth_path)[0].tolist() == get_top_inner_product_ids(POINTS[20:])
        and len(legs.searched) == 6
    )


def test_segment_size_scales_with_parallelism_unless_configured(spark, configure):
    assert get_segment_count(spark, 0) == 1
    assert (
        get_segment_count(spark, spark.sparkContext.defaultParallelism * (5 << 30)) == 3
    )
    configure({SEGMENT_SIZE_SETTING: 0})
    with pytest.raises(ValueError, match="must be positive"):
        get_segment_count(spark, 1)
