"""Tests for job output files and rerun behavior. Corrupt inputs are synthetic."""

from datetime import timedelta

import numpy as np
import pytest

from nearmark.operators.audit import Sample
from nearmark.plans import (
    builds,
    conversions,
    exports,
    models,
    refreshes,
    validation,
    vector_store,
)
from nearmark.sinks.benchmarks import BenchmarkFolder
from nearmark.sinks.reports import read_report
from nearmark.sinks.tables import VersionedTable
from nearmark.sinks.vector_files import FORM_SETTING, SHARD_SIZE_SETTING
from tests.brute_force import (
    Tables,
    squared_distances,
    file_bytes,
    neighbors,
    read_file,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.making import (
    NOON,
    make_line_rows,
    write_file,
    snapshot,
    make_stored_file_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("interpreted")

POINTS = np.random.default_rng(6).integers(0, 9, (30, 3))
LATER = NOON + timedelta(days=1)

DOWNLOADS = {
    "base.fbin": file_bytes(POINTS, "fbin"),
    "all.bvecs": file_bytes(POINTS, "bvecs"),
    "query.fvecs": file_bytes([[1, 2, 3], [np.nan, 0, 0], [4, 4, 4]], "fvecs"),
    "truth": file_bytes([[1], [2], [3]], "ibin"),
    "cut.fvecs": file_bytes(POINTS, "fvecs")[:-1],
}
RECIPES = [
    ("pair", "split", "all.bvecs", "query.fvecs"),
    ("corpus", "corpus", "all.bvecs", None, None, None, None, None, 4),
    ("words", "plain_text", "words.txt", None, None, None, None, None, 3),
    ("parent", "published", "base.fbin", "query.fvecs", "all.bvecs", "truth"),
    ("child", "subset", None, None, None, None, "parent", 50),
    ("broken", "split", "cut.fvecs", "query.fvecs"),
]
TEXT_LINES = make_line_rows(
    {"words.txt": [f"w{i} {x} {y} {z}" for i, (x, y, z) in enumerate(POINTS)]}
)


def write_build_tables(folder, **overrides):
    return write_tables(
        folder,
        recipes=RECIPES,
        text_lines=TEXT_LINES,
        **make_stored_file_rows(
            {**DOWNLOADS, **overrides}, times=dict.fromkeys(overrides, LATER)
        ),
    )


def write_collection_tables(folder, points=POINTS):
    base = [
        ("toy", 3 * i, row, NOON + timedelta(days=i))
        for i, row in enumerate([*points.tolist(), None])
    ]
    vector_sets = [("toy", 3, "float32", "l2")]
    return write_tables(
        folder,
        vector_sets=vector_sets,
        base_vectors=base,
        query_vectors=base[:2],
        learn_vectors=base[:20],
    )


def padded_ground_truth(base, queries):
    ground_truth = np.full((len(queries), 100), -1)
    for query_id, rank, neighbor_id, _ in neighbors(base, queries):
        ground_truth[query_id, rank - 1] = neighbor_id
    return ground_truth


def find_rewritten_files(before, folder):
    """Return the vector files written since the ``before`` snapshot. Files that were only moved are excluded."""
    return {
        path
        for path, state in snapshot(folder).items()
        if state not in before.values() and path.endswith("vecs")
    }


def stop(*args, **kwargs):
    raise KeyboardInterrupt


def test_build_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    tables = write_build_tables(tmp_path / "tables")
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BenchmarkFolder, "write_ground_truth", stop)
        builds.build_all_datasets(spark, tables, output_dir)
    interrupted_snapshot = snapshot(output_dir)
    builds.build_all_datasets(spark, tables, output_dir)
    assert find_rewritten_files(interrupted_snapshot, output_dir) == {
        f"{name}/{name}_groundtruth.ivecs"
        for name in ("pair", "corpus", "words", "child")
    }

    for name in ("pair", "corpus", "words", "parent", "child"):
        expected = Tables(tables).built(name)
        expected.setdefault(
            "groundtruth", padded_ground_truth(expected["base"], expected["query"])
        )
        written = {
            path.stem.rpartition("_")[2]: read_file(path)
            for path in (output_dir / name).glob("*vecs")
        }
        np.testing.assert_equal(
            written, {role: rows for role, rows in expected.items() if role != "rows"}
        )
    assert (output_dir / "corpus/corpus_query.bvecs").exists() and not (
        output_dir / "broken"
    ).exists()
    assert collect_rows(read_report(spark, output_dir, "failed_datasets")) == [
        ("broken", "base_cut")
    ]
    assert collect_rows(read_report(spark, output_dir, "short_subsets")) == [
        ("child", 50, 30)
    ]

    completed_snapshot = snapshot(output_dir)
    assert_same_rows(
        builds.build_all_datasets(spark, tables, output_dir),
        Tables(tables).build_all_datasets(),
    )
    assert snapshot(output_dir) == completed_snapshot
    assert_same_rows(
        builds.build_from_plain_text(spark, tables, output_dir),
        Tables(tables).build_from_plain_text(),
    )
    assert not find_rewritten_files(completed_snapshot, output_dir)


def test_selected_subset_builds_parent_first_and_rebuilds_on_source_change(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    summary_df = builds.build_all_datasets(
        spark, write_build_tables(tmp_path / "old"), output_dir, names=["child"]
    )
    assert sorted(row[:2] for row in collect_rows(summary_df)) == [
        ("child", "built"),
        ("parent", "built"),
    ]
    parent_mtimes, child_mtimes = (
        [mtime for _, mtime in snapshot(output_dir / name).values()]
        for name in ("parent", "child")
    )
    assert max(parent_mtimes) <= min(child_mtimes)
    before = snapshot(output_dir)
    new_tables = write_build_tables(
        tmp_path / "new", **{"query.fvecs": file_bytes(POINTS[:3], "fvecs")}
    )
    assert_same_rows(
        builds.build_subset(spark, new_tables, output_dir),
        Tables(new_tables).build_subset(),
    )
    assert find_rewritten_files(before, output_dir) == {
        "parent/parent_query.fvecs",
        "child/child_query.fvecs",
        "child/child_groundtruth.ivecs",
    }


def make_dataset_files(*names):
    rows_by_suffix = {
        "base.fvecs": POINTS,
        "query.fvecs": POINTS[:2],
        "groundtruth.ivecs": [[0], [0]],
    }
    return {
        f"datasets/{name}/x_{suffix}": file_bytes(rows, suffix[-5:])
        for name in names
        for suffix, rows in rows_by_suffix.items()
    }


def test_refresh_rewrites_only_stale_ground_truth_and_is_idempotent(spark, tmp_path):
    file_rows = make_stored_file_rows(
        make_dataset_files("fresh", "stale"),
        times={"datasets/stale/x_base.fvecs": LATER},
    )
    tables = write_tables(tmp_path / "tables", **file_rows)
    output_dir = tmp_path / "out"
    first_result = collect_rows(
        refreshes.refresh_ground_truth(spark, tables, output_dir)
    )
    assert find_rewritten_files({}, output_dir) == {
        "datasets/stale/x_groundtruth.ivecs"
    }
    ground_truth = read_file(output_dir / "datasets/stale/x_groundtruth.ivecs")
    assert ground_truth.tolist() == padded_ground_truth(POINTS, POINTS[:2]).tolist()
    before = snapshot(output_dir)
    assert_same_rows(
        refreshes.refresh_ground_truth(spark, tables, output_dir), first_result
    )
    assert snapshot(output_dir) == before


def test_vector_store_load_is_incremental_and_atomic(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    old_tables = write_tables(
        tmp_path / "old",
        **make_stored_file_rows(make_dataset_files("same", "changed", "gone")),
    )
    edits = {
        "datasets/changed/x_base.fvecs": file_bytes(POINTS[:5], "fvecs"),
        "datasets/changed/x_query.fvecs": b"cut",
    }
    new_tables = write_tables(
        tmp_path / "new",
        **make_stored_file_rows(
            {**make_dataset_files("same", "changed"), **edits},
            times=dict.fromkeys(edits, LATER),
        ),
    )
    vector_store.load_vector_store(spark, old_tables, output_dir)
    unchanged_partition = snapshot(output_dir / "vectors/dataset=same")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(vector_store, "report", lambda *args: None)
        patch.setattr(VersionedTable, "replace", stop)
        vector_store.load_vector_store(spark, new_tables, output_dir)
    assert_same_rows(
        vector_store.VectorStore(spark, output_dir).read(),
        Tables(old_tables).load_vector_store(),
    )
    assert_same_rows(
        vector_store.load_vector_store(spark, new_tables, output_dir),
        Tables(new_tables).load_vector_store(),
    )
    assert collect_rows(read_report(spark, output_dir, "unreadable_files")) == [
        ("datasets/changed/x_query.fvecs", "bad_header")
    ]
    before = snapshot(output_dir)
    vector_store.load_vector_store(spark, new_tables, output_dir)
    assert (
        snapshot(output_dir) == before
        and snapshot(output_dir / "vectors/dataset=same") == unchanged_partition
    )


def test_benchmark_export_rewrites_only_files_affected_by_changed_rows(spark, tmp_path):
    output_dir = tmp_path / "out"
    updated_points = np.vstack([POINTS[:-1], [[7, 7, 70]]])
    exports.export_benchmark(
        spark, write_collection_tables(tmp_path / "old"), output_dir
    )
    before = snapshot(output_dir)
    exports.export_benchmark(
        spark, write_collection_tables(tmp_path / "new", updated_points), output_dir
    )
    assert find_rewritten_files(before, output_dir) == {
        "toy/toy_base.fvecs",
        "toy/toy_groundtruth.ivecs",
    }
    assert (
        read_file(output_dir / "toy/toy_base.fvecs").tolist() == updated_points.tolist()
    )
    # With only 30 base rows, the neighbor lists are padded with -1, which validation flags.
    findings_df = read_report(spark, output_dir, "datasets_with_findings")
    assert collect_rows(findings_df.select("dataset", "errors")) == [
        ("toy", ["gt_id_negative"])
    ]


def test_export_rerun_adds_no_files_and_reports_dropped_rows(spark, tmp_path):
    tables = write_collection_tables(tmp_path / "tables")
    output_dir = tmp_path / "out"
    exports.write_fvecs(spark, tables, output_dir)
    before = snapshot(output_dir)
    exports.write_fvecs(spark, tables, output_dir)
    assert set(snapshot(output_dir)) == set(before) and find_rewritten_files(
        before, output_dir
    ) == {"toy.fvecs"}
    assert collect_rows(read_report(spark, output_dir, "rows_left_out")) == [
        ("toy", 90, "null_vector")
    ]


def test_rejected_conversion_is_reported_and_writes_no_file(spark, tmp_path):
    conversions.convert_vectors(
        spark, write_build_tables(tmp_path / "tables"), tmp_path / "out"
    )
    assert find_rewritten_files({}, tmp_path / "out") == {"all.bvecs.fvecs"}
    rejected_df = read_report(spark, tmp_path / "out", "refused_files").select(
        "source", "problem"
    )
    assert collect_rows(rejected_df) == [("query.fvecs", "value_out_of_range")]
    assert collect_rows(read_report(spark, tmp_path / "out", "unreadable_files")) == [
        ("cut.fvecs", "cut")
    ]


def test_quantizer_saves_codebook_and_cluster_assignments(spark, tmp_path):
    models.train_coarse_quantizer(
        spark, write_collection_tables(tmp_path / "tables"), tmp_path / "out"
    )
    centroids = [
        row.centroid
        for row in VersionedTable(spark, tmp_path / "out/codebook")
        .read()
        .orderBy("code")
        .collect()
    ]
    expected = [
        ("toy", 3 * i, [squared_distances(centroids, point).argmin()])
        for i, point in enumerate(POINTS)
    ]
    assert_same_rows(VersionedTable(spark, tmp_path / "out/codes").read(), expected)


def list_visible_files(folder):
    return {
        path
        for path in snapshot(folder)
        if path.endswith("vecs") and not path.startswith((".", "_"))
    }


def test_newly_rejected_suite_is_withdrawn_but_unmanaged_file_is_kept(spark, tmp_path):
    output_dir = tmp_path / "out"
    old_rows = [(suite, 0, "published", [1]) for suite in ("kept", "grown")]
    exports.write_ivecs(
        spark, write_tables(tmp_path / "old", neighbor_lists=old_rows), output_dir
    )
    original_bytes = (output_dir / "grown.ivecs").read_bytes()
    write_file(output_dir / "foreign.ivecs", b"not ours")
    new_rows = [
        old_rows[0],
        *((suite, 0, "published", [2**31]) for suite in ("grown", "foreign")),
    ]
    exports.write_ivecs(
        spark, write_tables(tmp_path / "new", neighbor_lists=new_rows), output_dir
    )
    assert list_visible_files(output_dir) == {"kept.ivecs", "foreign.ivecs"}
    assert [path.read_bytes() for path in output_dir.glob(".withdrawn/*/*.ivecs")] == [
        original_bytes
    ]


def test_newly_invalid_sources_leave_no_stale_conversion_or_build_output(
    spark, tmp_path
):
    valid_tables = write_build_tables(
        tmp_path / "good", **{"query.fvecs": file_bytes(POINTS[:3], "fvecs")}
    )
    invalid_tables = write_build_tables(tmp_path / "bad", **{"all.bvecs": b"cut"})
    for tables, count in ((valid_tables, 2), (invalid_tables, 0)):
        conversions.convert_vectors(spark, tables, tmp_path / "converted")
        builds.repeat_published_draw(spark, tables, tmp_path / "built")
        assert (
            len(list_visible_files(tmp_path / "converted"))
            == len(list_visible_files(tmp_path / "built"))
            == count
        )


def test_concatenates_shards_with_repaired_headers_and_rejects_mixed_layouts(
    spark, tmp_path, configure
):
    configure({FORM_SETTING: "shards", SHARD_SIZE_SETTING: 6})
    shards = {
        "shards/toy/10.bvecs": bytes.fromhex("02000000 0102 63000000 0304"),
        "shards/toy/2.BVECS": bytes.fromhex("02000000 0506"),
    }
    conversions.join_shard_files(
        spark,
        write_tables(tmp_path / "good", **make_stored_file_rows(shards)),
        tmp_path / "out",
    )
    assert (tmp_path / "out/toy.bvecs").read_bytes() == bytes.fromhex(
        "02000000 0102 02000000 0304 02000000 0506"
    )
    mixed_layout_rows = make_stored_file_rows(
        {**shards, "shards/toy/3.fvecs": file_bytes([[1, 2]], "fvecs")}
    )
    assert conversions.join_shard_files(
        spark, write_tables(tmp_path / "bad", **mixed_layout_rows), tmp_path / "out"
    ).isEmpty()
    assert not list_visible_files(tmp_path / "out")
    assert collect_rows(
        read_report(spark, tmp_path / "out", "rejected_collections")
    ) == [("toy", "mixed_layouts")]


def test_published_samples_match_known_values_and_depend_on_seed(spark, tmp_path):
    sizes = {"small": (10, 3), "large": (10_001, 201)}
    sources = make_stored_file_rows(
        {
            f"{name}.bvecs": file_bytes([[7]] * n, "bvecs")
            for name, (n, _) in sizes.items()
        },
        sizes=[5000],
    )
    recipes = [
        {
            "dataset": name,
            "flow": "corpus",
            "base_path": f"{name}.bvecs",
            "num_queries": num_queries,
        }
        for name, (_, num_queries) in sizes.items()
    ]
    tables = write_tables(tmp_path, recipes=recipes, **sources)
    first_sample, second_sample = (
        [
            row[3]
            for row in sorted(
                collect_rows(
                    builds.repeat_published_draw(spark, tables, seed=seed).where(
                        "role = 'query' AND vec_id < 3"
                    )
                )
            )
        ]
        for seed in (42, 43)
    )
    assert first_sample == [72, 223, 303, 0, 6, 9] != second_sample


def test_validation_saves_summary_and_reproduces_published_audit(spark, tmp_path):
    points = np.arange(10)[:, None]
    rows_by_suffix = {
        "base.fvecs": points,
        "query.fvecs": points,
        "groundtruth.ivecs": np.where(np.isin(points, [0, 6, 9]), points, 0),
    }
    tables = write_tables(
        tmp_path,
        **make_stored_file_rows(
            {
                f"datasets/a/a_{suffix}": file_bytes(rows, suffix[-5:])
                for suffix, rows in rows_by_suffix.items()
            }
        ),
    )
    audit_df = validation.verify_datasets_audited(
        spark, tables, tmp_path / "out", Sample(3, sampler="numpy")
    )
    assert collect_rows(audit_df) == [("a", 3, 3, "OK")]
    assert collect_rows(read_report(spark, tmp_path / "out", "validation_summary")) == [
        (1, 1, 0, 0, True)
    ]
    assert validation.verify_catalog(spark, tables, tmp_path / "out").isEmpty()
    assert collect_rows(read_report(spark, tmp_path / "out", "validation_summary")) == [
        (0, 0, 0, 0, False)
    ]
