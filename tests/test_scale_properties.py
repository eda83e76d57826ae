"""Tests for query plan and configuration properties that only affect behavior at scale."""

import re
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest

from nearmark import files
from nearmark.operators import ordering, side_input
from nearmark.operators.search import SizedQueries
from nearmark.plans import evaluation, exports, profiles, scans, selection, vector_store
from nearmark.runtime import (
    BROADCAST_LIMIT_SETTING,
    broadcast_model,
    pin,
    shared_folder,
)
from nearmark.sinks import vector_files
from nearmark.sources import blocks
from nearmark.storage import Folder
from tests.brute_force import file_bytes
from tests.making import write_file, vectors


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffled_columns(plan):
    return set(
        re.findall(
            r"(\w+)#\d+",
            " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)),
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        selection.first_n,
        scans.scan_fvecs,
        evaluation.squared_l2,
        profiles.query_hardness,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_udf(
    spark, tables, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(job(spark, tables)),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_file_payloads_are_shuffled_once(
    spark, tables, configure, plan_of, broadcast_bytes
):
    configure(
        {
            BROADCAST_LIMIT_SETTING: broadcast_bytes,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*payload#",
                plan_of(scans.scan_fvecs(spark, tables)),
            )
        )
        == 1
    )


def test_vector_store_dataset_filter_prunes_partitions(spark, tables, plan_of):
    plan = plan_of(
        vector_store.load_vector_store(spark, tables).where(
            "dataset = '007' AND role = 'query'"
        )
    )
    assert re.search(r"PartitionFilters: .*= 007.*= query", plan)
    assert re.search(r"PartitionFilters: .*load_id#\d+, 42\) IN", plan)


def test_merge_topk_applies_partial_limit_before_shuffle(spark, tables, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial", plan_of(evaluation.merge_topk(spark, tables))
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, plan_of, limit, strategy
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    assert strategy in plan_of(
        spark.range(1000).join(pin(spark.range(100)).as_lookup(), "id")
    )


def test_large_file_is_partitioned_and_not_broadcast(spark, tmp_path, plan_of):
    rows = np.arange(3000 * 1000).reshape(3000, 1000)
    base_df = files.read_vectors(
        spark, write_file(tmp_path / "large.fbin", file_bytes(rows, "fbin"))
    )
    assert "Broadcast" not in plan_of(
        base_df.join(spark.range(10**9).toDF("vec_id"), "vec_id")
    )
    assert (
        base_df.rdd.getNumPartitions() > 1
        and base_df.where("embedding[0] = 1000 * vec_id").count() == 3000
    )


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    assert shared_folder(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_export_shuffles_vectors_once(spark, tables, configure, monkeypatch, plan_of):
    configure({"spark.sql.adaptive.enabled": "false"})
    plans = []
    monkeypatch.setattr(
        vector_files,
        "pin",
        lambda df, **metrics: plans.append(plan_of(df)) or pin(df, **metrics),
    )
    exports.write_fvecs(spark, tables)
    assert len(re.findall(r"\) Exchange\nInput .*(?:embedding|data)#", plans[0])) == 1


def test_holdout_split_builds_dense_id_index_once(spark, tables, monkeypatch):
    init_calls = []
    original_init = ordering.DenseIdIndex.__init__
    monkeypatch.setattr(
        ordering.DenseIdIndex,
        "__init__",
        lambda *args: init_calls.append(original_init(*args)),
    )
    selection.holdout_split(spark, tables)
    assert len(init_calls) == 1


def test_search_task_count_scales_with_base_size(spark, monkeypatch):
    base_df = spark.range(0, 8000, 1, 4000).selectExpr(
        "'toy' AS dataset", "id AS vec_id", "array(float(id)) AS embedding"
    )
    queries = SizedQueries(vectors(spark, "query", [[1]]))
    default_partition_count = queries.partial_lists(base_df).rdd.getNumPartitions()
    monkeypatch.setattr(side_input, "LARGEST_TASK_BYTES", 32)
    assert (
        default_partition_count
        < queries.partial_lists(base_df).rdd.getNumPartitions()
        == 2000
    )


def test_block_store_skips_unselected_files_above_in_list_limit(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(blocks, "MOST_LISTED_VALUES", 1)
    store = blocks.BlockStore.open(spark, tables)
    filtered_store = store.only(
        store.files().where("file_bytes > 0").orderBy("file_path").limit(3)
    )
    assert filtered_store._spans.frame.select("file_path").distinct().count() == 3


def test_broadcast_model_unpickles_without_package_installed(spark):
    script = "import pickle, sys; sys.modules['nearmark'] = None; print(pickle.load(open(sys.argv[1], 'rb')).path)"
    broadcast = broadcast_model(spark, Folder("file:/data"))
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script, broadcast._path], text=True
        )
        == "/data\n"
    )
