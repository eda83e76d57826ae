"""Tests for checkpoint cleanup in the shared folder."""

import pickle
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import cloudpickle

from nearmark import files
from nearmark.plans import builds
from nearmark.runtime import (
    Scratch,
    get_checkpoint_dirs,
    frees_scratch,
    pin,
    shared_folder,
)
from tests.brute_force import Tables
from tests.comparing import assert_same_rows
from tests.making import write_file
from tests.test_outputs import write_build_tables

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the checkpoints created during the test that still exist."""

    def list_checkpoints():
        return {
            f"file:{path}" for path in Path(shared_folder(spark).path).glob("rdd-*")
        }

    initial_checkpoints = list_checkpoints()
    return lambda: list_checkpoints() - initial_checkpoints


def test_scope_deletes_own_checkpoints_and_defers_result_dependencies_including_subqueries(
    spark, left_behind
):
    @frees_scratch
    def job(df):
        total_df = pin(pin(df.where("id > 0")).frame.selectExpr("sum(id)")).frame
        return spark.range(1).select(total_df.scalar())

    input_df = pin(spark.range(4)).frame
    with Scratch():
        result_df = job(input_df)
        assert len(left_behind()) == 2 and result_df.first()[0] == 6
    assert left_behind() == get_checkpoint_dirs(input_df) and input_df.count() == 4


def test_failure_deletes_only_current_thread_checkpoints(spark, left_behind):
    with pytest.raises(KeyboardInterrupt), Scratch(), ThreadPoolExecutor() as pool:
        pin(spark.range(2))
        other_thread_df = pool.submit(pin, spark.range(3)).result().frame
        raise KeyboardInterrupt
    assert (
        left_behind() == get_checkpoint_dirs(other_thread_df)
        and other_thread_df.count() == 3
    )


def test_pin_is_serializable_while_scope_is_open():
    with Scratch():
        assert pickle.loads(cloudpickle.dumps(pin)).__globals__["_OPEN"].stack == []


def test_text_build_and_file_conversion_delete_intermediate_checkpoints(
    spark, tmp_path, left_behind
):
    files.convert_file(
        spark,
        write_file(tmp_path / "words.txt", b"a 1 2\nb 3 4"),
        tmp_path / "words.fvecs",
    )
    assert not left_behind()
    tables = write_build_tables(tmp_path / "tables")
    result_df = builds.build_from_plain_text(spark, tables, tmp_path / "out")
    assert left_behind() == get_checkpoint_dirs(result_df)
    rdd_nodes = [
        line
        for line in result_df._jdf.queryExecution().analyzed().toString().splitlines()
        if "LogicalRDD" in line
    ]
    assert rdd_nodes and not any(
        "embedding" in line or "token" in line for line in rdd_nodes
    )
    assert_same_rows(result_df, Tables(tables).build_from_plain_text())
