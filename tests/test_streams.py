"""Streams that stop and resume, while more files arrive, end with the result of the whole table."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nearmark.plans import ground_truth_sql
from nearmark.sinks.tables import VersionedTable
from nearmark.streaming import downloads, final_state_sql, intake, neighbors
from tests.comparing import assert_matches_sql
from tests.making import make_arrow_table, write_tables

pytestmark = pytest.mark.usefixtures("interpreted")

STREAM_CASES = [
    (intake.stream_ingest_vectors, "base_vectors", final_state_sql.INGESTED_COUNTS),
    (intake.stream_daily_intake, "base_vectors", final_state_sql.DAILY_INTAKE),
    (neighbors.stream_ground_truth, "base_vectors", ground_truth_sql.EXACT_NEIGHBORS),
    (neighbors.stream_merge_topk, "shard_hits", final_state_sql.MERGED_LISTS),
    (downloads.stream_download_check, "file_blocks", final_state_sql.DOWNLOAD_PROGRESS),
]


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_stream_resumes_without_losing_or_repeating_rows(
    spark, tables, tmp_path, monkeypatch, job, source, sql
):
    growing = tmp_path / "tables"
    output = tmp_path / "out"
    shutil.copytree(tables, growing, ignore=shutil.ignore_patterns(f"{source}.parquet"))
    rows = pq.read_table(Path(tables) / f"{source}.parquet")
    arrivals = growing / f"{source}.parquet"
    arrivals.mkdir()
    pq.write_table(rows[1::2], arrivals / "first.parquet")

    upsert = VersionedTable.upsert

    def stop_before_the_batch_is_recorded(table, *args):
        upsert(table, *args)
        raise RuntimeError("stopped")

    if job is intake.stream_ingest_vectors:
        job(spark, growing, output)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedTable, "upsert", stop_before_the_batch_is_recorded)
            job(spark, growing, output)

    pq.write_table(
        rows.take([row for row in range(len(rows)) if row % 4 != 1]),
        arrivals / "late and repeated.parquet",
    )
    assert_matches_sql(job(spark, growing, output), tables, sql, tolerance=1e-9)


def test_single_file_is_streamed_in_several_batches_and_stored_unchanged(
    spark, tables, tmp_path
):
    intake.stream_ingest_vectors(spark, tables, tmp_path)
    assert len(list((tmp_path / "_checkpoint/commits").glob("[0-9]*"))) > 1
    written = spark.read.parquet(str(tmp_path / "vectors"))
    quarantine = written.where("area = 'quarantine'")
    assert {"unknown_dataset", "null_vector", "nan"} <= {
        row.reason for row in quarantine.select("reason").collect()
    }
    unchanged = (
        "SELECT DISTINCT dataset, vec_id, embedding, written_at FROM base_vectors"
    )
    assert_matches_sql(written.drop("reason", "area"), tables, unchanged)


def test_a_batch_writes_only_the_lists_that_it_changes(spark, tmp_path):
    ends = [("line", 0, [0.0]), ("line", 1, [100.0])]
    fixed = write_tables(
        tmp_path / "fixed", vector_sets=[("line", 1, "float32")], query_vectors=ends
    )
    shutil.copytree(
        fixed,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns("base_vectors.parquet"),
    )
    (arrivals := tmp_path / "tables/base_vectors.parquet").mkdir()
    for number, rows in enumerate(
        ([("line", 0, [5.0]), ("line", 1, [95.0])], [("line", 2, [99.0])])
    ):
        pq.write_table(
            make_arrow_table("base_vectors", rows), arrivals / f"{number}.parquet"
        )
        neighbors.stream_ground_truth(spark, tmp_path / "tables", tmp_path / "out", k=1)
    changes = VersionedTable(spark, tmp_path / "out/ground_truth").versions()[-1].folder
    assert [
        (row.query_id, row.neighbor_ids)
        for row in spark.read.parquet(changes.uri).collect()
    ] == [(1, [2])]
