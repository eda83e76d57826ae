import pytest

from nearmark.sinks import tables
from nearmark.sinks.tables import VersionedTable
from tests.comparing import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "table", "key int, value int", ["key"])


def row(spark, key, value):
    return spark.sql(f"SELECT {key} AS key, int({value}) AS value")


def test_read_returns_latest_row_per_key_across_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_SNAPSHOT", 2)
    assert table.read().isEmpty()
    for value, key in enumerate([1, 2, 1, 2, 3]):
        table.upsert(row(spark, key, value))
    assert [version.number for version in table.versions()] == [3, 4]
    assert_same_rows(table.read(), [(1, 2), (2, 3), (3, 4)])


def test_upsert_is_idempotent_per_version_and_ignores_uncommitted_writes(spark, table):
    table.upsert(row(spark, 1, 0), 0)
    row(spark, 1, -1).write.parquet((table.folder / "000000000001-changes-stopped").uri)
    assert_same_rows(table.read(), [(1, 0)])
    table.upsert(row(spark, 1, 1), 1)
    table.upsert(row(spark, 1, 2), 1)
    assert_same_rows(table.read(), [(1, 1)])
