"""Tests for versioned tables, key-based upserts and deletes, and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatekit.errors import SchemaError
from gatekit.operators.merge import delete_keys, merge_keep_last, upsert_by_keys
from gatekit.sources import files
from gatekit.sources.scratch import CHECKPOINT_DIR, materialize, staged_copy
from gatekit.sources.table import Table
from tests.support import with_task_failure, create_df, collect_tuples, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, "key string, value int")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    assert table.read_or_empty("key string").collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.append(rows(("a", 1)), comment="before")
    with pytest.raises(Exception, match="lost task"):
        write(
            table,
            rows(("b", 2)).union(with_task_failure(table.read())),
            comment="after",
        )
    assert collect_tuples(table.read()) == [("a", 1)]
    assert table.properties() == {"comment": "before"}


def test_reads_use_snapshot_isolation(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    snapshot_files = table.data_files()
    table.replace(snapshot_df.union(rows(("b", 2))))
    assert values(snapshot_df, "key") == ["a"]
    assert values(table.read(), "key") == ["a", "b"]
    assert set(table.unused_files()) == snapshot_files


def test_adding_column_does_not_rewrite_existing_files(spark, table, rows):
    table.append(rows(("a", 1)))
    files_before = table.data_files()
    table.append(create_df(spark, [("b", "x")], "key string, note string"))
    assert collect_tuples(table.read()) == [("a", 1, None), ("b", None, "x")]
    assert files_before < table.data_files()


def test_append_rejects_column_type_change(spark, table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(SchemaError, match="value is stored as int"):
        table.append(create_df(spark, [("b", "2")], "key string, value string"))


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_upsert_and_delete_rewrite_only_affected_files(
    spark, tmp_path, rows, partition_by
):
    table = Table(spark, str(tmp_path / "a table, 100% é"), partition_by)
    table.append(rows(("old", 1)))
    unaffected_files = table.data_files()
    table.append(rows(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    updates_df = rows(("a", 5), (None, 6))
    assert upsert_by_keys(table, updates_df.select("key"), updates_df) == 2
    assert delete_keys(table, rows(("b", 0)).select("key")) == 1
    assert collect_tuples(table.read()) == [(None, 4), (None, 6), ("a", 5), ("old", 1)]
    assert unaffected_files <= table.data_files()


def test_delete_prunes_partitions_outside_key_range(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), partition_by=["value"])
    table.append(rows(("a", 1), ("b", 2)))
    for path in tmp_path.glob("data/*/value=1/*.parquet"):
        path.write_text("made unreadable for the test")
    assert delete_keys(table, rows(("b", 2)).select("value")) == 1


def test_file_path_checksum_collision_does_not_lose_rows(table, rows, monkeypatch):
    monkeypatch.setattr("zlib.crc32", lambda path: 0)
    monkeypatch.setattr(F, "crc32", lambda path: F.lit(0))
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    assert upsert_by_keys(table, rows(("a", 0)).select("key"), rows(("a", 3))) == 1
    assert collect_tuples(table.read()) == [("a", 3), ("b", 2)]


def test_rewrite_rejects_stale_files(table, rows):
    table.append(rows(("a", 1)))
    stale_files = table.data_files()
    table.replace(rows(("b", 2)))
    with pytest.raises(FileExistsError):
        table.rewrite(stale_files, rows(("a", 3)))


def test_merge_result_is_independent_of_arrival_order(table, rows):
    for batch_df in [
        rows(("a", 2), (None, 1)),
        rows(("a", 1), (None, 3)),
        rows(("a", 2)),
    ]:
        merge_keep_last(table, batch_df, ["key"], ["value"])
    assert collect_tuples(table.read()) == [(None, 3), ("a", 2)]


def test_delete_and_drop_preserve_external_files(spark, tmp_path, table, rows):
    source = str(tmp_path / "source")
    rows(("a", 1), ("b", 2)).write.parquet(source)
    table.adopt(spark.read.parquet(source))
    delete_keys(table, rows(("a", 0)).select("key"))
    assert values(table.read(), "key") == ["b"]
    table.drop()
    assert not table.exists()
    assert values(spark.read.parquet(source), "key") == ["a", "b"]


def test_atomic_write_does_not_overwrite_existing_version(spark, tmp_path):
    path = str(tmp_path / "version.json")
    files.write_text_atomically(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, path, "second")
    assert Path(path).read_text() == "first"


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(("a", 1)), "example")
    assert collect_tuples(materialized_df) == [("a", 1)]
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in uri for uri in materialized_df.inputFiles()
    )


def test_materialize_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        "gatekit.sources.scratch.CHECKPOINT_DIR", "spark.gatekit.neverSet"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        materialize(spark.range(1), "example")


def test_staged_copy_is_deleted_on_error(rows):
    with pytest.raises(ZeroDivisionError), staged_copy(
        rows(("a", 1)), "example"
    ) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.exists()
        raise ZeroDivisionError
    assert not staging_dir.exists()
