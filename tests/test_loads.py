"""Test how loads and repairs modify stored tables, including on reruns and failures."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gatekit.errors import SchemaError
from gatekit.loads import staging
from gatekit.loads.append import append_loads, compact_retries, warehouse_table
from gatekit.loads.evolving import append_files
from gatekit.loads.upsert import new_run_id, add_load_metadata, upsert, upsert_batches
from gatekit.schema import FILE_SCHEMA, HEADERS, RECORD_SCHEMA, STORED_SCHEMA
from gatekit.sources.scratch import scratch_folder
from gatekit.sources.table import Table
from gatekit.warehouse.current import create_latest_view
from tests.support import (
    at,
    with_task_failure,
    create_df,
    loaded,
    order,
    collect_tuples,
    values,
)


@pytest.fixture
def stored(spark):
    return lambda *rows: create_df(spark, rows, STORED_SCHEMA)


@pytest.fixture
def warehouse(spark, tmp_path):
    return warehouse_table(spark, str(tmp_path / "warehouse"))


def get_partition_files(warehouse, day):
    return {
        path
        for path in warehouse.data_files()
        if f"load_date=2026-01-{day:02}/" in path
    }


def test_all_rows_in_a_run_share_load_metadata(spark):
    run_id = new_run_id()
    df = create_df(spark, [order(1), order(2)])
    ((actual_run_id, _),) = set(
        collect_tuples(add_load_metadata(df, run_id), "run_id", "loaded_at")
    )
    assert actual_run_id == run_id != new_run_id()
    assert values(add_load_metadata(df, run_id, at(2)), "loaded_at") == [at(2), at(2)]


def test_repeated_upsert_duplicates_only_null_key_rows(table, stored):
    assert upsert(table, stored(loaded(1, 1), loaded(1, 1), loaded(2, 1))) == 0
    batch_df = stored(loaded(1, 2), loaded(3, 2), loaded(None, 2))
    assert [upsert(table, batch_df), upsert(table, batch_df)] == [2, 2]
    assert collect_tuples(table.read(), "order_id", "run_id") == [
        *[(None, "run-2")] * 2,
        *[("1", "run-2"), ("2", "run-1"), ("3", "run-2")],
    ]


def test_append_mode_preserves_existing_rows(table, stored):
    for day in (1, 2):
        assert upsert(table, stored(loaded(1, day)), append_only=True) == 0
    assert values(table.read(), "run_id") == ["run-1", "run-2"]


def test_multi_batch_upsert_matches_sequential_upserts(spark, tmp_path, table):
    ids_by_batch = {1: [1, 2, None], 2: [2, 3], 3: [1, None]}
    rows = [
        loaded(n, day, batch_id=day) for day, ids in ids_by_batch.items() for n in ids
    ]
    accepted_df = create_df(spark, rows, f"batch_id bigint, {STORED_SCHEMA}")
    sequential_table = Table(spark, str(tmp_path / "in-turn"))
    for batch_id in ids_by_batch:
        upsert_batches(
            sequential_table, accepted_df.where(accepted_df.batch_id == batch_id)
        )
    upsert_batches(table, accepted_df)
    assert collect_tuples(table.read()) == collect_tuples(sequential_table.read())


@pytest.mark.parametrize("load", [upsert, append_loads])
def test_empty_input_skips_write(tmp_path, warehouse, stored, load):
    load(warehouse, None)
    load(warehouse, stored())
    assert not list(tmp_path.iterdir())


def test_upsert_rejects_batch_missing_key_column(table, stored):
    with pytest.raises(SchemaError, match="order_id"):
        upsert(table, stored(loaded(1, 1)).drop("order_id"))


def test_failed_upsert_preserves_rows_and_cleans_up_scratch_files(
    spark, table, stored, monkeypatch
):
    upsert(table, stored(loaded(1, 1)))
    scratch_dir = Path(scratch_folder(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    original_rewrite = table.rewrite
    monkeypatch.setattr(
        table,
        "rewrite",
        lambda files, df: original_rewrite(files, with_task_failure(df)),
    )
    with pytest.raises(Exception, match="lost task"):
        upsert(table, stored(loaded(1, 2)))
    assert values(table.read(), "run_id") == ["run-1"]
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize("days", [2, 15])
def test_warehouse_is_partitioned_by_day_and_clustered(warehouse, stored, days):
    rows = [loaded(999 - n, 1 + n % days, run_id=f"run-{n % 7}") for n in range(300)]
    append_loads(warehouse, stored(*rows))
    assert all(get_partition_files(warehouse, day) for day in range(1, days + 1))
    for path in warehouse.data_files():
        file_rows = pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        keys = [(row["run_id"], row["order_id"]) for row in file_rows]
        assert keys == sorted(keys)


def test_existing_warehouse_keeps_its_partition_layout(spark, table, stored):
    append_loads(table, stored(loaded(1, 1)))
    append_loads(warehouse_table(spark, table.root), stored(loaded(1, 2)))
    assert values(table.read(), "load_date") == [date(2026, 1, 1), date(2026, 1, 2)]
    assert not get_partition_files(table, 2)


def test_latest_orders_are_exposed_as_sql_view(spark, warehouse, stored):
    append_loads(
        warehouse, stored(loaded(1, 1), loaded(1, 2, status=None), loaded(None, 2))
    )
    create_latest_view(warehouse.read(), "current_state")
    assert collect_tuples(
        spark.sql("SELECT status, load_count FROM current_state")
    ) == [(None, 2)]


def test_compaction_rewrites_only_partitions_with_duplicates(warehouse, stored):
    retries = [
        loaded(2, 2, loaded_at=at(2, 5)),
        loaded(2, 2, loaded_at=at(3)),
        loaded(None, 2),
    ]
    append_loads(
        warehouse, stored(loaded(1, 1), loaded(2, 2), loaded(None, 2), *retries)
    )
    first_day_files = get_partition_files(warehouse, 1)
    assert [row[1:] for row in collect_tuples(compact_retries(warehouse))] == [
        (1, 1, 0),
        (4, 2, 1),
        (1, 0, 1),
    ]
    expected = [(None, at(2)), ("1", at(1)), ("2", at(2))]
    assert collect_tuples(warehouse.read(), "order_id", "loaded_at") == expected
    assert get_partition_files(warehouse, 1) == first_day_files

    compacted_files = warehouse.data_files()
    assert values(compact_retries(warehouse), "runs_affected") == [0, 0]
    assert warehouse.data_files() == compacted_files


def test_rollback_is_idempotent(spark, table, stored):
    history_df = stored(
        loaded(1, 1), loaded(1, 2), loaded(1, 3), loaded(2, 3), loaded(3, 1)
    )
    table.append(
        stored(loaded(1, 3), loaded(2, 3), loaded(3, 3), order(3), loaded(None, 3))
    )
    failed_runs_df = create_df(spark, [("run-3",)], "run_id string")
    for restored_ids in (["1"], []):
        assert (
            values(staging.roll_back(table, history_df, failed_runs_df), "order_id")
            == restored_ids
        )
        assert collect_tuples(table.read(), "order_id", "run_id") == [
            ("1", "run-2"),
            ("3", None),
        ]


def test_rejected_rows_preserve_raw_values(spark, tmp_path, table):
    rejects = Table(spark, str(tmp_path / "rejects"))
    staging.enforce_types(
        create_df(spark, [order(1), order(2, quantity="two")]), table, rejects
    )
    assert collect_tuples(table.read(), "quantity", "order_date") == [
        (2, date(2026, 1, 3))
    ]
    assert collect_tuples(rejects.read(), "quantity", "reject_reason") == [
        ("two", "bad_quantity")
    ]


def test_files_with_different_schemas_are_merged_in_one_write(spark, table):
    header = ",".join(HEADERS.values())
    records = [(n, 0, f"{header},Note.{n}") for n in range(12)]
    records += [(n, 1, "," * len(HEADERS) + "filled") for n in range(12)]
    files_df = create_df(spark, [{"file_id": n} for n in range(12)], FILE_SCHEMA)
    report_df = append_files(table, files_df, create_df(spark, records, RECORD_SCHEMA))
    assert (
        values(report_df.where("column_name LIKE 'note.%'"), "filled_rows") == [1] * 12
    )
    assert table.version() == 1


def test_schema_evolution_adds_column_without_rewriting_files(spark, table):
    def ingest_file(file_id, **extra_fields):
        fields = {
            **dict(zip(HEADERS.values(), order(file_id).values())),
            **extra_fields,
        }
        records = [
            (file_id, 0, ",".join(fields)),
            (file_id, 1, ",".join(fields.values())),
        ]
        files_df = create_df(spark, [{"file_id": file_id}], FILE_SCHEMA)
        append_files(table, files_df, create_df(spark, records, RECORD_SCHEMA))

    ingest_file(1)
    files_before = table.data_files()
    ingest_file(2, Coupon="SPRING")
    assert collect_tuples(table.read(), "orderid", "coupon") == [
        ("1", None),
        ("2", "SPRING"),
    ]
    assert files_before < table.data_files()
