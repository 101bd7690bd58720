"""Tests for the files that upserts and snapshots rewrite, and for cleanup of superseded rows."""

from collections import defaultdict
from pathlib import Path

import pytest

from gatekit.history.snapshots import find_integrity_violations, take_snapshot
from gatekit.loads import queries
from gatekit.loads.expected_sql import WAREHOUSE_KEYED_UPSERT
from gatekit.loads.upsert import upsert
from gatekit.operators.merge import Keys
from gatekit.plans.cleanup import RECLAIMABLE, clean_up
from gatekit.schema import STORED_SCHEMA
from gatekit.sources.scratch import materialize, scratch_scope
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    loaded,
    collect_tuples,
    values,
)

EDGE_CASE_IDS = [" 7", "007", "A7", "{MISSING}"]
ALL_IDS = [*range(1, 16_001), *EDGE_CASE_IDS]


@pytest.fixture
def orders(spark):
    def create_orders(ids, day):
        return create_df(
            spark, [loaded(n, day, status=f"Step {day}") for n in ids], STORED_SCHEMA
        )

    return create_orders


@pytest.fixture
def many_files(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def recent_ids(day):
    return [*range(15_800 + 20 * day, 16_000 + 20 * day), *EDGE_CASE_IDS]


def test_repeated_upserts_of_recent_ids_rewrite_few_files(table, orders, many_files):
    upsert(table, orders(ALL_IDS, 1))
    for day in range(2, 12):
        files_before = table.data_files()
        upsert(table, orders(recent_ids(day), day))
        assert len(files_before) == 32 and len(files_before - table.data_files()) <= 3
    assert table.read().count() == len(
        set(ALL_IDS).union(*map(recent_ids, range(2, 12)))
    )


def test_snapshots_of_recent_changes_rewrite_few_files(table, orders, many_files):
    take_snapshot(table, orders(ALL_IDS, 1), at(1))
    for day in (2, 3, 4):
        files_before = table.data_files()
        take_snapshot(table, orders(recent_ids(day), day), at(day))
        assert len(files_before) >= 32 and len(files_before - table.data_files()) <= 3
    assert find_integrity_violations(table.read()).isEmpty()


def test_edge_case_ids_do_not_widen_key_range_filter(orders):
    range_filter = Keys(
        orders([15_990, 15_991, *EDGE_CASE_IDS], 1).select("order_id")
    ).nearby()
    assert orders(ALL_IDS, 1).where(range_filter).count() == 2 + len(EDGE_CASE_IDS)


def test_upsert_report_detects_missing_write(spark, datasets, monkeypatch):
    monkeypatch.setattr(queries, "upsert", lambda table, batch: 0)
    report = queries.warehouse_keyed_upsert(spark, datasets["sf0.001"])
    with pytest.raises(AssertionError):
        assert_matches_sql(report, datasets["sf0.001"], WAREHOUSE_KEYED_UPSERT)


def test_cleanup_retains_only_active_files(store, schema, orders, many_files):
    for day in range(1, 6):
        upsert(store.staging, orders(range(100 - 100 // day, 100 + day), day))
    rows = collect_tuples(store.staging.read())
    active_files = store.staging.data_files()
    first_run, second_run = (clean_up(store, schema).first() for _ in range(2))
    assert first_run.freed_bytes > 0 == second_run.freed_bytes
    assert (first_run.rows_before, first_run.rows_after, first_run.stored_rows) == (
        len(rows),
    ) * 3

    root = Path(store.root, "staging")
    assert {f"file://{path}" for path in root.rglob("*.parquet")} == active_files
    assert len(list(root.glob("versions/*.json"))) == 1
    assert (
        collect_tuples(store.table("staging").read())
        == collect_tuples(store.staging.read())
        == rows
    )


def test_cleanup_reports_but_retains_files_from_other_writers(
    spark, tmp_path, store, orders, monkeypatch
):
    orders([1], 1).write.parquet(str(tmp_path / "source"))
    store.staging.adopt(spark.read.parquet(str(tmp_path / "source")))
    for day in (2, 3):
        upsert(store.staging, orders([1], day))
    unused_files = store.staging.unused_files()
    paths_before = set(tmp_path.rglob("*"))
    monkeypatch.setattr("gatekit.sources.table._made_here", defaultdict(list))
    report = clean_up(store).first()
    assert (report.rows_after, report.stored_rows, report.freed_bytes) == (1, 2, 0)
    file_sizes = values(store.table(RECLAIMABLE).read(), "length")
    assert (len(file_sizes), sum(file_sizes)) == (
        len(unused_files),
        report.reclaimable_bytes,
    )
    assert paths_before <= set(tmp_path.rglob("*"))


def test_scratch_scope_deletes_only_its_own_data(spark):
    outer_df = materialize(spark.range(1), "outer")
    with scratch_scope(spark):
        inner_files = materialize(spark.range(1), "inner").inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in inner_files)
    assert values(outer_df, "id") == [0]
