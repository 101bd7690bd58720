"""Tests for the daily job with malformed input, changed input and interrupted runs (all synthetic)."""

import os
from datetime import date
from pathlib import Path

import pytest

from gatekit.errors import SchemaError
from gatekit.models.layer import CORE, TAX
from gatekit.plans.daily import run_daily
from gatekit.plans.strict_files import run_files
from gatekit.schema import HEADERS
from tests.support import order, collect_tuples, values, write_landing, write_orders_csv


@pytest.fixture
def daily(store, schema):
    return lambda source, **options: run_daily(
        store, str(source), model_schema=schema, **options
    )


@pytest.mark.parametrize("split_bytes", [8000, 2**27])
def test_unclosed_quote_quarantines_only_one_record(
    tmp_path, store, daily, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    path = Path(
        write_orders_csv(tmp_path / "export" / "a.csv", map(order, range(1, 901)))
    )
    lines = path.read_text().splitlines()
    lines[100] = lines[100].replace("Kettle", '"Kettle')
    path.write_text("\n".join(lines))
    reordered_headers = {
        **dict(reversed(HEADERS.items())),
        "note": "Note",
        "again": "Note",
    }
    remaining_orders = (order(n, note="a", again="b") for n in range(901, 1001))
    write_orders_csv(path.with_name("b.csv"), remaining_orders, reordered_headers)

    report_df = daily(path.parent)
    assert collect_tuples(report_df, "outcome", "total_rows", "staged_rows") == [
        ("success", 1000, 999)
    ]
    quarantined = collect_tuples(
        store.quarantine.read(), "quarantine_reason", "first_line", "record_text"
    )
    assert quarantined == [("broken_quoting", 101, lines[100])]


def test_malformed_records_fail_quality_gate_and_multiline_records_are_reported(
    tmp_path, store, daily
):
    product_names = ['a"b', 'a"b', '"Pen', "Kettle", 'TV 55"', "Kettle"]
    path = Path(write_orders_csv(tmp_path / "orders.csv", map(order, range(1, 7))))
    path.write_text(path.read_text().replace("Kettle", "{}").format(*product_names))
    assert collect_tuples(daily(path), "outcome", "total_rows", "clean_rows") == [
        ("gate_failed", 4, 2)
    ]
    assert collect_tuples(
        store.table("multiline_records").read(), "first_line", "last_line"
    ) == [(4, 6)]


@pytest.mark.parametrize("error", [SchemaError, FileNotFoundError])
def test_only_unreadable_batch_is_marked_failed(tmp_path, store, daily, error):
    folder = tmp_path / "landing"
    write_landing(folder, {1: [order(1)], 3: [order(3)]})
    with (folder / "manifest" / "deliveries.csv").open("a") as manifest:
        manifest.write("\n2,run-2,orders.csv,2026-01-02T01:00:00Z")
    if error is SchemaError:
        write_orders_csv(folder / "batch_id=2" / "a.csv", [])
        headers_without_id = {name: HEADERS[name] for name in list(HEADERS)[1:]}
        write_orders_csv(
            folder / "batch_id=2" / "b.csv", [order(2)], headers_without_id
        )
    with pytest.raises(error, match="batch_id=2"):
        daily(folder)
    assert collect_tuples(store.audit.read(), "run_id", "success") == [
        ("run-1", True),
        ("run-2", False),
    ]

    write_orders_csv(folder / "batch_id=2" / "b.csv", [order(2)])
    assert collect_tuples(daily(folder), "run_id", "core_rows") == [
        ("run-2-retry", 2),
        ("run-3", 3),
    ]


def test_quality_gate_failure_after_rebuild_is_audited_with_score(
    tmp_path, store, schema, daily
):
    run_files(store, [write_orders_csv(tmp_path / "first.csv", [order(1)])])
    store.models(schema).build(store.staging.read())
    report_df = daily(
        write_landing(tmp_path / "landing", {2: [order(2), order(3, email="")]})
    )
    assert collect_tuples(report_df, "outcome", "core_rows") == [("gate_failed", 1)]
    assert values(store.audit.read().where("run_id = 'run-2'"), "quality_score") == [50]


def test_ingests_only_new_and_modified_files(tmp_path, store, daily):
    folder = tmp_path / "export"
    for mtime, (file_name, order_id) in enumerate(
        [("a.csv", 1), ("a.csv", 2), ("b.csv", 3)], 1
    ):
        os.utime(
            write_orders_csv(folder / file_name, [order(order_id)]), (mtime, mtime)
        )
        os.utime(folder, (0, 0))
        assert values(daily(folder), "total_rows") == [1]
    assert daily(folder).isEmpty()
    assert values(store.warehouse.read(), "order_id") == ["1", "2", "3"]


@pytest.mark.parametrize(
    "earlier", [{}, {1: [order(1)]}], ids=["first run", "later run"]
)
def test_restart_rolls_back_models_and_reports(
    spark, tmp_path, store, schema, daily, monkeypatch, earlier
):
    landing = write_landing(
        tmp_path / "landing", {**earlier, 2: [order(900), order(8, email="")]}
    )
    daily(landing, target_date=date(2026, 1, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("gatekit.plans.daily._with_outcome", lambda *_: 1 / 0)
        daily(landing, threshold=50)

    daily(write_landing(tmp_path / "landing", {**earlier, 2: [order(9)]}))
    for model in (CORE, TAX):
        assert values(spark.table(f"{schema}.{model}"), "order_id") == [
            *map(str, earlier),
            "9",
        ]
    assert store.table("alerts").read().isEmpty() and store.quarantine.read().isEmpty()
    assert "run-2" not in values(store.table("column_profiles").read(), "run_id")


def test_incremental_run_adds_rows_staged_by_any_job_to_models(
    tmp_path, store, schema, daily
):
    batches = {1: [order(1)], 2: [order(3, status="Cancelled")]}
    landing = write_landing(tmp_path / "landing", batches)
    layer = store.models(schema)
    daily(landing, target_date=date(2026, 1, 1))
    files_before = {
        model: layer.table(model).data_files() for model in (CORE, TAX, "date_spine")
    }
    run_files(store, [write_orders_csv(tmp_path / "by-hand.csv", [order(2)])])
    daily(landing)
    assert all(
        files <= layer.table(model).data_files()
        for model, files in files_before.items()
    )
    assert values(layer.table(TAX).read(), "order_id") == ["1", "2", "3"]
    assert collect_tuples(layer.table("total_by_status").read()) == [
        ("Cancelled", 1),
        ("Pending", 2),
    ]
    assert collect_tuples(layer.table("status").read()) == [("Pending", 2)]
    assert layer.table(CORE).properties()["mark"] == 3


def test_keep_extra_propagates_columns_to_staging_warehouse_and_quarantine(
    tmp_path, store, daily
):
    headers = {**HEADERS, "coupon": "Coupon", "clash": "load_date"}
    for day, keep_extra in enumerate((False, True), 1):
        rows = [
            order(day, coupon="A", clash="x"),
            order(9, email="", coupon="B", clash=""),
        ]
        source = write_orders_csv(tmp_path / f"{day}.csv", rows, headers)
        daily(source, threshold=50, keep_extra=keep_extra)
    for table in (store.staging, store.warehouse):
        assert collect_tuples(table.read(), "coupon", "%6Coad_date") == [
            (None, None),
            ("A", "x"),
        ]
    assert collect_tuples(store.quarantine.read(), "order_id", "coupon") == [
        ("9", None),
        ("9", "B"),
    ]
