"""Check which stored data each job step scans, and that shared scans do not change results."""

from datetime import date
from pathlib import Path

import pytest

from gatekit.ingest.landing import LandingZone
from gatekit.loads.append import append_loads
from gatekit.models.layer import CORE
from gatekit.plans.daily import run_daily
from gatekit.plans.reports import write_reports
from gatekit.plans.resumable import attempt_report, simulate_crash_and_restart
from gatekit.quality.gate import QualityGate
from gatekit.schema import BATCH_SCHEMA, FEED_SCHEMA, HEADERS, STORED_SCHEMA
from gatekit.sources.table import Table
from tests.support import (
    at,
    create_df,
    loaded,
    order,
    collect_tuples,
    write_landing,
    write_orders_csv,
)

# Synthetic test data: null, duplicate and non-standard IDs, null and blank strings, a multiline
# record, high IDs in invalid rows and in a low-quality batch, and an empty batch.
EDGE_CASE_DELIVERIES = {
    1: [
        *map(order, (None, None, -7, -7, "A1")),
        order(-9, status="Cancelled", customer_name="Two\nLines"),
        order(500, status=None),
    ],
    2: [
        order(900),
        order(901, email=" "),
        order(902, email=" "),
        order(903, email=None),
    ],
    3: [],
    4: [*map(order, (-8, -3, "007", None))],
}


@pytest.fixture
def odd_landing(tmp_path):
    """Write the edge-case batches, appending a record with malformed quoting to the first."""
    landing_dir = write_landing(tmp_path / "landing", EDGE_CASE_DELIVERIES)
    with Path(landing_dir, "batch_id=1", "orders.csv").open("a") as csv_file:
        csv_file.write('77,bro"ken\n')
    return landing_dir


@pytest.fixture
def sources(monkeypatch):
    """Record the input files of each table's latest write, keyed by table name."""
    input_files, original_write = {}, Table._write

    def spy_write(table, base, df):
        input_files[Path(table.root).name] = df.inputFiles()
        return original_write(table, base, df)

    monkeypatch.setattr(Table, "_write", spy_write)
    return input_files


def test_listing_malformed_and_multiline_records_avoids_full_scan(spark, odd_landing):
    ingested = LandingZone(spark, odd_landing).read(list(EDGE_CASE_DELIVERIES))
    malformed_df = ingested.damaged()
    multiline_df = ingested.multiline()
    assert collect_tuples(malformed_df, "batch_id", "first_line", "record_text") == [
        (1, 10, '77,bro"ken')
    ]
    assert collect_tuples(multiline_df, "batch_id", "first_line", "last_line") == [
        (1, 7, 8)
    ]
    assert not {*malformed_df.inputFiles(), *multiline_df.inputFiles()} & {
        *ingested.records.inputFiles()
    }


def test_multiline_header_passes_schema_validation(spark, tmp_path):
    headers = {**HEADERS, "note": "Long\nNote"}
    landing = LandingZone(
        spark, write_orders_csv(tmp_path / "a.csv", [order(1, note="")], headers)
    )
    assert collect_tuples(landing.feed(landing.batches()), "order_id") == [("1",)]


@pytest.mark.parametrize("days", [[4], [1, 4]], ids=["new store", "filled store"])
def test_daily_counts_require_no_extra_scan(store, schema, odd_landing, sources, days):
    runs = []
    for day in days:
        report_df = run_daily(
            store, odd_landing, date(2026, 1, day), 50, model_schema=schema
        )
        runs += collect_tuples(
            report_df, "batch_id", "total_rows", "clean_rows", "core_rows"
        )
    assert runs == [(1, 6, 4, 4), (2, 4, 1, 4), (3, 0, 0, 4), (4, 4, 4, 6)]
    assert store.models(schema).table(CORE).properties()["mark"] == 7
    assert collect_tuples(store.table("status_counts").read()) == [
        (1, "run-1", "Pending", 3),
        (2, "run-2", "Pending", 4),
        (4, "run-4", "Pending", 4),
    ]
    assert collect_tuples(store.table("rule_breakdowns").read()) == [
        (1, "run-1", "broken_quoting", 1, 1),
        (1, "run-1", "invalid_status", 1, 1),
        (2, "run-2", "bad_email", 1, 0),
        (2, "run-2", "null_or_empty:Email", 3, 2),
    ]
    for table in ("status_counts", "rule_breakdowns"):
        assert not set(sources[table]) & set(sources["quarantine"])


def test_order_report_is_built_from_materialised_latest_orders(spark, store, sources):
    rows = [
        *(loaded(1, day) for day in (1, 2, 2)),
        *(
            loaded(2, 1, status=status)
            for status in ("Shipped", "Delivered", "Pending")
        ),
        *(loaded(3, 1, status=status) for status in ("", None, "Pending")),
        loaded(4, 1),
        loaded(4, 1, run_id="run-9", status="Shipped"),
        loaded(5, 1),
        loaded(5, 1, customer_name=None, status="Shipped"),
        loaded("", 1),
        loaded(None, 1),
    ]
    append_loads(store.warehouse, create_df(spark, rows, STORED_SCHEMA))
    reports = write_reports(store)
    assert collect_tuples(reports["orders"], "order_id", "status", "run_id") == [
        ("", "Pending", "run-1"),
        ("1", "Pending", "run-2"),
        ("2", "Delivered", "run-1"),
        ("3", None, "run-1"),
        ("4", "Shipped", "run-9"),
        ("5", "Shipped", "run-1"),
    ]
    load_counts = dict(
        collect_tuples(reports["latest_orders"], "order_id", "load_count")
    )
    assert load_counts == {"": 1, "1": 2, "2": 1, "3": 1, "4": 2, "5": 1}
    assert not set(sources["orders"]) & set(store.warehouse.read().inputFiles())


@pytest.mark.parametrize(
    "earlier, copied", [(40, True), (2, False)], ids=["small", "large"]
)
def test_only_small_loads_are_materialised_separately_from_checked_rows(
    spark, store, sources, earlier, copied
):
    # Synthetic data: the interrupted batch has null, empty and duplicate IDs and an invalid row.
    interrupted_rows = [order(n, status="Shipped") for n in (1, 1, None, None, "", 99)]
    batches = {
        1: [*map(order, range(1, earlier + 1)), order(None)],
        2: [*interrupted_rows, order(2, email=None)],
        3: [],
    }
    rows = [{**row, "batch_id": n} for n, orders in batches.items() for row in orders]
    gate = QualityGate.apply(
        create_df(
            spark, [(n, f"run-{n}", "orders.csv", at(n)) for n in batches], BATCH_SCHEMA
        ),
        create_df(
            spark, [{**row, "row_id": n} for n, row in enumerate(rows)], FEED_SCHEMA
        ),
    )
    simulate_crash_and_restart(store, gate)
    assert collect_tuples(attempt_report(store)) == [
        (1, 1, "run-1", True, earlier + 1, earlier, earlier + 1),
        (2, 1, "run-2", False, 0, 0, 0),
        (2, 2, "run-2-retry", True, 4, 4, 4),
        (3, 1, "run-3", False, 0, 0, 0),
    ]
    expected = [(order_id, "Shipped", at(2)) for order_id in (None, "", "1", "99")]
    for table in (store.staging, store.warehouse):
        retried_df = table.read().where("run_id = 'run-2-retry'")
        assert collect_tuples(retried_df, "order_id", "status", "loaded_at") == expected
    for table in ("staging", "warehouse"):
        assert set(sources[table]).isdisjoint(gate.checked.inputFiles()) == copied
