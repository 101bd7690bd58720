"""End-to-end job tests, from CSV files to the audit log."""

from datetime import date

import pytest

from gatekit.errors import QualityGateError
from gatekit.plans.daily import run_daily
from gatekit.plans.full_replace import WAREHOUSE, get_job_store, run_full_replace
from gatekit.plans.strict_files import run_files
from gatekit.schema import HEADERS
from tests.support import order, collect_tuples, values, write_landing, write_orders_csv

# Synthetic batches: one exactly at the quality threshold, one below it, and one with a late order.
DELIVERIES = {
    1: [
        *map(order, (10, 11, 12, None)),
        order(10, status="Shipped"),
        order(13, email="nobody"),
    ],
    2: [order(20), order(21, status="{UNKNOWN}")],
    3: [order(11, status="Shipped"), order(5), order(30), order(None)],
}
EXPECTED_REPORT = [
    (1, "run-1", "tests_failed", 5, 4, 4, 4, 4, 2, 0),
    (2, "run-2", "gate_failed", 2, 1, 4, 4, 4, None, 1),
    (3, "run-3", "tests_failed", 4, 4, 7, 8, 5, 2, 0),
]
EXPECTED_STAGING_ROWS = [
    *[(None, "Pending")] * 2,
    *[
        ("10", "Pending"),
        ("11", "Shipped"),
        ("12", "Pending"),
        ("30", "Pending"),
        ("5", "Pending"),
    ],
]


class SimulatedFailure(Exception):
    """Simulates a cluster or storage failure."""


def crash(*args, **kwargs):
    raise SimulatedFailure


@pytest.fixture
def landing(tmp_path):
    return write_landing(tmp_path / "landing", DELIVERIES)


def test_processes_backlog_in_one_job(store, landing, schema):
    assert (
        collect_tuples(run_daily(store, landing, model_schema=schema))
        == EXPECTED_REPORT
    )
    assert (
        collect_tuples(store.staging.read(), "order_id", "status")
        == EXPECTED_STAGING_ROWS
    )
    assert collect_tuples(store.quarantine.read(), "batch_id", "order_id") == [
        (1, "13"),
        (2, "21"),
    ]
    assert values(store.table("alerts").read(), "resource_id") == [
        "etl.run.run-1",
        "etl.run.run-2",
    ]
    assert store.table("column_profiles").read().count() == 3 * len(HEADERS)

    assert run_daily(store, landing, model_schema=schema).isEmpty()
    assert collect_tuples(
        store.audit.read(), "run_id", "row_count", "invalid_rows"
    ) == [
        ("run-1", 0, 1),
        ("run-2", 1, 1),
        ("run-3", 0, 0),
    ]


def test_daily_runs_match_backlog_run(store, landing, schema):
    for day, expected in zip(DELIVERIES, EXPECTED_REPORT):
        report = run_daily(store, landing, date(2026, 1, day), model_schema=schema)
        assert collect_tuples(report) == [expected]
    assert (
        collect_tuples(store.staging.read(), "order_id", "status")
        == EXPECTED_STAGING_ROWS
    )


def test_loads_single_file_once_with_one_run_id(tmp_path, store, schema):
    source = write_orders_csv(
        tmp_path / "orders.csv", [order(1), order(2, discount="150")]
    )
    report = run_daily(store, source, threshold=50, model_schema=schema).first()
    assert (report.outcome, report.recorded_rows) == ("success", 1)
    assert run_daily(store, source, threshold=50, model_schema=schema).isEmpty()
    for table in (store.staging, store.warehouse, store.audit):
        assert values(table.read(), "run_id") == [report.run_id]


@pytest.mark.parametrize(
    "step",
    [
        "gatekit.plans.store.append_loads",
        "gatekit.models.layer.ModelLayer._follow_core",
    ],
)
def test_failed_job_is_audited_and_can_be_retried(
    store, landing, schema, monkeypatch, step
):
    run_daily(store, landing, date(2026, 1, 2), model_schema=schema)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(step, crash)
        run_daily(store, landing, model_schema=schema)
    failed_run_df = store.audit.read().where("run_id = 'run-3'")
    assert collect_tuples(failed_run_df, "success", "row_count", "quality_score") == [
        (False, 0, None)
    ]

    report = run_daily(store, landing, model_schema=schema)
    assert collect_tuples(report) == [(3, "run-3-retry", *EXPECTED_REPORT[2][2:])]
    assert (
        collect_tuples(store.staging.read(), "order_id", "status")
        == EXPECTED_STAGING_ROWS
    )
    assert (
        values(store.warehouse.read(), "run_id") == ["run-1"] * 4 + ["run-3-retry"] * 4
    )
    assert values(store.audit.read(), "run_id") == [
        "run-1",
        "run-2",
        "run-3",
        "run-3-retry",
    ]


def test_missing_source_fails_fast_and_is_audited(tmp_path, store):
    with pytest.raises(FileNotFoundError):
        run_daily(store, str(tmp_path / "absent"))
    assert collect_tuples(store.audit.read(), "success", "row_count") == [(False, 0)]
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["audit"]


def test_dry_run_skips_reads_and_writes(tmp_path, store):
    assert run_daily(store, str(tmp_path / "absent"), dry_run=True).isEmpty()
    assert run_files(store, [str(tmp_path / "absent.csv")], dry_run=True) is None
    assert not list(tmp_path.iterdir())


def test_validates_arguments_before_processing(store):
    with pytest.raises(ValueError, match="threshold"):
        run_files(store, ["orders.csv"], threshold=-1, dry_run=True)
    with pytest.raises(ValueError, match="at least one file"):
        run_files(store, [])


def test_loads_valid_files_before_reporting_failures(tmp_path, store):
    partial_headers = {
        name: HEADERS[name] for name in HEADERS if name not in ("email", "status")
    }
    paths = [
        write_orders_csv(tmp_path / "z.csv", [order(1), order(2)]),
        str(tmp_path / "absent.csv"),
        write_orders_csv(tmp_path / "narrow.csv", [order(3)], partial_headers),
        write_orders_csv(tmp_path / "poor.csv", [order(4), order(5, discount="ten")]),
        write_orders_csv(tmp_path / "a.csv", [order(2, status="Shipped")]),
    ]
    error_pattern = "absent.csv was not found.*narrow.csv lacks Email, Status.*poor.csv is only 50.0 %"
    with pytest.raises(QualityGateError, match=error_pattern):
        run_files(store, paths)
    staging_rows = collect_tuples(store.staging.read(), "order_id", "status")
    assert staging_rows == [("1", "Pending"), ("2", "Shipped")]
    assert values(store.warehouse.read(), "order_id") == ["1", "2", "2"]
    assert collect_tuples(store.audit.read(), "success", "row_count") == [
        (False, 1),
        (True, 1),
        (True, 2),
    ]
    assert values(store.table("file_quarantine").read(), "quarantine_reason") == [
        "bad_discount"
    ]
    assert values(store.table("coercion_warnings").read(), "column_name") == [
        "discount"
    ]


def test_file_load_failure_is_audited(tmp_path, store, monkeypatch):
    monkeypatch.setattr("gatekit.plans.store.upsert_batches", crash)
    with pytest.raises(SimulatedFailure):
        run_files(store, [write_orders_csv(tmp_path / "orders.csv", [order(1)])])
    assert collect_tuples(
        store.audit.read(), "success", "row_count", "invalid_rows"
    ) == [(False, 0, None)]


def test_full_replace_still_loads_quarantined_batch(tmp_path, store):
    landing = write_landing(tmp_path / "landing", {n: DELIVERIES[n] for n in (1, 2)})
    report = run_full_replace(store, landing)
    assert collect_tuples(report) == [
        (1, 5, 0, 0, 100.0, 0, 5),
        (2, 2, 1, 1, 50.0, 2, 2),
    ]
    assert values(store.table(WAREHOUSE).read(), "order_id") == ["20", "21"]
    assert values(get_job_store(store).quarantine.read(), "order_id") == ["20", "21"]


def test_full_replace_is_idempotent_and_does_not_write_daily_tables(tmp_path, store):
    landing = write_landing(tmp_path / "landing", {2: DELIVERIES[2]})
    run_full_replace(store, landing)
    paths_before = set((tmp_path / "store").rglob("*"))
    assert run_full_replace(store, landing).isEmpty()
    assert set((tmp_path / "store").rglob("*")) == paths_before
    assert {name.partition("/")[0] for name in store.table_names()} == {
        "full_replace",
        WAREHOUSE,
    }


def test_stored_report_includes_all_failed_files(tmp_path, store):
    partial_headers = {name: HEADERS[name] for name in HEADERS if name != "email"}
    paths = [
        write_orders_csv(tmp_path / f"{n:02}.csv", [order(n)], partial_headers)
        for n in range(25)
    ]
    with pytest.raises(QualityGateError, match=r"25 file\(s\).*file_reports"):
        run_files(store, paths)
    report_rows = collect_tuples(
        store.table("file_reports").read(), "file_name", "missing_columns"
    )
    assert report_rows == [(path, "Email") for path in paths]
