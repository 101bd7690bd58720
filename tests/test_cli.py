"""Tests for the CLI commands and their exit codes."""

from pathlib import Path

import pytest

from gatekit import cli, registry
from gatekit.audit.run_log import record_run
from gatekit.loads.append import append_loads
from gatekit.schema import STORED_SCHEMA
from tests.support import (
    create_df,
    loaded,
    order,
    collect_tuples,
    values,
    write_landing,
    write_orders_csv,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def run(store):
    """Return a function that runs a CLI command against the store and returns its exit code."""
    return lambda command, *args: cli.main(
        [command, "--store", store.root, *map(str, args)]
    )


@pytest.mark.parametrize(
    ("row", "outcome", "status"),
    [
        (order(1), "success", 0),
        (order(1, email=""), "gate_failed", 0),
        (order(0), "tests_failed", 1),
    ],
)
def test_daily_job_fails_when_data_tests_fail(
    tmp_path, run, schema, capsys, row, outcome, status
):
    landing = write_landing(tmp_path / "landing", {1: [row]})
    assert (
        run("daily", landing, "--schema", schema, "--target-date", "2026-01-01")
        == status
    )
    assert outcome in capsys.readouterr().out


def test_missing_input_exits_with_code_one(tmp_path, run, caplog):
    assert run("daily", tmp_path / "absent", "--dry-run") == 0
    assert run("load-files", tmp_path / "absent.csv", "--dry-run") == 0
    assert run("full-replace", tmp_path / "absent") == 1
    assert run("build-models") == 1
    assert run("load-files", tmp_path / "absent.csv") == 1
    assert "absent.csv was not found" in caplog.text


def test_invalid_threshold_is_a_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("daily", "landing", "--threshold", "101")


def test_load_build_snapshot_and_export_end_to_end(
    spark, tmp_path, run, schema, capsys
):
    source = write_orders_csv(
        tmp_path / "a.csv", [order(0), order(77, order_date="2026-01-09")]
    )
    assert run("load-files", source) == 0
    assert run("build-models", "--schema", schema) == 0
    assert run("check-models", "--schema", schema) == 1
    for _ in range(2):
        assert run("snapshot", "--schema", schema, "--watch", "status", "discount") == 0
    assert values(spark.table(f"{schema}.order_history"), "order_id") == ["0", "77"]
    assert (
        "status, discount"
        in spark.catalog.getTable(f"{schema}.order_history").description
    )
    assert run("drop-models", "--schema", schema) == 0
    assert not spark.catalog.databaseExists(schema)

    assert run("export-table", "staging", tmp_path / "export") == 0
    assert spark.read.text(str(tmp_path / "export")).count() == 2
    capsys.readouterr()
    assert run("show", "staging", "--order-date", "2026-01-09") == 0
    assert capsys.readouterr().out.count("Kettle") == 1


def test_reports_are_built_from_store_without_modifying_input_tables(
    tmp_path, store, run, schema
):
    assert run("report") == 1
    landing = write_landing(
        tmp_path / "landing", {1: [order(7)], 2: [order(7, status="Shipped")]}
    )
    assert run("daily", landing, "--schema", schema) == 0
    versions = {name: store.table(name).version() for name in store.table_names()}
    assert [run("report", "--schema", schema) for _ in range(2)] == [0, 0]

    def read_report(name, *columns):
        return collect_tuples(store.table(f"reports/{name}").read(), *columns)

    report_columns = "status", "run_id", "run_success", "model_status", "tax_amount"
    assert read_report("orders", *report_columns) == [
        ("Shipped", "run-2", True, "Pending", 2.5)
    ]
    assert read_report("latest_orders", "status", "load_count") == [("Shipped", 2)]
    assert read_report("customer_dashboard", "order_count") == [(1,)]
    assert read_report("run_reconciliation", "verdict") == [("ok",)] * 2
    assert versions == {name: store.table(name).version() for name in versions}


def test_maintenance_commands(spark, store, run):
    store.staging.append(
        create_df(spark, [loaded(1, 2), loaded(2, 1), loaded(2, 1)], STORED_SCHEMA)
    )
    append_loads(
        store.warehouse, create_df(spark, [loaded(1, 1), loaded(1, 1)], STORED_SCHEMA)
    )
    record_run(store.audit, "run-2", "orders", 0, success=False)
    assert [run("dedupe-staging"), run("compact-warehouse"), run("roll-back")] == [
        0,
        0,
        0,
    ]
    assert collect_tuples(store.staging.read(), "order_id", "run_id") == [
        ("1", "run-1"),
        ("2", "run-1"),
    ]
    assert store.warehouse.read().count() == 1


def test_every_named_query_is_listed_and_documented(capsys):
    assert cli.main(["list-queries"]) == 0
    listing = capsys.readouterr().out
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in registry.get_all_queries().items():
        assert query.__doc__ and name in listing and f"`{name}`" in query_docs


def test_query_command_writes_result_to_parquet(spark, datasets, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(["query", "model_data_tests", datasets["sf0.001"], "--output", output])
        == 0
    )
    assert spark.read.parquet(output).count() == 6


def test_stream_command_processes_available_data_and_exits(datasets, tmp_path, capsys):
    assert cli.main(["stream", "run-health", datasets["sf0.001"], str(tmp_path)]) == 0
    assert "worst_score" in capsys.readouterr().out
