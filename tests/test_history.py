"""Test SCD Type 2 history across successive snapshots."""

from gatekit.history.snapshots import find_integrity_violations, take_snapshot
from gatekit.schema import STORED_SCHEMA
from gatekit.sources.files import path_from_uri
from gatekit.sources.table import FILE_COLUMN
from tests.support import at, create_df, loaded, collect_tuples, values


def snapshot(history_table, day, *orders, **options):
    take_snapshot(
        history_table,
        create_df(history_table.spark, orders, STORED_SCHEMA),
        at(day),
        **options,
    )


def test_only_status_changes_create_new_versions(table):
    snapshot(table, 1, loaded(1, 1), loaded(2, 1), loaded(3, 1), loaded(None, 1))
    for day in (2, 3):
        snapshot(
            table,
            day,
            loaded(1, 2, status=None),
            loaded(2, 2, unit_price="1"),
            loaded(4, 2),
        )
    assert collect_tuples(
        table.read(), "order_id", "valid_from", "valid_to", "status"
    ) == [
        ("1", at(1), at(2), "Pending"),
        ("1", at(2), None, None),
        ("2", at(1), None, "Pending"),
        ("3", at(1), None, "Pending"),
        ("4", at(2), None, "Pending"),
    ]
    assert find_integrity_violations(table.read()).isEmpty()
    assert "last snapshot 2026-01-03" in table.properties()["comment"]


def test_tracked_columns_are_configurable(table):
    for day, total in enumerate(["1", "1", "2"], 1):
        row = loaded(1, day, total_amount=total, status=f"Step {day}")
        snapshot(table, day, row, watched=["total_amount"])
    assert values(table.read(), "valid_from") == [at(1), at(3)]


def test_closed_versions_are_not_rewritten(table):
    snapshot(table, 1, loaded(1, 1), loaded(2, 1))
    snapshot(table, 2, loaded(1, 2, status="Shipped"), loaded(2, 1))
    closed_df = table.read(with_file=True).dropna(subset="valid_to")
    closed_files = set(map(path_from_uri, values(closed_df, FILE_COLUMN)))
    snapshot(table, 3, loaded(1, 3, status="Delivered"), loaded(2, 3, status="Shipped"))
    assert closed_files and closed_files <= table.data_files()
