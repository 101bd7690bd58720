"""Tests for recording runs in the audit log."""

from decimal import Decimal

from gatekit.audit.run_log import record_run
from tests.support import at, create_df, collect_tuples

METRIC_COLUMNS = ("run_id", "row_count", "success", "quality_score", "invalid_rows")


def test_record_run_is_idempotent(table):
    assert record_run(table, "a", "orders", 2**40, quality_score=97.5, invalid_rows=3)
    assert record_run(table, "a", "orders", 0, success=False)
    assert record_run(table, "b", "orders", 0, success=False)
    assert collect_tuples(table.read(), *METRIC_COLUMNS) == [
        ("a", 2**40, True, Decimal("97.5"), 3),
        ("b", 0, False, None, None),
    ]


def test_schema_evolution_adds_quality_columns_to_legacy_log(spark, table):
    legacy_schema = "run_id string, table_name string, row_count int, success boolean"
    table.append(
        create_df(
            spark,
            [("a", "orders", 5, True, at(1))],
            f"{legacy_schema}, recorded_at timestamp",
        )
    )
    files_before = table.data_files()
    assert record_run(table, "b", "orders", 8, quality_score=80.0, invalid_rows=2)
    assert collect_tuples(table.read(), *METRIC_COLUMNS) == [
        ("a", 5, True, None, None),
        ("b", 8, True, Decimal("80.0"), 2),
    ]
    assert files_before < table.data_files()


def test_audit_write_failure_is_logged_not_raised(tmp_path, table, caplog):
    (tmp_path / "table").write_text("a file where the folder should be")
    assert not record_run(table, "a", "orders", 1)
    assert "Could not record" in caplog.text
