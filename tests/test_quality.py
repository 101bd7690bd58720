"""Tests for row validation rules, the quality gate and quarantine on small batches."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatekit.ingest.feed import status_counts
from gatekit.quality.column_tests import run_column_tests
from gatekit.quality.gate import quality_report
from gatekit.quality.quarantine import quarantine_table, split
from gatekit.quality.rules import ORDER_RULES, Rule, with_reasons
from gatekit.schema import COLUMN_TEST_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import create_df, order, collect_tuples, values

# Synthetic field overrides, each paired with its expected failure reasons.
VALIDATION_CASES = [
    ({}, None),
    ({"customer_name": "{MISSING}"}, "placeholder:CustomerName"),
    ({"customer_name": "\t"}, "null_or_empty:CustomerName"),
    ({"email": "nobody"}, "bad_email"),
    ({"email": ""}, "null_or_empty:Email"),
    ({"email": None}, "null_or_empty:Email; bad_email"),
    ({"status": "{UNKNOWN}"}, "placeholder:Status; Unknown Status"),
    ({"status": "shipped"}, "invalid_status"),
    ({"unit_price": "-5"}, "bad_numeric:UnitPrice"),
    ({"unit_price": "0", "total_amount": " inf "}, None),
    ({"total_amount": "{X}"}, "placeholder:TotalAmount; bad_numeric:TotalAmount"),
    ({"discount": "100.01"}, "bad_discount"),
    ({"discount": "nan"}, "bad_discount"),
    ({"discount": "0.15", "quantity": "{X}", "order_date": "soon"}, None),
]


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, str(tmp_path / "quarantine"))


def feed(spark, batches):
    rows = [
        {**row, "batch_id": batch_id}
        for batch_id, batch in batches.items()
        for row in batch
    ]
    return create_df(
        spark, [{**row, "row_id": n} for n, row in enumerate(rows)], FEED_SCHEMA
    )


def test_rules_return_expected_failure_reasons(spark):
    df = create_df(
        spark,
        [
            order(10 + n, **overrides)
            for n, (overrides, _) in enumerate(VALIDATION_CASES)
        ],
    )
    actual = [
        reasons
        for _, reasons in collect_tuples(with_reasons(df), "order_id", "reasons")
    ]
    assert actual == [reasons for _, reasons in VALIDATION_CASES]


def test_rules_skip_missing_columns_and_validate_typed_columns(spark):
    df = create_df(
        spark, [(1, -5.0), (2, 9.99), (3, float("nan"))], "id int, unit_price double"
    )
    assert values(with_reasons(df).dropna(subset="reasons"), "id") == [1, 3]
    assert values(with_reasons(df.select("id")), "reasons") == [None] * 3


def test_supports_custom_rules(spark):
    rules = [
        *ORDER_RULES,
        Rule("long_name", "customer_name", lambda name: F.length(name) > 5),
    ]
    assert values(with_reasons(create_df(spark, [order(1)]), rules), "reasons") == [
        "long_name"
    ]
    with pytest.raises(ValueError, match="label"):
        Rule("two; labels", "email", F.isnull)


@pytest.mark.parametrize(
    ("clean", "invalid", "threshold", "score", "passed"),
    [
        (10, 0, 80, 100.0, True),
        (8, 2, 80, 80.0, True),
        (7, 3, 80, 70.0, False),
        (1999, 501, 80, 80.0, False),
        (2, 1, 50, 66.7, True),
        (0, 10, 80, 0.0, False),
        (0, 0, 0, 0.0, False),
    ],
)
def test_quality_gate_uses_unrounded_score(
    spark, clean, invalid, threshold, score, passed
):
    df = create_df(spark, [order(1)] * clean + [order(2, email="nobody")] * invalid)
    report = quality_report(df, threshold).first()
    assert (report.clean_rows, report.quality_score, report.passed) == (
        clean,
        score,
        passed,
    )
    assert report.breakdown == ({"bad_email": invalid} if invalid else {})


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        quality_report(create_df(spark, []), 120)


def test_status_counts_resolves_column_case_insensitively(spark):
    df = create_df(spark, [("Shipped",), ("Cancelled",), (None,)], "STATUS string")
    assert collect_tuples(status_counts(df)) == [("Shipped", 1)]
    assert status_counts(df.toDF("state")) is None


def test_invalid_column_test_errors_without_affecting_others(spark):
    tests = [
        (1, "status", "accepted_shapes"),
        (2, "state", "not_null"),
        (3, "order_id", "unique"),
    ]
    df = create_df(spark, [order(1), order(1), order(2), order(None), order(None)])
    results_df = run_column_tests(create_df(spark, tests, COLUMN_TEST_SCHEMA), df)
    assert collect_tuples(results_df) == [
        (1, "error", None),
        (2, "error", None),
        (3, "fail", 2),
    ]


def test_split_routes_duplicate_orders_by_first_occurrence(spark, quarantine, table):
    bad_email = {"email": "nobody"}
    df = feed(
        spark,
        {
            1: [order(1, **bad_email), order(1), order(2), order(2, **bad_email)],
            2: [order(3)],
        },
    )
    clean_df, invalid_df = split(df, quarantine, clean_copy=table)
    assert (
        values(clean_df, "order_id") == values(table.read(), "order_id") == ["2", "3"]
    )
    assert values(invalid_df, "order_id") == ["1"]

    (path,) = (Path(uri.removeprefix("file://")) for uri in quarantine.data_files())
    (quarantined_row,) = csv.DictReader(path.read_text().splitlines())
    assert path.parent.name == "batch_id=1"
    assert (quarantined_row["order_id"], quarantined_row["quarantine_reason"]) == (
        "1",
        "bad_email",
    )


def test_quarantine_preserves_raw_values(spark, quarantine):
    df = feed(
        spark, {1: [order(n, status=text) for n, text in enumerate(EDGE_CASE_TEXTS)]}
    )
    split(df, quarantine)
    assert collect_tuples(quarantine.read(), *ORDER_COLUMNS) == collect_tuples(
        df, *ORDER_COLUMNS
    )


def test_rerun_overwrites_only_its_quarantine_partitions(spark, quarantine):
    split(feed(spark, {n: [order(n, status="")] for n in (1, 2, 3)}), quarantine)
    split(feed(spark, {2: [order(9, status="")], 3: [order(3)]}), quarantine)
    assert collect_tuples(quarantine.read(), "batch_id", "order_id") == [
        (1, "1"),
        (2, "9"),
    ]


def test_clean_feed_skips_quarantine_write(spark, tmp_path, quarantine):
    split(feed(spark, {1: [order(1)]}), quarantine)
    assert not (tmp_path / "quarantine").exists()


def test_quarantine_write_failure_does_not_fail_job(
    spark, tmp_path, quarantine, caplog
):
    (tmp_path / "quarantine").write_text("a file where the folder should be")
    clean_df, _ = split(feed(spark, {1: [order(1), order(2, status="")]}), quarantine)
    assert values(clean_df, "order_id") == ["1"]
    assert "Could not write the quarantine" in caplog.text
