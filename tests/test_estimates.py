"""Check approximate aggregates and samples against exact results, within their error bounds."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from gatekit.ingest import queries as ingest
from gatekit.quality.diagnostics import review_sample
from gatekit.quality.expected_sql import VIOLATIONS
from gatekit.quality.queries import quarantine_review_sample
from gatekit.schema import FEED_SCHEMA, ORDER_COLUMNS
from gatekit.sql_terms import normalise_text, utc_day
from gatekit.warehouse.queries import approx_rolling_reach
from tests.support import (
    read_dataset_rows,
    create_df,
    order,
    run_duckdb_query,
    collect_tuples,
    values,
)


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def approx_distinct_count(column_values):
    return pytest.approx(len(set(column_values) - {None}), rel=0.05, abs=2)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    feed = read_dataset_rows(data_dir, "order_feed")
    expected = []
    for column in sorted(ORDER_COLUMNS):
        col_values = [row[column] for row in feed]
        expected.append(
            (
                column,
                len(col_values),
                col_values.count(None),
                approx_distinct_count(col_values),
            )
        )
    assert collect_tuples(ingest.approx_column_profile(spark, data_dir)) == expected


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    amounts = defaultdict(list)
    for row in read_dataset_rows(data_dir, "order_feed"):
        for column in ("quantity", "unit_price", "total_amount", "discount"):
            if re.fullmatch(r"[0-9]+\.?[0-9]*", row[column] or ""):
                amounts[row["batch_id"], column].append(float(row[column]))

    result = collect_tuples(ingest.approx_amount_quantiles(spark, data_dir))
    assert len(result) == 5 * len(amounts)
    for batch_id, column, percent, count, estimate in result:
        group = amounts[batch_id, column]
        assert count == len(group) and estimate in group
        assert (
            sum(value < estimate for value in group)
            <= (percent + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in group)
            >= (percent - 0.5) / 100 * count - 1
        )


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    feed = read_dataset_rows(data_dir, "order_feed")
    columns = ("order_id", "customer_name", "email", "product_name")
    exact_counts = Counter(
        (name, row[name]) for row in feed for name in columns if row[name] is not None
    )

    result = collect_tuples(ingest.approx_frequent_values(spark, data_dir))
    heavy_hitters = {
        entry for entry, count in exact_counts.items() if count >= 0.01 * len(feed)
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for column, value, estimate, total in result:
        assert total == len(feed) and exact_counts[column, value] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[column, value], abs=0.005 * total)


def test_rolling_reach_counts_an_order_once_per_window(spark, data_dir):
    customer_expr = f"CASE WHEN email LIKE '%@%' THEN {normalise_text('email')} END"
    query = f"SELECT {utc_day('loaded_at')}, order_id, {customer_expr} FROM warehouse_orders"
    _, loads = run_duckdb_query(data_dir, query)
    expected = []
    for end in sorted({load[0] for load in loads}):
        start = end - timedelta(days=27)
        _, orders, customers = zip(*(load for load in loads if start <= load[0] <= end))
        expected.append(
            (
                end,
                len(orders),
                approx_distinct_count(orders),
                approx_distinct_count(customers),
            )
        )
    assert collect_tuples(approx_rolling_reach(spark, data_dir)) == expected


def test_review_sample_contains_up_to_twenty_violations_per_rule(spark, data_dir):
    _, violations = run_duckdb_query(
        data_dir, f"SELECT label, row_id, order_id FROM ({VIOLATIONS})"
    )
    label_counts = Counter(label for label, _, _ in violations)
    sample_df = quarantine_review_sample(spark, data_dir)
    assert collect_tuples(sample_df, "label", "pick_no", "label_rows") == [
        (label, n + 1, count)
        for label, count in sorted(label_counts.items())
        for n in range(min(count, 20))
    ]
    sampled_rows = collect_tuples(sample_df, "label", "row_id", "order_id")
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        violations
    )


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [order(n, row_id=n, batch_id=1, email="nobody") for n in range(4000)]
    feed_df = create_df(spark, rows, FEED_SCHEMA)
    sampled_ids = values(review_sample(feed_df, size=800), "row_id")
    assert all(
        150 < count < 250 for count in Counter(n // 1000 for n in sampled_ids).values()
    )
    assert (
        values(review_sample(feed_df.repartition(5), size=800), "row_id") == sampled_ids
    )
    assert values(review_sample(feed_df, size=800, seed=1), "row_id") != sampled_ids
