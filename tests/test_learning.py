"""Evaluate ML models on holdout data, against simple baselines, and on synthetic patterns."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gatekit.functions.dates import utc_day
from gatekit.learning import queries
from gatekit.learning.anomalies import score_anomalies
from gatekit.learning.regions import suggest_regions
from gatekit.learning.return_risk import labelled_orders, predict_return_risk
from gatekit.learning.suggestions import suggest_tests, evaluate_tests
from gatekit.learning.volume_forecast import forecast_volumes
from gatekit.quality.gate import QualityGate
from gatekit.schema import AUDIT_SCHEMA, FEED_SCHEMA, STATUSES, STORED_SCHEMA
from gatekit.sources.datasets import load
from gatekit.sql_terms import CURRENT_ORDERS_CTE, FAILURE_REASONS_SQL
from tests.support import (
    at,
    read_dataset_rows,
    create_df,
    loaded,
    order,
    run_duckdb_query,
    collect_tuples,
    values,
)


def current_orders(data_dir, columns):
    return run_duckdb_query(
        data_dir, f"WITH {CURRENT_ORDERS_CTE} SELECT {columns} FROM current_orders"
    )[1]


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def most_frequent(counts):
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_return_risk_holdout_auc_meets_product_rate_baseline(spark, datasets, dataset):
    orders = queries.order_return_risk(spark, datasets[dataset]).toPandas()
    products = dict(current_orders(datasets[dataset], "order_id, product_name"))
    orders["product_name"] = orders.order_id.map(products)
    train, test = (orders[orders.data_split == split] for split in ("train", "test"))
    return_rates = train.groupby("product_name").label.mean()
    baseline = test.product_name.map(return_rates).fillna(train.label.mean())

    assert sorted(orders.order_id) == sorted(products)
    assert train.risk.mean() == pytest.approx(train.label.mean(), abs=0.02)
    assert roc_auc(test.risk, test.label) >= roc_auc(baseline, test.label) - 0.03


def test_return_risk_is_a_valid_probability_for_edge_cases(spark, datasets):
    risks = queries.order_return_risk(spark, datasets["awkward"]).toPandas().risk
    assert len(risks) and risks.between(0, 1).all()
    cutoff_before_all_orders = queries.HOLDOUT_START.replace(year=2000)
    untrained_df = queries.order_return_risk(
        spark, datasets["awkward"], cutoff_before_all_orders
    )
    assert set(collect_tuples(untrained_df, "risk")) == {(0.5,)}


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_region_accuracy_on_new_orders_meets_email_baseline(spark, datasets, dataset):
    known_orders = current_orders(datasets[dataset], "order_id, email, order_region")
    region_counts = Counter()
    counts_by_email = defaultdict(Counter)
    for _, email, region in known_orders:
        if re.fullmatch("[A-Z]+", region or ""):
            region_counts[region] += 1
            counts_by_email[email][region] += 1
    counts_by_email.pop(None, None)

    feed = {
        row["row_id"]: row for row in read_dataset_rows(datasets[dataset], "order_feed")
    }
    predictions = collect_tuples(
        queries.missing_region_imputation(spark, datasets[dataset])
    )
    assert [row_id for row_id, _, _ in predictions] == sorted(feed)
    assert {predicted for _, _, predicted in predictions} <= set(region_counts)

    loaded_ids = {order_id for order_id, _, _ in known_orders}
    hits = []
    baseline_hits = []
    for row_id, region, predicted in predictions:
        if region and feed[row_id]["order_id"] not in loaded_ids:
            counts = counts_by_email.get(feed[row_id]["email"], region_counts)
            hits.append(predicted == region)
            baseline_hits.append(most_frequent(counts) == region)
    assert mean(hits) >= mean(baseline_hits) - 0.02


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_accuracy_meets_weekday_mean_baseline(spark, datasets, dataset):
    volumes = defaultdict(Counter)
    for run in read_dataset_rows(datasets[dataset], "run_audit"):
        if run["success"] and run["recorded_at"].date() < queries.FORECAST_START:
            volumes[run["table_name"]][run["recorded_at"].date()] += run["row_count"]

    forecasts = collect_tuples(queries.run_volume_forecast(spark, datasets[dataset]))
    assert len(forecasts) == 14 * sum(len(days) >= 28 for days in volumes.values())
    error = baseline_error = 0
    for table, day, actual, predicted in forecasts:
        assert 0 <= predicted < math.inf
        if actual is not None:
            weekday_volumes = [
                n
                for past_day, n in volumes[table].items()
                if past_day.weekday() == day.weekday()
            ]
            error += abs(predicted - actual)
            baseline_error += abs(
                mean(weekday_volumes or volumes[table].values()) - actual
            )
    assert 0 < error <= 1.05 * baseline_error


def test_forecast_does_not_leak_future_data(spark, datasets):
    audit_df = load(spark, datasets["sf0.01"], "run_audit")
    start_date = queries.FORECAST_START
    history_df = audit_df.where(utc_day(F.col("recorded_at")) < F.lit(start_date))
    columns = ("table_name", "forecast_date", "expected_rows")
    history_forecast = collect_tuples(
        forecast_volumes(history_df, start_date), *columns
    )
    full_forecast = collect_tuples(forecast_volumes(audit_df, start_date), *columns)
    assert full_forecast == [
        (table, day, pytest.approx(count)) for table, day, count in history_forecast
    ]


def test_frequently_returned_product_has_higher_risk(spark):
    def make_completed_order(n, day):
        is_shoes = n % 2
        is_returned = n % 20 < (12 if is_shoes else 2)
        status = "Returned" if is_returned else "Delivered"
        return loaded(
            n, day, product_name="Shoes" if is_shoes else "Kettle", status=status
        )

    rows = [make_completed_order(n, 1 if n < 400 else 9) for n in range(440)]
    rows += [
        loaded(900, 9, product_name=None, quantity="ten", discount="9" * 400),
        loaded(None, 1),
    ]
    risk_df = predict_return_risk(
        labelled_orders(create_df(spark, rows * 2, STORED_SCHEMA), at(5))
    )
    risks = dict(collect_tuples(risk_df, "order_id", "risk"))
    assert len(risks) == risk_df.count() == 441
    assert (
        risks["400"]
        == risks["0"]
        < 0.2
        < risks["900"]
        < 0.5
        < risks["401"]
        == risks["1"]
    )


def test_region_imputation_uses_email_then_name_then_mode(spark):
    customer = {
        "email": "bo@north.test",
        "customer_name": "Bo Sample",
        "order_region": "NAM",
    }
    invalid_rows = [
        order(7, **{**customer, "order_region": region}) for region in ("eu", None) * 5
    ]
    history_df = create_df(
        spark,
        [
            *map(order, range(5)),
            order(5, **customer),
            order(6, **customer),
            *invalid_rows,
        ],
    )
    buyers = [
        (" BO@north.test", "Ada Example"),
        ("new@x.test", "bo sample "),
        (None, None),
    ]
    rows = [
        order(n, row_id=n, email=email, customer_name=name, order_region=" ")
        for n, (email, name) in enumerate(buyers)
    ]
    feed_df = create_df(spark, rows, FEED_SCHEMA)
    predictions = collect_tuples(suggest_regions(feed_df, history_df))
    assert predictions == [(0, None, "NAM"), (1, None, "NAM"), (2, None, "EU")]
    assert (
        values(suggest_regions(feed_df, history_df.limit(0)), "predicted_region")
        == [None] * 3
    )


def test_forecast_preserves_weekly_seasonality_despite_outliers(spark):
    def get_base_volume(day):
        return 300 if day.weekday() > 4 else 1000

    def make_run(table, offset, factor=1.0, success=True):
        ts = at(1, 23) + timedelta(days=offset)
        return (
            f"{table}-{offset}-{factor}",
            table,
            int(get_base_volume(ts) * factor),
            success,
            ts,
        )

    runs = [
        make_run("orders", offset) for offset in range(56) if offset not in (3, 20, 54)
    ]
    runs += [
        make_run("orders", 50, 9),
        make_run("orders", 54, 0.01),
        make_run("orders", 55, 7, success=False),
    ]
    runs += [make_run("young", offset) for offset in range(27)]
    forecasts = collect_tuples(
        forecast_volumes(create_df(spark, runs, AUDIT_SCHEMA), date(2026, 2, 26))
    )
    assert [table for table, *_ in forecasts] == ["orders"] * 14
    assert all(
        predicted == pytest.approx(get_base_volume(day))
        for _, day, _, predicted in forecasts
    )


def test_model_can_score_after_load_in_same_session(spark, datasets):
    QualityGate.of_dataset(spark, datasets["sf0.001"])
    assert queries.order_return_risk(spark, datasets["sf0.001"]).collect()


def test_extreme_outliers_are_ranked_by_magnitude(spark):
    history_df = create_df(spark, [order(n) for n in range(100)])
    totals = ["1" + "0" * zeros for zeros in (9, 18, 300)]
    rows = [
        order(n, row_id=n, batch_id=1, total_amount=total)
        for n, total in enumerate(totals)
    ]
    scores_df = score_anomalies(create_df(spark, rows, FEED_SCHEMA), history_df)
    assert collect_tuples(scores_df, "row_id", "batch_rank") == [(0, 3), (1, 2), (2, 1)]


def test_injected_anomalies_rank_first_and_report_anomalous_column(spark):
    sofa = {"product_name": "Sofa", "unit_price": "1250", "total_amount": "2500"}
    history_df = create_df(
        spark, [order(n, **(sofa if n % 2 else {})) for n in range(100)]
    )
    anomalies = {
        "unit_price": {"unit_price": "1250", "total_amount": "2500"},
        "quantity": {"quantity": "2000", "total_amount": "25000"},
        "discount": {"discount": "96", "total_amount": "1"},
        "order_date": {"order_date": "1970-01-01"},
        "total_amount": {"total_amount": "250"},
    }
    overrides = [*anomalies.values(), {}, sofa, {"email": "nobody"}]
    rows = [
        order(n, row_id=n, batch_id=1, **override)
        for n, override in enumerate(overrides)
    ]
    scores_df = score_anomalies(create_df(spark, rows, FEED_SCHEMA), history_df)
    result = collect_tuples(scores_df, "row_id", "oddest_column", "batch_rank")
    assert [column for _, column, _ in result[:5]] == list(anomalies)
    assert sorted(rank for _, _, rank in result[5:]) == [6, 7]


def test_every_valid_row_gets_a_finite_anomaly_score(spark, datasets):
    data_dir = datasets["awkward"]
    _, valid_rows = run_duckdb_query(
        data_dir, f"SELECT row_id FROM order_feed WHERE {FAILURE_REASONS_SQL} IS NULL"
    )
    scores = queries.order_anomaly_scores(spark, data_dir).toPandas()
    assert sorted(scores.row_id) == [row_id for (row_id,) in valid_rows]
    assert scores.anomaly_score.between(0, 1000).all()


def test_suggested_rules_accept_known_orders_and_reject_anomalies(spark):
    known_rows = [
        order(n + 1, status=STATUSES[n % 2], quantity=str(1 + n % 50))
        for n in range(500)
    ]
    new_rows = [
        order("A1"),
        order(600, status="Lost"),
        order(601, quantity="51"),
        order(602),
    ]
    result_df = evaluate_tests(
        suggest_tests(create_df(spark, known_rows)),
        create_df(spark, [*known_rows, *new_rows]),
    )
    failed_rules_df = result_df.where(F.col("rejected_rows") > 0)
    assert collect_tuples(
        failed_rules_df, "column_name", "test_kind", "rejected_rows"
    ) == [
        ("order_id", "accepted_shapes", 1),
        ("quantity", "accepted_values", 1),
        ("quantity", "in_range", 1),
        ("status", "accepted_values", 1),
    ]


def test_accepted_statuses_are_inferred_from_loaded_orders(spark, datasets):
    rules_df = queries.quality_rule_suggestions(spark, datasets["sf0.01"])
    rule = rules_df.where(
        "column_name = 'status' AND test_kind = 'accepted_values'"
    ).first()
    feed = read_dataset_rows(datasets["sf0.01"], "order_feed")
    assert json.loads(rule.accepted) == sorted(STATUSES)
    assert rule.rejected_rows == sum(
        row["status"] not in (*STATUSES, None) for row in feed
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.order_return_risk,
        queries.run_volume_forecast,
        queries.missing_region_imputation,
        queries.order_anomaly_scores,
        queries.quality_rule_suggestions,
    ],
)
def test_empty_input_returns_no_rows(spark, datasets, query):
    assert query(spark, datasets["empty"]).collect() == []
