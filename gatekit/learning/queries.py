"""Learning jobs over a dataset folder."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.learning import anomalies, suggestions
from gatekit.learning.identity import resolve_identities
from gatekit.learning.price_bounds import price_bounds
from gatekit.learning.regions import suggest_regions
from gatekit.learning.return_risk import labelled_orders, predict_return_risk
from gatekit.learning.volume_forecast import forecast_volumes
from gatekit.sources.datasets import load
from gatekit.warehouse.current import current_orders

HOLDOUT_START = datetime(2026, 3, 15, tzinfo=UTC)
FORECAST_START = date(2026, 4, 17)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders(load(spark, data_dir, "warehouse_orders"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group email addresses that are linked by shared customer names."""
    return resolve_identities(load(spark, data_dir, "warehouse_orders"))


def product_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price range after removing outliers."""
    return price_bounds(_current(spark, data_dir))


def order_return_risk(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each current order's probability of being returned."""
    return predict_return_risk(
        labelled_orders(load(spark, data_dir, "warehouse_orders"), test_from)
    )


def run_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return each table's forecast and actual row counts for two weeks."""
    return forecast_volumes(load(spark, data_dir, "run_audit"), first_day)


def missing_region_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a region for every feed row."""
    return suggest_regions(
        load(spark, data_dir, "order_feed"), _current(spark, data_dir)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid feed rows by how far they deviate from their product's loaded orders."""
    return anomalies.score_anomalies(
        load(spark, data_dir, "order_feed"), _current(spark, data_dir)
    )


def quality_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest quality tests from the loaded orders and report the feed rows each would reject."""
    tests = suggestions.suggest_tests(_current(spark, data_dir))
    results = suggestions.evaluate_tests(tests, load(spark, data_dir, "order_feed"))
    return results.withColumn("accepted", F.to_json("accepted"))
