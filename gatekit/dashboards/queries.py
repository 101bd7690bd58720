"""Dashboard queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gatekit.dashboards import customers, sales
from gatekit.models.definitions import date_spine
from gatekit.sources.datasets import load
from gatekit.sources.table import scratch_table
from gatekit.warehouse.current import current_orders


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders(load(spark, data_dir, "warehouse_orders"))


def date_spine_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged orders into a gap-filled daily series with rolling seven-day revenue."""
    return sales.aggregate_daily_orders(
        load(spark, data_dir, "staged_orders"), date_spine(spark)
    )


def region_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and returns of current orders by region and month, with subtotals."""
    return sales.aggregate_revenue_by_region_month(_current(spark, data_dir))


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products in each region."""
    return sales.get_top_products(_current(spark, data_dir))


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the customer dashboard table and return its contents."""
    table = scratch_table(spark, "customer-dashboard")
    table.replace(customers.summarize_customers(load(spark, data_dir, "staged_orders")))
    return table.read()


def customer_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five most recent orders with their current status."""
    return customers.get_recent_orders(_current(spark, data_dir))
