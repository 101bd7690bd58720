"""Warehouse queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gatekit.sources.datasets import load
from gatekit.sources.table import scratch_table
from gatekit.warehouse import arrivals, changes, current, reach


def warehouse_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every order and register the ``latest_orders`` view."""
    return current.create_latest_view(load(spark, data_dir, "warehouse_orders"))


def warehouse_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full-row loads into a change log of inserted, updated and unchanged orders."""
    return changes.build_change_log(load(spark, data_dir, "warehouse_orders"))


def staging_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that differ between staging and the warehouse."""
    return changes.reconcile(
        load(spark, data_dir, "staged_orders"),
        load(spark, data_dir, "warehouse_orders"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and counts of invalid or future dates for new orders, per load date."""
    return arrivals.late_arrivals(load(spark, data_dir, "warehouse_orders"))


def watermark_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that an incremental model with an id watermark misses or leaves stale."""
    return arrivals.watermark_misses(load(spark, data_dir, "warehouse_orders"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per load date and estimate rolling 28-day distinct counts from them."""
    summary_table = scratch_table(spark, "daily-summaries")
    summary_table.append(
        reach.daily_summaries(load(spark, data_dir, "warehouse_orders"))
    )
    return reach.estimate_rolling_reach(summary_table.read())
