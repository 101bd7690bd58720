"""History queries over a dataset directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gatekit.history import lifecycle, snapshots
from gatekit.sources.datasets import load
from gatekit.sources.table import scratch_table, working_copy

AS_OF = datetime(2026, 5, 1, tzinfo=UTC)


def first_status_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create a history from an initial snapshot of staging, with one open version per order."""
    history = scratch_table(spark, "status-history")
    snapshots.take_snapshot(history, load(spark, data_dir, "staged_orders"), as_of)
    return history.read()


def status_snapshot_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the status history after merging in the next snapshot of staging."""
    history = working_copy(spark, data_dir, "order_snapshots")
    snapshots.take_snapshot(history, load(spark, data_dir, "staged_orders"), as_of)
    return history.read()


def amount_snapshot_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the history after merging a snapshot that tracks both status and total amount."""
    history = working_copy(spark, data_dir, "order_snapshots")
    staged = load(spark, data_dir, "staged_orders")
    snapshots.take_snapshot(history, staged, as_of, watched=["status", "total_amount"])
    return history.read()


def price_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the history from all loads, versioning status and price changes."""
    history = scratch_table(spark, "price-history")
    history.replace(
        snapshots.build_history_from_loads(load(spark, data_dir, "warehouse_orders"))
    )
    return history.read()


def snapshot_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose versions fail the SCD Type 2 integrity checks."""
    return snapshots.find_integrity_violations(load(spark, data_dir, "order_snapshots"))


def status_durations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time each order has spent in each status."""
    return lifecycle.compute_status_durations(
        load(spark, data_dir, "order_snapshots"), as_of
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise status transitions, including those that skip a status or go backward."""
    return lifecycle.status_transitions(load(spark, data_dir, "order_snapshots"))


def pending_to_shipped_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 90th percentile time to ship per region."""
    return lifecycle.compute_time_to_ship(load(spark, data_dir, "order_snapshots"))


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day."""
    return lifecycle.compute_daily_backlog(load(spark, data_dir, "order_snapshots"))


def status_at_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time snapshot status for each warehouse load."""
    return lifecycle.get_status_at_load_time(
        load(spark, data_dir, "warehouse_orders"),
        load(spark, data_dir, "order_snapshots"),
    )
