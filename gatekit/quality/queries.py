"""Data quality queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.ingest.feed import dedupe
from gatekit.quality import consistency, diagnostics, quarantine
from gatekit.quality.column_tests import run_column_tests
from gatekit.quality.gate import (
    THRESHOLD,
    QualityGate,
    check_keys,
    quality_report,
    score_batches,
)
from gatekit.quality.rules import REASONS, with_reasons
from gatekit.sources.datasets import load
from gatekit.sources.scratch import materialize, scratch_folder
from gatekit.sources.table import Table, scratch_table
from gatekit.warehouse.current import current_orders


def _new_quarantine(spark: SparkSession) -> Table:
    return quarantine.quarantine_table(spark, scratch_folder(spark, "quarantine"))


def quality_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that each feed row violates."""
    return with_reasons(load(spark, data_dir, "order_feed")).select(
        "row_id", "batch_id", REASONS
    )


def quality_batch_report(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Report each batch's share of clean rows and whether it passes the quality gate."""
    checked_df = check_keys(load(spark, data_dir, "order_feed"))
    batches_df = load(spark, data_dir, "feed_batches").select("batch_id")
    return score_batches(batches_df, checked_df, threshold, rows_read=F.sum("copies"))


def quality_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per batch and rule, and the rows that violate only that rule."""
    return diagnostics.rule_breakdown(check_keys(load(spark, data_dir, "order_feed")))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each deduplicated batch's invalid rows to a quarantine table and return them."""
    _, invalid_df = quarantine.split(
        load(spark, data_dir, "order_feed"), _new_quarantine(spark)
    )
    return invalid_df


def clean_orders_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each deduplicated batch's clean rows to Parquet, pass or fail, and return them."""
    feed_df = load(spark, data_dir, "order_feed")
    clean_table = scratch_table(spark, "clean-orders")
    clean_df, _ = quarantine.split(feed_df, _new_quarantine(spark), clean_table)
    return clean_df


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the staging table as one batch, to assess data loaded before the rules existed."""
    report_df = quality_report(load(spark, data_dir, "staged_orders"))
    return report_df.withColumn("breakdown", F.to_json("breakdown"))


def top_offending_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent invalid values for each rule."""
    return diagnostics.top_offending_values(load(spark, data_dir, "order_feed"))


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to twenty invalid rows per rule."""
    return diagnostics.review_sample(load(spark, data_dir, "order_feed"), seed=seed)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when a valid version of each quarantined order was later loaded."""
    checked_df = materialize(check_keys(load(spark, data_dir, "order_feed")), "checked")
    return quarantine.find_recoveries(
        QualityGate.of_checked(load(spark, data_dir, "feed_batches"), checked_df)
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for quarantined rows from each order's latest loaded version."""
    return quarantine.propose_repairs(
        load(spark, data_dir, "order_feed"), load(spark, data_dir, "warehouse_orders")
    )


def declared_column_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared column test on the staging table and return the results."""
    return run_column_tests(
        load(spark, data_dir, "column_tests"), load(spark, data_dir, "staged_orders")
    )


def total_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged orders whose total is inconsistent with quantity, price and discount."""
    return consistency.find_total_mismatches(load(spark, data_dir, "staged_orders"))


def batch_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's distribution drift against the orders already loaded."""
    return consistency.distribution_drift(
        dedupe(load(spark, data_dir, "order_feed")),
        current_orders(load(spark, data_dir, "warehouse_orders")),
    )
