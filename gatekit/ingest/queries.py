"""Ingestion queries over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from gatekit.ingest import feed, lines, profile, records, resends
from gatekit.sources.datasets import load


def _load_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe(load(spark, data_dir, "order_feed"))


def csv_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split CSV files into records, each with its line range and a broken-quoting flag."""
    return lines.renumber_records(
        lines.parse_chunks(load(spark, data_dir, "raw_file_chunks"))
    )


def csv_orders_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into the eleven order columns, flagging malformed records."""
    return records.parse_orders(load(spark, data_dir, "csv_records"))


def csv_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each delivered file's header has the required columns."""
    files = load(spark, data_dir, "csv_files").select("file_id")
    return records.validate_headers(files, load(spark, data_dir, "csv_records")).drop(
        "names"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where one dirty value widens a column to string."""
    return records.infer_types(load(spark, data_dir, "csv_records"))


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch, keeping each order's first row and counting its occurrences."""
    return feed.dedupe_with_counts(load(spark, data_dir, "order_feed"))


def feed_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order ids per batch and the data that deduplication discards."""
    return feed.find_duplicate_conflicts(load(spark, data_dir, "order_feed"))


def resent_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect resent deliveries and count the orders they would revert."""
    batches = load(spark, data_dir, "feed_batches")
    return resends.detect_resent_deliveries(
        batches, load(spark, data_dir, "order_feed")
    )


def ingest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated orders per batch and status, excluding cancelled orders."""
    return feed.status_counts(_load_deduplicated_feed(spark, data_dir), "batch_id")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null percentage and exact distinct count per deduplicated batch."""
    return profile.profile_columns(_load_deduplicated_feed(spark, data_dir), "batch_id")


def numeric_coercion_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable values in each numeric column, per batch."""
    return profile.coercion_warnings(
        _load_deduplicated_feed(spark, data_dir), "batch_id"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts over the whole raw feed."""
    return profile.approx_profile_columns(load(spark, data_dir, "order_feed"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the amounts per batch, to show shifts in scale."""
    return profile.approx_quantiles(load(spark, data_dir, "order_feed"), "batch_id")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, customers and products that each account for at least 1% of the feed."""
    return profile.find_frequent_values(load(spark, data_dir, "order_feed"))
