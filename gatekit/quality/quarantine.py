"""Quarantine invalid rows, build alerts for them and track their recovery."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatekit.functions.dates import hours_between
from gatekit.ingest.feed import dedupe
from gatekit.operators.joins import lookup
from gatekit.operators.merge import upsert_by_keys
from gatekit.quality.gate import QualityGate, check_invalid, extra_columns
from gatekit.quality.rules import (
    REASONS,
    violates_any_rule,
    violated_rule_labels,
    is_clean,
    labels_by_column,
    with_reasons,
)
from gatekit.schema import EXTRAS, KEY, ORDER_COLUMNS
from gatekit.sources.formats import CSV
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table
from gatekit.warehouse.current import current_orders

log = logging.getLogger(__name__)

# Alert event name, and the prefix added to a run ID to form the alert's resource ID.
ALERT_EVENT = "etl.quarantine.rows"
ALERT_RESOURCE_PREFIX = "etl.run."


def invalid_rows(checked_df: DataFrame) -> DataFrame:
    """Return rows that failed validation, with their raw values and ``quarantine_reason``."""
    invalid_df = checked_df.where(~is_clean()).withColumnRenamed(
        REASONS, "quarantine_reason"
    )
    return invalid_df.select(
        *invalid_df.drop(EXTRAS).columns, *extra_columns(invalid_df)
    )


def quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return a quarantine table stored as CSV with headers and partitioned by batch."""
    return Table(spark, root, partition_by=["batch_id"], file_format=CSV)


def write_quarantine(quarantine: Table, df: DataFrame, batches_df: DataFrame) -> bool:
    """Overwrite the quarantined rows of the batches in ``batches_df`` with ``df``.

    No file is written for a batch without invalid rows. On failure, log the error and return
    False, because a failed quarantine write should not block the clean rows.
    """
    try:
        if quarantine.exists():
            # CSV fields are read by position, so new columns must come after the existing ones.
            df = quarantine.read(()).unionByName(df, allowMissingColumns=True)
        elif df.isEmpty():
            return True
        rebalanced_df = df.hint("rebalance", "batch_id")
        upsert_by_keys(
            quarantine, batches_df.select("batch_id").distinct(), rebalanced_df
        )
    except Exception:
        log.exception("Could not write the quarantine at %s", quarantine.root)
        return False
    return True


def split(
    feed_df: DataFrame, quarantine: Table, clean_copy: Table | None = None
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a feed and quarantine its invalid rows, whether or not their batch passes.

    Return the clean and quarantined rows. Clean rows are also written to ``clean_copy``, if given.
    """
    invalid_df = materialize(invalid_rows(check_invalid(feed_df)), "invalid")
    write_quarantine(quarantine, invalid_df, feed_df)
    clean_df = dedupe(feed_df).where(~violates_any_rule(feed_df))
    if clean_copy is None:
        return clean_df, invalid_df
    clean_copy.replace(clean_df)
    return clean_copy.read(), invalid_df


def alerts(report_df: DataFrame) -> DataFrame:
    """Return an alert event for each batch in a gate report with invalid rows, pass or fail."""
    return report_df.where(F.col("invalid_rows") > 0).select(
        "batch_id",
        F.lit(ALERT_EVENT).alias("event_name"),
        F.concat(F.lit(ALERT_RESOURCE_PREFIX), "run_id").alias("resource_id"),
        "invalid_rows",
        "quality_score",
    )


def find_recoveries(gate: QualityGate) -> DataFrame:
    """For each quarantined row, find the next batch that loaded its order and the hours elapsed."""
    batches_df = gate.verdicts.select("batch_id", "received_at", "passed")
    joined_df = lookup(
        gate.checked.where(F.col(KEY).isNotNull()), batches_df, ["batch_id"], "inner"
    )
    # After deduplication an order has at most one row per batch, however often it was sent.
    latest_first_window = Window.partitionBy(KEY).orderBy(F.desc("batch_id"))
    successful_load = F.when(
        is_clean() & F.col("passed"), F.struct("batch_id", "received_at")
    )
    hours_waited = hours_between(F.col("received_at"), F.col("next_load.received_at"))
    return (
        joined_df.withColumn(
            "next_load", F.min(successful_load).over(latest_first_window)
        )
        .where(~is_clean())
        .select(
            "row_id",
            "batch_id",
            KEY,
            F.col("next_load.batch_id").alias("recovered_batch_id"),
            hours_waited.alias("hours_waited"),
        )
    )


def propose_repairs(feed_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Return the feed's quarantined rows with invalid fields filled from the order's latest load.

    ``remaining_reasons`` lists the rules that the repaired row still violates.
    """
    column_labels = labels_by_column()
    invalid_df = materialize(check_invalid(feed_df), "invalid")
    matching_loads_df = lookup(warehouse_df, invalid_df.select(KEY), [KEY], "left_semi")
    latest_df = current_orders(matching_loads_df).select(
        KEY, F.struct(*column_labels).alias("known")
    )
    has_match = F.col("known").isNotNull()

    def repair_column(column: str) -> Column:
        is_invalid = F.arrays_overlap(
            violated_rule_labels(), F.lit(column_labels[column])
        )
        return F.when(has_match & is_invalid, F.col("known")[column]).otherwise(
            F.col(column)
        )

    proposals_df = (
        lookup(invalid_df, latest_df, [KEY])
        .withColumns({column: repair_column(column) for column in column_labels})
        .select("row_id", *ORDER_COLUMNS, has_match.alias("matched"))
    )
    return with_reasons(proposals_df).withColumnRenamed(REASONS, "remaining_reasons")
