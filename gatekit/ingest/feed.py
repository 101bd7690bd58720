"""Deduplication of incoming batches and related reports.

A feed contains the rows of one or more batches: ``batch_id`` identifies the batch, and a lower
``row_id`` means the row appears earlier in its file.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import count_rows
from gatekit.functions.text import concat_matching_labels
from gatekit.operators.groups import (
    first_per_key,
    pick_and_aggregate,
    find_duplicate_keys,
)
from gatekit.operators.joins import lookup
from gatekit.schema import DETAIL_COLUMNS, KEY
from gatekit.sources.scratch import materialize

log = logging.getLogger(__name__)

DEDUP_KEYS = (KEY, "batch_id")


def dedupe(feed: DataFrame) -> DataFrame:
    """Deduplicate orders within each batch, keeping the first row.

    Ids are compared as exact strings, and all null ids in a batch count as one order.
    """
    return first_per_key(feed, DEDUP_KEYS, ["row_id"])


def dedupe_with_counts(feed: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedupe`, adding each key's original row count as ``copies``."""
    return pick_and_aggregate(
        feed, DEDUP_KEYS, lambda row: F.min_by(row, "row_id"), copies=F.count("*")
    )


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Find orders duplicated within a batch and the columns in which the duplicates conflict.

    Duplicate ids are found from the key columns alone, so only their rows are compared in full.
    """

    def has_conflict(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return partly_null | (F.min(column) != F.max(column))

    duplicate_keys = materialize(find_duplicate_keys(feed, *DEDUP_KEYS), "repeated-ids")
    variants = (
        lookup(feed, duplicate_keys, DEDUP_KEYS, "left_semi")
        .groupBy(*DEDUP_KEYS, *DETAIL_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    conflicts = concat_matching_labels(
        {name: has_conflict(name) for name in DETAIL_COLUMNS}, ","
    )
    orders = variants.groupBy(*DEDUP_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        conflicts.alias("differing_columns"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )
    return orders.select("batch_id", KEY, *orders.columns[2:])


def status_counts(
    orders: DataFrame, *group_by: str, weight: str | None = None
) -> DataFrame | None:
    """Count orders per group and status, excluding null and cancelled statuses.

    The status column is matched case-insensitively; return None if it is missing. For
    pre-aggregated input, ``weight`` names the column holding each row's order count.
    """
    status_columns = [name for name in orders.columns if name.casefold() == "status"]
    if not status_columns:
        log.info("No status column, so no status report")
        return None
    status = F.col(status_columns[0])
    return (
        orders.where(status != "Cancelled")
        .groupBy(*group_by, status.alias("status"))
        .agg(count_rows(weight).alias("order_count"))
    )
