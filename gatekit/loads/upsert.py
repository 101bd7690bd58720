"""Idempotent upserts: incoming orders replace existing ones, so reruns do not duplicate them."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatekit.ingest.columns import require_columns
from gatekit.operators.groups import count_distinct_up_to, last_per_key
from gatekit.operators.joins import lookup
from gatekit.operators.merge import Keys, range_partition_by_id, upsert_by_keys
from gatekit.schema import KEY
from gatekit.sources.scratch import staged_copy
from gatekit.sources.table import Table

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a unique id that links a run's rows to its audit record."""
    return str(uuid.uuid4())


def add_load_metadata(
    df: DataFrame, run_id: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the run id and a single load timestamp (default: now) to every row."""
    metadata_columns = {
        "run_id": F.lit(run_id),
        "loaded_at": F.lit(loaded_at or datetime.now(UTC)),
    }
    return df.withColumns(metadata_columns)


def upsert(table: Table, batch: DataFrame | None, append_only: bool = False) -> int:
    """Atomically delete the rows matching the batch's order ids and insert the batch.

    The batch is first staged in a temporary copy, which is cleaned up even on error. Null ids never
    match existing rows. A missing table is created, an empty batch is a no-op, and ``append_only``
    skips the delete. Returns the number of rows replaced.
    """
    if batch is None:
        return 0
    require_columns(batch, [KEY])
    if append_only:
        if not batch.isEmpty():
            table.append(batch)
        return 0
    with staged_copy(batch, "incoming") as source_df:
        return (
            0
            if source_df.isEmpty()
            else _merge(table, source_df.select(KEY).distinct(), source_df)
        )


def _merge(table: Table, ids_df: DataFrame, source_df: DataFrame) -> int:
    """Upsert ``source_df`` into the table, given its distinct order ids in ``ids_df``."""
    if not table.exists():
        table.append(range_partition_by_id(source_df))
        return 0
    with staged_copy(ids_df, "ids") as staged_ids_df:
        replaced_count = upsert_by_keys(table, staged_ids_df, source_df, by_id=True)
    log.info("Replaced %d rows in %s", replaced_count, table.root)
    return replaced_count


def collapse_batches(accepted_df: DataFrame) -> DataFrame:
    """Combine deduplicated batches, keeping the latest row per order id and all null-id rows."""
    has_id = F.col(KEY).isNotNull()
    latest_df = last_per_key(accepted_df.where(has_id), [KEY], ["batch_id"])
    return latest_df.unionByName(accepted_df.where(~has_id)).drop("batch_id")


def upsert_batches(
    table: Table, accepted_df: DataFrame, batch_count: int | None = None
) -> int:
    """Apply any number of deduplicated batches in ``batch_id`` order with a single merge.

    Like :func:`upsert`, but without a staged copy, because the quality gate has already
    materialized its rows. Pass ``batch_count``, if known, to avoid an extra scan.
    """
    require_columns(accepted_df, [KEY, "batch_id"])
    if batch_count is None:
        batch_count = count_distinct_up_to(accepted_df, "batch_id", 2)
    if not batch_count:
        log.info("Nothing to load into %s", table.root)
        return 0
    if batch_count == 1:
        return _merge(table, accepted_df.select(KEY), accepted_df.drop("batch_id"))
    return _merge(
        table, accepted_df.select(KEY).distinct(), collapse_batches(accepted_df)
    )


def cumulative_batch_window(last: int = Window.currentRow) -> WindowSpec:
    """Return a cumulative window ordered by ``batch_id``.

    The window is unpartitioned, so use it only on data with one row per batch, never on order rows.
    """
    return Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, last)


def row_count_after_batch(table: Table, row_delta: Column) -> Column:
    """Return the table's row count after each batch, derived backwards from its current count."""
    total_delta = F.sum(row_delta).over(
        cumulative_batch_window(Window.unboundedFollowing)
    )
    current_count = table.read().agg(F.count("*")).scalar() if table.exists() else 0
    return (
        current_count - total_delta + F.sum(row_delta).over(cumulative_batch_window())
    )


def row_count_after_upsert(table: Table) -> Column:
    """Return :func:`row_count_after_batch` for the output of :func:`upsert_changes`."""
    return row_count_after_batch(table, F.col("inserted_rows") - F.col("deleted_rows"))


def upsert_changes(
    existing_df: DataFrame | None,
    accepted_df: DataFrame,
    batches_df: DataFrame,
    batch_columns: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Count the rows each deduplicated batch deletes and inserts, starting from ``existing_df``.

    The first batch containing an id deletes its existing rows; each later one deletes the single
    row previously inserted for it. The table scan is pruned to ids near the incoming ones.
    ``batch_columns`` lists the columns of ``batches_df`` to return with the counts.
    """
    batch_keys_df = accepted_df.select(KEY, "batch_id")
    ids_df = accepted_df.select(KEY)
    matched_df = ids_df.limit(0)
    if existing_df is not None:
        matched_df = lookup(
            existing_df.where(Keys(ids_df).nearby()),
            ids_df.distinct(),
            [KEY],
            "left_semi",
        )
    # Each id, including null, has at most one row per batch.
    is_first_batch = F.col("batch_id") == F.min("batch_id").over(
        Window.partitionBy(KEY)
    )
    deleted_count = F.when(is_first_batch, F.col("count")).when(
        F.col(KEY).isNotNull(), 1
    )
    changes_df = (
        batch_keys_df.join(matched_df.groupBy(KEY).count(), KEY, "left")
        .withColumn("deleted", deleted_count)
        .groupBy("batch_id")
        .agg(
            F.count(KEY).alias("incoming_keys"),
            F.sum("deleted").alias("deleted_rows"),
            F.count("*").alias("inserted_rows"),
        )
    )
    return (
        batches_df.select(*batch_columns)
        .join(changes_df, "batch_id", "left")
        .fillna(0, changes_df.columns)
    )
