"""Staging table maintenance: deduplication, failed-run rollback, type enforcement and lookups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.errors import DataTestError
from gatekit.functions.dates import iso_date
from gatekit.functions.numbers import whole_number
from gatekit.operators.groups import first_per_key, last_per_key, find_duplicate_keys
from gatekit.operators.joins import lookup
from gatekit.operators.merge import range_partition_by_id, upsert_by_keys
from gatekit.schema import KEY, ORDER_COLUMNS
from gatekit.session import run_concurrently
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table
from gatekit.warehouse.current import LOAD_ORDER


def dedupe_table(staging_table: Table) -> None:
    """Keep the earliest loaded row per order id, then verify that the id is unique.

    Rows with a null ``loaded_at`` count as the oldest. All rows with a null id are kept.
    """
    df = staging_table.read()
    has_id = F.col(KEY).isNotNull()
    sort_columns = [
        "loaded_at",
        *(name for name in df.columns if name not in (KEY, "loaded_at")),
    ]
    deduped_df = first_per_key(df.where(has_id), [KEY], sort_columns)
    staging_table.replace(
        range_partition_by_id(deduped_df.unionByName(df.where(~has_id)))
    )
    if not find_duplicate_keys(staging_table.read(), KEY).isEmpty():
        raise DataTestError(f"{KEY} still repeats in {staging_table.root}")


def roll_back(
    staging_table: Table, warehouse_df: DataFrame, failed_runs_df: DataFrame
) -> DataFrame:
    """Delete the staged rows of failed runs. ``failed_runs_df`` must be unique on ``run_id``.

    An order that would lose all its rows is restored from its latest warehouse row from any other
    run, in the same atomic commit. Returns the restored rows.
    """
    failed_runs_df = materialize(failed_runs_df.select("run_id"), "failed-runs")
    order_runs_df = staging_table.read().select(KEY, "run_id")
    flagged_df = lookup(
        order_runs_df, failed_runs_df.withColumn("failed", F.lit(True)), ["run_id"]
    )
    ids_to_restore_df = (
        flagged_df.groupBy(KEY)
        .agg(F.bool_and(F.col("failed").isNotNull()).alias("all_failed"))
        .where("all_failed")
        .select(KEY)
    )
    history_df = lookup(
        warehouse_df, materialize(ids_to_restore_df, "orphans"), [KEY], "left_semi"
    )
    valid_history_df = lookup(history_df, failed_runs_df, ["run_id"], "left_anti").drop(
        "load_date"
    )
    restored_df = materialize(
        last_per_key(valid_history_df, [KEY], LOAD_ORDER), "restored"
    )
    upsert_by_keys(staging_table, failed_runs_df, restored_df, by_id=True)
    return restored_df


def cast_order_types(orders_df: DataFrame) -> DataFrame:
    """Cast ``quantity`` to an integer and ``order_date`` to a date; invalid values become null."""
    return orders_df.withColumns(
        {
            "quantity": whole_number(F.col("quantity"), "int"),
            "order_date": iso_date(F.col("order_date")),
        }
    )


def enforce_types(
    staged_df: DataFrame, typed_table: Table, rejects_table: Table
) -> None:
    """Write valid rows to ``typed_table`` and the rest, uncast, to ``rejects_table`` with a reason."""
    quantity = F.col("quantity")
    reject_reason = (
        F.when(F.col(KEY).isNull(), "null_order_id")
        .when(iso_date(F.col("order_date")).isNull(), "bad_order_date")
        .when(
            quantity.isNotNull() & whole_number(quantity, "int").isNull(),
            "bad_quantity",
        )
    )
    orders_df = staged_df.select(*ORDER_COLUMNS)
    rejected_df = orders_df.where(reject_reason.isNotNull()).withColumn(
        "reject_reason", reject_reason
    )
    run_concurrently(
        staged_df.sparkSession,
        lambda: typed_table.replace(
            cast_order_types(orders_df.where(reject_reason.isNull()))
        ),
        lambda: rejects_table.replace(rejected_df),
    )


def filter_by_order_date(staged_df: DataFrame, day: date) -> DataFrame:
    """Return rows whose order date is exactly ``day`` in ISO format, using predicate pushdown."""
    return staged_df.where(F.col("order_date") == day.isoformat())


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows for inspection."""
    return df.limit(num_rows)
