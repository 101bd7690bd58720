"""Load jobs over a dataset directory. Jobs write to scratch tables and never modify the dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.loads import export, staging
from gatekit.loads.append import (
    WAREHOUSE_SCHEMA,
    append_loads,
    compact_retries,
    warehouse_table,
)
from gatekit.loads.evolving import append_files
from gatekit.loads.upsert import (
    collapse_batches,
    row_count_after_upsert,
    upsert,
    upsert_batches,
    upsert_changes,
)
from gatekit.operators.joins import lookup
from gatekit.quality.gate import QualityGate
from gatekit.schema import KEY
from gatekit.session import run_concurrently
from gatekit.sources.datasets import load
from gatekit.sources.scratch import scratch_folder
from gatekit.sources.table import Table, scratch_table, working_copy


def _create_partitioned_warehouse(spark: SparkSession, data_dir: str) -> Table:
    warehouse = warehouse_table(spark, scratch_folder(spark, "warehouse"))
    append_loads(warehouse, load(spark, data_dir, "warehouse_orders"))
    return warehouse


def staging_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted rows into staging by order id and return the table."""
    table = working_copy(spark, data_dir, "staged_orders")
    gate = QualityGate.of_dataset(spark, data_dir)
    upsert_batches(table, gate.accepted(), gate.passed)
    return table.read()


def staging_plain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted rows to staging, keeping all existing rows, and return the table."""
    table = working_copy(spark, data_dir, "staged_orders")
    upsert(
        table,
        QualityGate.of_dataset(spark, data_dir).accepted().drop("batch_id"),
        append_only=True,
    )
    return table.read()


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted rows to the date-partitioned warehouse table and return it."""
    warehouse, gate = run_concurrently(
        spark,
        lambda: _create_partitioned_warehouse(spark, data_dir),
        lambda: QualityGate.of_dataset(spark, data_dir),
    )
    append_loads(warehouse, gate.accepted())
    return warehouse.read_or_empty(WAREHOUSE_SCHEMA)


def warehouse_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the warehouse and return the deleted and inserted row counts per batch."""
    warehouse = working_copy(spark, data_dir, "warehouse_orders")
    gate = QualityGate.of_dataset(spark, data_dir)
    existing_df = warehouse.read()
    upsert(warehouse, collapse_batches(gate.accepted()))
    changes_df = upsert_changes(existing_df, gate.accepted(), gate.verdicts)
    return changes_df.withColumn("table_rows", row_count_after_upsert(warehouse))


def warehouse_retry_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates appended by retried loads and report the rows removed per day."""
    return compact_retries(_create_partitioned_warehouse(spark, data_dir))


def warehouse_field_addition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files to one table with schema evolution and describe the resulting columns."""
    return append_files(
        scratch_table(spark, "all-fields"),
        load(spark, data_dir, "csv_files"),
        load(spark, data_dir, "csv_records"),
    )


def staging_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging, keeping the earliest row per order id, and return the table."""
    table = working_copy(spark, data_dir, "staged_orders")
    staging.dedupe_table(table)
    return table.read()


def failed_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back failed runs and return the staging table with restored rows flagged."""
    table = working_copy(spark, data_dir, "staged_orders")
    failed_runs_df = load(spark, data_dir, "run_audit").where(~F.col("success"))
    restored_df = staging.roll_back(
        table, load(spark, data_dir, "warehouse_orders"), failed_runs_df
    )
    flags_df = restored_df.select(KEY, F.lit(True).alias("restored"))
    return lookup(table.read(), flags_df, [KEY]).fillna(False, ["restored"])


def typed_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into a typed table and a rejects table, and return their union."""
    typed_table = scratch_table(spark, "typed-orders")
    rejects_table = scratch_table(spark, "rejects")
    staging.enforce_types(
        load(spark, data_dir, "staged_orders"), typed_table, rejects_table
    )
    return typed_table.read().unionByName(
        staging.cast_order_types(rejects_table.read()), allowMissingColumns=True
    )


def orders_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 15)
) -> DataFrame:
    """Return the staged orders for the given order date."""
    return staging.filter_by_order_date(load(spark, data_dir, "staged_orders"), day)


def csv_bulk_export(
    spark: SparkSession, data_dir: str, quote_all: bool = False
) -> DataFrame:
    """Export staging for a bulk load and return the CSV record for each row."""
    staged_df = load(spark, data_dir, "staged_orders")
    export.write_bulk_csv(
        staged_df, f"{scratch_folder(spark, 'export')}/orders", quote_all
    )
    return staged_df.select(
        KEY, export.record_text(staged_df, quote_all).alias("record_text")
    )


def csv_quoted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging with every value quoted and backslash-escaped, and return the records."""
    return csv_bulk_export(spark, data_dir, quote_all=True)


def csv_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging and reconcile the exported rows against the table for each run."""
    staged_df = load(spark, data_dir, "staged_orders")
    export_dir = scratch_folder(spark, "export")
    export.write_bulk_csv(staged_df, f"{export_dir}/orders")
    return export.check_export(staged_df, f"{export_dir}/orders", "run_id")
