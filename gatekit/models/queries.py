"""Model queries over a dataset directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gatekit.functions.money import TAX_RATE_PERCENT
from gatekit.models import data_tests, definitions, incremental
from gatekit.models.layer import ModelLayer
from gatekit.operators.groups import find_duplicate_keys
from gatekit.quality.gate import QualityGate
from gatekit.schema import KEY
from gatekit.session import run_concurrently
from gatekit.sources.datasets import load
from gatekit.sources.scratch import scratch_folder
from gatekit.sources.table import Table, scratch_table


def _build_core(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return definitions.core_orders(
        load(spark, data_dir, "staged_orders"), *extra_columns
    )


def _prepare_incremental_build(
    spark: SparkSession, data_dir: str
) -> tuple[Table, QualityGate]:
    core_table = scratch_table(spark, "core-orders")
    _, gate = run_concurrently(
        spark,
        lambda: incremental.update_core_incrementally(
            core_table, load(spark, data_dir, "staged_orders")
        ),
        lambda: QualityGate.of_dataset(spark, data_dir),
    )
    return core_table, gate


def core_orders_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with a surrogate key; totals that are not unsigned decimals are null."""
    return _build_core(spark, data_dir)


def status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, excluding null and cancelled statuses."""
    return definitions.status(_build_core(spark, data_dir))


def total_by_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, including all statuses."""
    return definitions.total_by_status(_build_core(spark, data_dir))


def tax_model(
    spark: SparkSession, data_dir: str, rate: float = TAX_RATE_PERCENT
) -> DataFrame:
    """Calculate the tax for each order."""
    return definitions.tax_calc(_build_core(spark, data_dir), rate)


def percentage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of discount and unit price percentages, and return it."""
    table = scratch_table(spark, "percentages")
    table.replace(definitions.percentage_calc(_build_core(spark, data_dir)))
    return table.read()


def model_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all six models in a new schema and return their row and null counts."""
    layer = ModelLayer(
        spark, scratch_folder(spark, "models"), f"models_{uuid.uuid4().hex}"
    )
    layer.build(load(spark, data_dir, "staged_orders"))
    return layer.describe()


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data tests on the core model and return the failure count per test."""
    return data_tests.run_data_tests(_build_core(spark, data_dir))


def model_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core model rows that fail a data test, once per failed test."""
    return data_tests.failing_rows(_build_core(spark, data_dir))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order ids in the core model with their row counts."""
    return find_duplicate_keys(_build_core(spark, data_dir), KEY)


def data_test_failures_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute data test failures to the runs that loaded the failing rows."""
    return data_tests.failures_by_run(
        _build_core(spark, data_dir, "run_id"), load(spark, data_dir, "run_audit")
    )


def core_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core model from staging, apply the accepted batches incrementally and return it."""
    core_table, gate = _prepare_incremental_build(spark, data_dir)
    incremental.update_core_incrementally(core_table, gate.accepted())
    return core_table.read()


def status_totals_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per status appended by the initial build and each incremental build."""
    core_table, gate = _prepare_incremental_build(spark, data_dir)
    totals_table = scratch_table(spark, "status-totals")
    initial_build_df = core_table.read().withColumnRenamed(
        incremental.ADDED_BY, "batch_id"
    )
    incremental.store_totals(
        totals_table, definitions.total_by_status(initial_build_df, "batch_id")
    )
    incremental.update_core_incrementally(core_table, gate.accepted())
    incremental.store_totals(
        totals_table, incremental.totals_at_builds(core_table.read(), gate.passing())
    )
    return totals_table.read()
