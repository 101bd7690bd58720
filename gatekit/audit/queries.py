"""Audit queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from gatekit.audit import monitoring, run_log
from gatekit.sources.datasets import load
from gatekit.sources.table import working_copy


def run_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending reports to the audit log, once per run, and return the log."""
    audit = working_copy(spark, data_dir, "run_audit")
    run_log.record_runs(
        audit, run_log.deduplicate_reports(load(spark, data_dir, "run_reports"))
    )
    return audit.read()


def run_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's audit record with the warehouse and staging row counts."""
    return run_log.reconcile_runs(
        load(spark, data_dir, "run_audit"),
        load(spark, data_dir, "warehouse_orders"),
        load(spark, data_dir, "staged_orders"),
    )


def run_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's score and row count with its table's previous seven scored runs."""
    return monitoring.compute_quality_trend(load(spark, data_dir, "run_audit"))


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's failure streaks, with their causes and time to recovery."""
    return monitoring.find_failure_streaks(load(spark, data_dir, "run_audit"))


def missed_schedule_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a table's daily load did not run or did not succeed."""
    return monitoring.find_missed_days(load(spark, data_dir, "run_audit"))
