"""Factories that pair each streaming job with its input stream from a dataset directory.

Each function takes a Spark session, the dataset directory and the job's state directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gatekit.sources.datasets import load, load_stream
from gatekit.streaming.feed import QualityRouting, QuarantineAlerts, StagingUpsert
from gatekit.streaming.jobs import StreamJob
from gatekit.streaming.loads import CurrentStatusCounts, LoadDedupe, StatusChanges
from gatekit.streaming.runs import LoadConfirmation, RunHealth

JobAndInput = tuple[StreamJob, DataFrame]


def quality_routing(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`QualityRouting` job and the order feed stream."""
    return QualityRouting(spark, folder), load_stream(spark, data_dir, "order_feed")


def quarantine_alerts(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`QuarantineAlerts` job and the order feed stream."""
    job = QuarantineAlerts(spark, folder, load(spark, data_dir, "feed_batches"))
    return job, load_stream(spark, data_dir, "order_feed")


def staging_upsert(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`StagingUpsert` job and the order feed stream."""
    job = StagingUpsert(spark, folder, load(spark, data_dir, "feed_batches"))
    return job, load_stream(spark, data_dir, "order_feed")


def load_dedupe(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`LoadDedupe` job and the warehouse load stream."""
    return LoadDedupe(spark, folder), load_stream(spark, data_dir, "warehouse_orders")


def status_changes(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`StatusChanges` job and the warehouse load stream."""
    return StatusChanges(spark, folder), load_stream(
        spark, data_dir, "warehouse_orders"
    )


def current_status_counts(
    spark: SparkSession, data_dir: str, folder: str
) -> JobAndInput:
    """Return a :class:`CurrentStatusCounts` job and the warehouse load stream."""
    return CurrentStatusCounts(spark, folder), load_stream(
        spark, data_dir, "warehouse_orders"
    )


def run_health(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`RunHealth` job and the run report stream."""
    return RunHealth(spark, folder), load_stream(spark, data_dir, "run_reports")


def load_confirmation(spark: SparkSession, data_dir: str, folder: str) -> JobAndInput:
    """Return a :class:`LoadConfirmation` job and the union of the load and audit streams."""
    job = LoadConfirmation(spark, folder)
    loads = load_stream(spark, data_dir, "warehouse_orders")
    return job, job.combine(loads, load_stream(spark, data_dir, "run_audit"))


JOBS = {
    "quality-routing": quality_routing,
    "quarantine-alerts": quarantine_alerts,
    "staging-upsert": staging_upsert,
    "load-dedupe": load_dedupe,
    "status-changes": status_changes,
    "current-status-counts": current_status_counts,
    "run-health": run_health,
    "load-confirmation": load_confirmation,
}
