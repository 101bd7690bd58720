"""Queries that run the streaming jobs on all available input in a dataset directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.quality.rules import REASONS
from gatekit.sources.scratch import scratch_folder
from gatekit.streaming import launch


def _run_to_completion(
    spark: SparkSession, data_dir: str, job_factory: Callable[..., launch.JobAndInput]
) -> DataFrame:
    job, stream = job_factory(
        spark, data_dir, scratch_folder(spark, job_factory.__name__)
    )
    return job.drain(stream)


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows to the clean or quarantine partition and count them by batch, sink and reasons."""
    routed = _run_to_completion(spark, data_dir, launch.quality_routing)
    return routed.groupBy("batch_id", "sink", REASONS).agg(
        F.count("*").alias("row_count")
    )


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current alert for each batch with quarantined rows."""
    return _run_to_completion(spark, data_dir, launch.quarantine_alerts)


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a staging table without letting late rows overwrite a newer batch."""
    return _run_to_completion(spark, data_dir, launch.staging_upsert)


def stream_load_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse loads, deduplicated by run and order."""
    return _run_to_completion(spark, data_dir, launch.load_dedupe)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status changes detected in the warehouse load stream."""
    return _run_to_completion(spark, data_dir, launch.status_changes)


def stream_current_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts per region and current status."""
    return _run_to_completion(spark, data_dir, launch.current_status_counts)


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run reports of all tables into hourly windows."""
    return _run_to_completion(spark, data_dir, launch.run_health)


def stream_load_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join loaded rows to audit records and flag those not confirmed within an hour."""
    return _run_to_completion(spark, data_dir, launch.load_confirmation)
