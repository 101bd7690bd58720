"""End-to-end jobs over a dataset directory, each starting from an empty temporary store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.ingest.lines import parse_chunks
from gatekit.loads.evolving import explode_extra_values
from gatekit.loads.upsert import upsert_batches
from gatekit.models.layer import COMMENTS
from gatekit.plans.accounting import write_record_ledger
from gatekit.plans.cleanup import clean_up
from gatekit.plans.resumable import attempt_report, simulate_crash_and_restart
from gatekit.plans.store import Store
from gatekit.plans.strict_files import load_files
from gatekit.quality.gate import QualityGate
from gatekit.schema import STORED_SCHEMA
from gatekit.sources.datasets import load
from gatekit.sources.scratch import scratch_folder


def strict_file_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files through the schema and quality gates; return a per-file report."""
    store = Store(spark, scratch_folder(spark, "store"))
    report = load_files(
        store, load(spark, data_dir, "csv_files"), load(spark, data_dir, "csv_records")
    )
    return report.select(
        "file_id", "outcome", "rows_read", "total_rows", "clean_rows", "rows_staged"
    )


def extra_columns_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested files with their extra columns and return the stored extra values."""
    store = Store(spark, scratch_folder(spark, "store"))
    files, records = (
        load(spark, data_dir, name) for name in ("csv_files", "csv_records")
    )
    load_files(store, files, records, keep_extra=True)

    def read_extra_values(target: str) -> DataFrame:
        target_df = store.table(target).read_or_empty(STORED_SCHEMA)
        return explode_extra_values(target_df).select(
            F.lit(target).alias("target"), "*"
        )

    return read_extra_values("staging").union(read_extra_values("warehouse"))


def delivery_record_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every record in the raw files, from headers to accepted orders."""
    store = Store(spark, scratch_folder(spark, "store"))
    chunks = load(spark, data_dir, "raw_file_chunks")
    return write_record_ledger(
        store, chunks.select("file_id").distinct(), parse_chunks(chunks)
    )


def store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build models and load staging, then drop the models and reclaim unused storage."""
    store = Store(spark, scratch_folder(spark, "store"))
    schema = f"models_{uuid.uuid4().hex}"
    store.staging.append(load(spark, data_dir, "staged_orders"))
    store.models(schema).build(store.staging.read())
    upsert_batches(store.staging, QualityGate.of_dataset(spark, data_dir).accepted())
    report = clean_up(store, schema).drop("freed_bytes", "reclaimable_bytes")
    normalized = report.withColumn(
        "table_name", F.substring_index("table_name", "/", -1)
    )
    return normalized.where(F.col("table_name").isin("staging", *COMMENTS))


def crashed_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between staging and warehouse loads, restart, and report each attempt."""
    store = Store(spark, scratch_folder(spark, "store"))
    simulate_crash_and_restart(store, QualityGate.of_dataset(spark, data_dir))
    return attempt_report(store)
