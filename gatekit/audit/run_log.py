"""Write one audit record per run and reconcile the records against stored row counts."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatekit.operators.groups import first_per_key
from gatekit.schema import AUDIT_SCHEMA
from gatekit.sources.datasets import empty_dataframe
from gatekit.sources.table import Table

log = logging.getLogger(__name__)

# New logs use bigint counts, as one run may load billions of rows. Existing logs keep their types.
LOG_SCHEMA = AUDIT_SCHEMA.replace(" int", " bigint")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the earliest report (lowest ``report_id``) for each run."""
    return first_per_key(reports, ["run_id"], ["report_id"])


def record_runs(audit: Table, records: DataFrame, **properties: Any) -> bool:
    """Append records, one per run, whose ``run_id`` is not already in the audit log.

    Creates the log if needed and adds any missing quality columns to its schema. On error, logs
    the exception and returns False, so auditing never fails a successful run or masks a failed
    run's error.
    """
    try:
        existing = audit.read_or_empty(LOG_SCHEMA)
        dtypes = {
            **dict(empty_dataframe(audit.spark, LOG_SCHEMA).dtypes),
            **dict(existing.dtypes),
        }
        new_records = records.join(existing, "run_id", "left_anti")
        schema = StructType.fromDDL(", ".join(map(" ".join, dtypes.items())))
        audit.append(new_records.to(schema), **properties)
    except Exception:
        log.exception("Could not record runs in %s", audit.root)
        return False
    return True


def record_run(
    audit: Table,
    run_id: str,
    table_name: str,
    row_count: int,
    success: bool = True,
    quality_score: float | None = None,
    invalid_rows: int | None = None,
) -> bool:
    """Record a single run with the current timestamp. See :func:`record_runs`."""
    record = audit.spark.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id"),
        F.lit(table_name).alias("table_name"),
        F.lit(row_count).alias("row_count"),
        F.lit(success).alias("success"),
        F.current_timestamp().alias("recorded_at"),
        F.lit(quality_score).alias("quality_score"),
        F.lit(invalid_rows).alias("invalid_rows"),
    )
    return record_runs(audit, record)


def reconcile_runs(
    audit: DataFrame,
    warehouse: DataFrame,
    staged: DataFrame,
    table_name: str = "orders",
) -> DataFrame:
    """Compare each run's audit record with its actual row counts and assign a ``verdict``.

    Staging may validly have fewer rows than recorded, since later runs overwrite them.
    """
    records = audit.where(F.col("table_name") == table_name).select(
        "run_id", "success", F.col("row_count").cast("bigint").alias("recorded_rows")
    )
    success = F.col("success")
    warehouse_rows = F.col("warehouse_rows")
    verdict = (
        F.when(success.isNull(), "unaudited")
        .when(
            ~success & (warehouse_rows + F.col("staged_rows") > 0), "failed_but_loaded"
        )
        .when(success & (warehouse_rows != F.col("recorded_rows")), "count_mismatch")
        .otherwise("ok")
    )
    return (
        records.join(count_rows_per_run(warehouse, staged), "run_id", "full")
        .fillna(0, ["warehouse_rows", "staged_rows"])
        .withColumn("verdict", verdict)
    )


def count_rows_per_run(warehouse: DataFrame, staged: DataFrame) -> DataFrame:
    """Count warehouse and staging rows per ``run_id``."""
    tagged_rows = warehouse.select("run_id", F.lit(False).alias("staged")).unionByName(
        staged.select("run_id", F.lit(True).alias("staged"))
    )
    return (
        tagged_rows.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count_if(~F.col("staged")).alias("warehouse_rows"),
            F.count_if("staged").alias("staged_rows"),
        )
    )
