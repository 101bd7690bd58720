"""The full-replace job, for an export that always holds all orders.

It looks only for template placeholders. A poor batch is quarantined whole, but is still loaded.
Its journal, audit log, quarantine and reports lie apart from those of the daily job.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.ingest.feed import status_counts
from gatekit.ingest.landing import Delivered, LandingZone, collect_batch_ids
from gatekit.ingest.profile import profile_columns
from gatekit.plans.journal import run_deliveries, roll_back_unfinished
from gatekit.plans.store import Store
from gatekit.quality.diagnostics import rule_breakdown
from gatekit.quality.gate import (
    THRESHOLD,
    check_feed,
    validate_threshold,
    is_damaged,
    score_batches,
    union_damaged_records,
)
from gatekit.quality.quarantine import write_quarantine
from gatekit.quality.rules import PLACEHOLDER_RULES, REASONS, UNKNOWN_STATUS
from gatekit.schema import ORDER_COLUMNS
from gatekit.session import run_concurrently
from gatekit.sources.datasets import empty_dataframe
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table

WAREHOUSE = "warehouse_full"
REPORT_SCHEMA = (
    "batch_id bigint, total_rows bigint, invalid_rows bigint, unknown_status_rows bigint, "
    "quality_score double, quarantined_rows bigint, warehouse_rows bigint"
)


def get_job_store(store: Store) -> Store:
    """Return the nested store in which this job records its runs."""
    return Store(store.spark, f"{store.root}/full_replace", WAREHOUSE)


def run_full_replace(
    store: Store, source_path: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Overwrite the full warehouse table from the pending deliveries and report on each one.

    The report is persisted in the job's journal. Only the last delivery in a backlog is written,
    since it would overwrite the others. Deliveries already processed are not read again.
    """
    validate_threshold(threshold)
    landing = LandingZone(store.spark, source_path)
    job_store = get_job_store(store)
    roll_back_unfinished(job_store)
    process_fn = partial(
        _process_deliveries, job_store, store.table(WAREHOUSE), threshold
    )
    report = run_deliveries(job_store, landing, landing.batches(), process_fn)
    empty_report = empty_dataframe(store.spark, REPORT_SCHEMA)
    if report is None:
        return empty_report
    unrounded_score = F.try_divide(F.col("clean_rows") * 100, "total_rows")
    return report.withColumn("quality_score", unrounded_score).select(
        *empty_report.columns
    )


def _process_deliveries(
    records: Store,
    warehouse: Table,
    threshold: float,
    runs: DataFrame,
    delivered: Delivered,
) -> DataFrame:
    checked_df = union_damaged_records(
        check_feed(delivered.feed(), PLACEHOLDER_RULES), delivered.damaged()
    )
    checked_df = materialize(checked_df, "checked")
    gate_results = score_batches(
        runs,
        checked_df,
        threshold,
        unknown_status_rows=F.count_if(F.col("status") == UNKNOWN_STATUS),
        damaged_rows=F.count_if(is_damaged()),
    )
    gate_results = materialize(gate_results, "verdicts")

    orders = checked_df.where(~is_damaged())
    is_last_batch = F.col("batch_id") == collect_batch_ids(runs)[-1]
    flagged_df = checked_df.join(gate_results.select("batch_id", "passed"), "batch_id")
    quarantine_df = flagged_df.where(is_damaged() | ~F.col("passed")).drop(
        "row_id", "passed"
    )
    quarantine_df = quarantine_df.withColumnRenamed(REASONS, "quarantine_reason")
    run_concurrently(
        records.spark,
        lambda: warehouse.replace(orders.where(is_last_batch).select(*ORDER_COLUMNS)),
        lambda: write_quarantine(records.quarantine, quarantine_df, runs),
        lambda: records.add_reports(
            runs,
            status_counts=status_counts(orders, "batch_id"),
            column_profiles=profile_columns(orders, "batch_id"),
            rule_breakdowns=rule_breakdown(checked_df),
            multiline_records=delivered.multiline(),
        ),
    )

    written_count = F.when(is_last_batch, warehouse.read().count())
    row_count = written_count.otherwise(F.col("total_rows") - F.col("damaged_rows"))
    quarantined_count = F.when(F.col("passed"), F.col("damaged_rows")).otherwise(
        F.col("total_rows")
    )
    report = gate_results.withColumns(
        {"warehouse_rows": row_count, "quarantined_rows": quarantined_count}
    )
    return report.withColumns({"row_count": row_count, "success": F.lit(True)})
