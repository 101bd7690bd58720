"""The daily job, from CSV ingestion to audit logging.

All pending deliveries are processed together at each step. Normally there is only one. After an
outage the whole backlog still takes a single pass over the stored tables, and produces the same
table contents and per-run metrics as running each delivery separately.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.audit.run_log import record_run
from gatekit.errors import DataTestError
from gatekit.functions.dates import utc_day
from gatekit.ingest.feed import status_counts
from gatekit.ingest.landing import FILE_STATE_SCHEMA, Delivered, LandingZone
from gatekit.ingest.profile import profile_columns
from gatekit.loads.upsert import (
    cumulative_batch_window,
    new_run_id,
    row_count_after_batch,
    row_count_after_upsert,
    upsert_changes,
)
from gatekit.models.incremental import ADDED_BY
from gatekit.models.layer import DEFAULT_SCHEMA, ModelLayer
from gatekit.operators.joins import lookup
from gatekit.plans.journal import run_deliveries, roll_back_unfinished
from gatekit.plans.store import Store
from gatekit.quality.diagnostics import rule_breakdown
from gatekit.quality.gate import (
    TALLIED_ROWS,
    THRESHOLD,
    QualityGate,
    validate_threshold,
    is_damaged,
)
from gatekit.quality.quarantine import alerts, invalid_rows, write_quarantine
from gatekit.quality.rules import is_clean
from gatekit.schema import KEY, ORDER_COLUMNS
from gatekit.session import run_concurrently
from gatekit.sources import files
from gatekit.sources.datasets import to_local_relation, empty_dataframe

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "batch_id bigint, run_id string, outcome string, total_rows bigint, clean_rows bigint, "
    "staged_rows bigint, warehouse_rows bigint, core_rows bigint, test_failures bigint, "
    "recorded_rows bigint"
)


def run_daily(
    store: Store,
    source_path: str,
    target_date: date | None = None,
    threshold: float = THRESHOLD,
    dry_run: bool = False,
    model_schema: str = DEFAULT_SCHEMA,
    keep_extra: bool = False,
) -> DataFrame:
    """Process the pending deliveries at ``source_path`` received on or before ``target_date``.

    Returns one row per run with its ``outcome`` (``success``, ``gate_failed`` or ``tests_failed``)
    and the resulting table row counts. Failed tests do not roll back the loads. A dry run reads and
    writes nothing. ``keep_extra`` also loads any extra columns in the files.

    Records with malformed quoting are quarantined with their raw text and count as invalid. A
    delivery that is missing or lacks required columns fails the job after earlier ones finish.
    """
    validate_threshold(threshold)
    empty_report = empty_dataframe(store.spark, REPORT_SCHEMA)
    if dry_run:
        log.info(
            "Dry run: would load %s, as delivered by %s",
            source_path,
            target_date or "now",
        )
        return empty_report

    try:
        files.require(store.spark, source_path)
    except FileNotFoundError:
        record_run(
            store.audit, new_run_id(), store.table_name, row_count=0, success=False
        )
        raise
    roll_back_unfinished(store)
    loaded_files = store.table("loaded_files").read_or_empty(FILE_STATE_SCHEMA)
    landing = LandingZone(store.spark, source_path, loaded_files)
    batches = landing.batches()
    if target_date:
        batches = batches.where(utc_day(F.col("received_at")) <= F.lit(target_date))

    def process_deliveries(runs: DataFrame, delivered: Delivered) -> DataFrame:
        feed = delivered.feed(keep_extra)
        gate = QualityGate.apply(
            runs, feed, threshold, damaged=delivered.damaged(), tallied=True
        )
        file_reports = {"multiline_records": delivered.multiline()}
        if not landing.has_manifest:
            file_reports["loaded_files"] = landing.file_states()
        return _process_batches(store, store.models(model_schema), gate, file_reports)

    report = run_deliveries(store, landing, batches, process_deliveries)
    if report is None:
        return empty_report
    return report.withColumnRenamed("row_count", "recorded_rows").select(
        *empty_report.columns
    )


def require_tests_passed(report: DataFrame) -> None:
    """Raise ``DataTestError`` if the core model failed its data tests in any reported run.

    A quality gate failure does not raise: the batch was rejected and recorded in the audit log.
    """
    (failures,) = report.agg(F.max("test_failures")).first()
    if failures:
        raise DataTestError(f"The core model has {failures} data test failure(s)")


def _process_batches(
    store: Store,
    layer: ModelLayer,
    gate: QualityGate,
    file_reports: dict[str, DataFrame],
) -> DataFrame:
    gate_results = gate.verdicts
    orders = gate.checked.where(~is_damaged())
    order_counts = gate.tallies.where(~is_damaged())
    invalid_df = invalid_rows(gate.checked.drop("row_id"))
    staging_snapshot = store.staging.read() if store.staging.exists() else None

    def compute_upsert_metrics() -> DataFrame:
        changes = upsert_changes(
            staging_snapshot, gate.accepted(), gate_results, gate_results.columns
        )
        return to_local_relation(changes).coalesce(1)

    runs, *_ = run_concurrently(
        store.spark,
        compute_upsert_metrics,
        lambda: _load_and_build(store, layer, gate),
        lambda: write_quarantine(store.quarantine, invalid_df, gate_results),
        lambda: store.add_reports(
            gate_results,
            status_counts=status_counts(order_counts, "batch_id", weight=TALLIED_ROWS),
            column_profiles=profile_columns(orders, "batch_id"),
            rule_breakdowns=rule_breakdown(gate.tallies, weight=TALLIED_ROWS),
            alerts=alerts(gate_results),
            **file_reports,
        ),
    )
    row_counts = {
        "staged_rows": row_count_after_upsert(store.staging),
        "warehouse_rows": row_count_after_batch(
            store.warehouse, F.col("inserted_rows")
        ),
    }
    return _with_outcome(runs, layer).withColumns(row_counts)


def _load_and_build(store: Store, layer: ModelLayer, gate: QualityGate) -> None:
    """Load the accepted rows and update the models.

    The first passing run builds from staging as of that run; later runs build from their own rows.
    Previously staged rows are read only if the model has not processed them yet.
    """
    if not gate.passed:
        return
    staged_df = gate.accepted().select("batch_id", *ORDER_COLUMNS)
    accepted_stats = lookup(
        gate.tallies.where(is_clean()), gate.passing(), ["batch_id"], "left_semi"
    )
    if layer.source_version() != store.staging.version() and store.staging.exists():
        upserted_keys = staged_df.where(F.col("batch_id") == gate.first_passed).select(
            KEY
        )
        unmatched_df = lookup(store.staging.read(), upserted_keys, [KEY], "left_anti")
        staged_df = staged_df.union(
            unmatched_df.select(F.lit(gate.first_passed), *ORDER_COLUMNS)
        )
        # The gate's precomputed aggregates do not cover previously staged rows.
        accepted_stats = None
    store.load(gate.accepted(), gate.passed)
    layer.update(staged_df, store.staging.version(), accepted_stats)


def _with_outcome(runs: DataFrame, layer: ModelLayer) -> DataFrame:
    """Add each run's outcome and the core model's cumulative row and test failure counts."""
    # Rows added by earlier jobs get a null batch_id, which sorts before all current runs.
    batch_totals = (
        layer.totals()
        .join(runs.select("batch_id"), F.col(ADDED_BY) == F.col("batch_id"), "left")
        .groupBy("batch_id")
        .agg(F.sum("rows").alias("rows"), F.sum("failures").alias("failures"))
    )
    failures = F.col("test_failures")
    outcome = F.when(failures == 0, "success").when(failures > 0, "tests_failed")
    return (
        runs.join(batch_totals, "batch_id", "full")
        .fillna(0, ["rows", "failures"])
        .withColumns(
            {
                "core_rows": F.sum("rows").over(cumulative_batch_window()),
                "test_failures": F.when(
                    F.col("passed"), F.sum("failures").over(cumulative_batch_window())
                ),
            }
        )
        .where(F.col("batch_id").isNotNull())
        .drop("rows", "failures")
        .withColumns(
            {
                "outcome": outcome.otherwise("gate_failed"),
                "success": failures.eqNullSafe(0),
                "row_count": F.when(failures > 0, 0).otherwise(F.col("clean_rows")),
            }
        )
    )
