"""On-demand loading of CSV files, with schema validation and a quality gate for each file.

Each file is a separate run, but all files are processed together, so the number of Spark jobs
does not grow with the number of files and one file's failure does not block the others.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.audit.run_log import record_runs
from gatekit.errors import QualityGateError
from gatekit.functions.csv_text import is_record
from gatekit.ingest.lines import read_records
from gatekit.ingest.profile import coercion_warnings, profile_columns
from gatekit.ingest.records import (
    filter_data_records,
    get_extra_column_names,
    parse_orders,
    validate_headers,
)
from gatekit.loads.upsert import new_run_id
from gatekit.operators.groups import pick_and_aggregate
from gatekit.plans.store import Store
from gatekit.quality.gate import THRESHOLD, QualityGate, validate_threshold
from gatekit.quality.quarantine import invalid_rows
from gatekit.schema import STORED_SCHEMA
from gatekit.session import run_concurrently
from gatekit.sources.datasets import create_numbered_df
from gatekit.sources.scratch import materialize

log = logging.getLogger(__name__)

REPORTS = "file_reports"


def run_files(
    store: Store,
    paths: Sequence[str],
    threshold: float = THRESHOLD,
    dry_run: bool = False,
    keep_extra: bool = False,
) -> DataFrame | None:
    """Load the files at ``paths`` in order, then raise an error if any failed validation.

    Arguments are validated first. A dry run stops after that step and returns None.
    """
    validate_threshold(threshold)
    if not paths:
        raise ValueError("Name at least one file to load")
    if dry_run:
        log.info("Dry run: would load %s into %s", ", ".join(paths), store.root)
        return None

    spark = store.spark
    run_ids = create_numbered_df(
        spark, [new_run_id() for _ in paths], "file_id", "run_id"
    )
    files = create_numbered_df(spark, paths, "file_id", "file_name").join(
        run_ids, "file_id"
    )
    files = files.withColumn("received_at", F.lit(datetime.now(UTC)))
    report = load_files(store, files, read_records(spark, paths), threshold, keep_extra)
    require_loaded(report)
    return report


def load_files(
    store: Store,
    files: DataFrame,
    records: DataFrame,
    threshold: float = THRESHOLD,
    keep_extra: bool = False,
) -> DataFrame:
    """Load the files that pass the schema and quality gates, and return a report on every file.

    The ``outcome`` is ``missing``, ``schema_failed``, ``gate_failed`` or ``loaded``. Every file
    that reaches the quality gate is profiled and audited, and its invalid rows are quarantined.
    The full report is appended to ``file_reports``. ``keep_extra`` also loads any extra columns.
    """
    headers = materialize(validate_headers(files, records), "headers")
    valid_files = headers.where("passed").select("file_id", "run_id", "received_at")
    rename_map = {"file_id": "batch_id", "record_no": "row_id"}
    extras = get_extra_column_names(headers.where("passed")) if keep_extra else ()
    feed = parse_orders(records, headers.where("passed"), extras=extras).drop("damage")
    malformed = filter_data_records(records).where(~is_record(F.col("record_text")))
    gate = QualityGate.apply(
        valid_files.withColumnsRenamed(rename_map),
        feed.withColumnsRenamed(rename_map),
        threshold,
    )

    audit = gate.verdicts.withColumns(
        {
            "table_name": F.lit(store.table_name),
            "row_count": F.col("clean_rows"),
            "success": F.col("passed"),
            "recorded_at": F.current_timestamp(),
        }
    )
    try:
        run_concurrently(
            store.spark,
            lambda: store.load(gate.accepted(), gate.passed),
            lambda: _report_findings(store, gate.checked, gate.verdicts),
            lambda: store.add_reports(
                gate.verdicts, damaged_records=malformed.withColumnsRenamed(rename_map)
            ),
        )
    except Exception:
        failed_runs = audit.withColumns(
            {"row_count": F.lit(0), "success": F.lit(False)}
        )
        record_runs(store.audit, failed_runs.drop("quality_score", "invalid_rows"))
        raise
    record_runs(store.audit, audit)
    reports = store.table(REPORTS)
    existing_files = reports.data_files()
    reports.append(_build_report(store, headers, records, gate.verdicts))
    return reports.read(reports.data_files() - existing_files)


def _report_findings(store: Store, validated: DataFrame, verdicts: DataFrame) -> None:
    store.add_reports(
        verdicts,
        column_profiles=profile_columns(validated, "batch_id"),
        coercion_warnings=coercion_warnings(validated, "batch_id"),
        file_quarantine=invalid_rows(validated),
    )
    warnings = store.table("coercion_warnings")
    if not warnings.read().join(verdicts, "run_id", "left_semi").isEmpty():
        log.warning(
            "Numeric columns hold values that are not numbers; see %s", warnings.root
        )


def _build_report(
    store: Store, headers: DataFrame, records: DataFrame, verdicts: DataFrame
) -> DataFrame:
    rows_read = (
        filter_data_records(records)
        .groupBy("file_id")
        .agg(F.count("*").alias("rows_read"))
    )
    staged_by_run = store.staging.read_or_empty(STORED_SCHEMA).groupBy("run_id")
    count_columns = ("rows_read", "total_rows", "clean_rows", "rows_staged")
    counts = (
        verdicts.withColumnsRenamed({"batch_id": "file_id", "passed": "loaded"})
        .join(rows_read, "file_id", "left")
        .join(staged_by_run.agg(F.count("*").alias("rows_staged")), "run_id", "left")
        .select("file_id", "loaded", "quality_score", *count_columns)
        .fillna(0, count_columns)
    )
    outcome = (
        F.when(~F.col("found"), "missing")
        .when(~F.col("passed"), "schema_failed")
        .when(~F.col("loaded"), "gate_failed")
        .otherwise("loaded")
    )
    report = headers.join(counts, "file_id", "left").withColumn("outcome", outcome)
    return report.drop("names", "found", "passed", "loaded")


def require_loaded(report: DataFrame) -> None:
    """Raise ``QualityGateError`` with the failure count if any file in the report was not loaded.

    The message names the first file for each failure type; the stored report lists them all.
    """
    failures = pick_and_aggregate(
        report.where(F.col("outcome") != "loaded"),
        ["outcome"],
        lambda row: F.min_by(row, "file_id"),
        files=F.count("*"),
    ).collect()
    reasons = [
        {
            "missing": f"{file.file_name} was not found or is empty",
            "schema_failed": f"{file.file_name} lacks {file.missing_columns}",
            "gate_failed": f"{file.file_name} is only {file.quality_score} % clean",
        }[file.outcome]
        for file in sorted(failures, key=lambda file: file.file_id)
    ]
    if reasons:
        raise QualityGateError(
            f"{sum(row.files for row in failures)} file(s) were not loaded; the table {REPORTS} "
            f"lists them all. Among them: {'; '.join(reasons)}"
        )
