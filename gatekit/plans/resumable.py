"""A minimal quality-gated load, and a simulation of its recovery from a mid-load crash."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.audit.run_log import LOG_SCHEMA, count_rows_per_run
from gatekit.ingest.landing import collect_batch_ids
from gatekit.plans.journal import read_attempts, run_pending
from gatekit.plans.store import Store
from gatekit.quality.gate import QualityGate
from gatekit.schema import STORED_SCHEMA
from gatekit.sources.datasets import to_local_relation
from gatekit.sources.scratch import staged_copy

log = logging.getLogger(__name__)

# A load scans its input up to four times, and writing a row costs about as much as a dozen reads.
# Materializing the input is therefore only worthwhile up to this fraction of all validated rows.
MAX_COPY_FRACTION = 0.2


class SimulatedCrash(RuntimeError):
    """Failure injected by the crash recovery simulation."""


def load_pending(
    store: Store,
    gate: QualityGate,
    predicate: Column,
    between: Callable[[], None] | None = None,
) -> None:
    """Load the gate's batches that match ``predicate``, skipping those already completed.

    ``between`` is called between the staging and warehouse loads.
    """

    def load_batches(pending: DataFrame) -> DataFrame:
        runs = to_local_relation(pending.join(gate.verdicts.drop("run_id"), "batch_id"))
        passed_ids = collect_batch_ids(runs.where("passed"))
        subset = QualityGate(
            gate.checked, runs, len(passed_ids), min(passed_ids, default=None)
        )
        with _rows_to_load(subset, gate) as accepted:
            store.load(accepted, subset.passed, between)
        return runs.withColumns(
            {"success": F.col("passed"), "row_count": F.col("clean_rows")}
        )

    run_pending(
        store, gate.verdicts.where(predicate).select("batch_id", "run_id"), load_batches
    )


def _rows_to_load(
    subset: QualityGate, full_gate: QualityGate
) -> AbstractContextManager[DataFrame]:
    """Provide the subset's accepted rows, materializing small subsets to avoid full rescans."""
    accepted_count = sum(
        count for (count,) in subset.passing().select("clean_rows").collect()
    )
    total_count = sum(
        count for (count,) in full_gate.verdicts.select("total_rows").collect()
    )
    if 0 < accepted_count <= MAX_COPY_FRACTION * total_count:
        return staged_copy(subset.accepted(), "accepted")
    return nullcontext(subset.accepted())


def simulate_crash_and_restart(store: Store, gate: QualityGate) -> None:
    """Load the batches, crash the last passing one between staging and warehouse, then restart.

    The restart has no knowledge of the crash: it receives all batches and a new store instance.
    """

    def inject_crash() -> None:
        raise SimulatedCrash("Stopped between staging and warehouse")

    gate = replace(gate, verdicts=to_local_relation(gate.verdicts))
    last_passed_id = max(collect_batch_ids(gate.passing()), default=None)
    if last_passed_id is not None:
        load_pending(store, gate, F.col("batch_id") < last_passed_id)
        try:
            load_pending(
                store, gate, F.col("batch_id") <= last_passed_id, between=inject_crash
            )
        except SimulatedCrash as error:
            log.info("Batch %d: %s", last_passed_id, error)
    load_pending(Store(store.spark, store.root, store.table_name), gate, F.lit(True))


def attempt_report(store: Store) -> DataFrame:
    """Return each attempt's audit record with its current staging and warehouse row counts."""
    row_counts = count_rows_per_run(
        store.warehouse.read_or_empty(STORED_SCHEMA),
        store.staging.read_or_empty(STORED_SCHEMA),
    )
    return (
        read_attempts(store)
        .select("batch_id", "attempt", "run_id")
        .join(store.audit.read_or_empty(LOG_SCHEMA), "run_id", "left")
        .join(row_counts, "run_id", "left")
        .fillna(0, ["staged_rows", "warehouse_rows"])
        .select(
            "batch_id",
            "attempt",
            "run_id",
            "success",
            "row_count",
            "staged_rows",
            "warehouse_rows",
        )
    )
