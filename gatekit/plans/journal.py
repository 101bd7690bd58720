"""Write-ahead journal that makes a job safe to restart after an interruption at any point.

Each attempt is journaled twice: before it writes anything, with an entry that serves as its failure
record if it crashes, and again on completion. On restart, unfinished attempts are rolled back and
retried under a new run id. The audit log is populated from the journal, so even a killed run gets
exactly one audit record.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.audit.run_log import LOG_SCHEMA, record_runs
from gatekit.ingest.landing import Delivered, LandingZone, collect_batch_ids
from gatekit.operators.groups import first_per_key
from gatekit.plans.store import Store
from gatekit.sources.datasets import to_local_relation

log = logging.getLogger(__name__)

STARTED = "started"
FINISHED = "finished"
UNDONE = "undone"
RETRY_SUFFIX = "-retry"
JOURNAL_SCHEMA = (
    f"batch_id bigint, attempt int, state string, entry_id string, {LOG_SCHEMA}"
)

Work = Callable[[DataFrame], DataFrame]


def read_attempts(store: Store) -> DataFrame:
    """Return each attempt with its latest ``state`` and its audit record fields."""
    return first_per_key(
        _entries(store), ["batch_id", "attempt"], [F.col("state") == STARTED]
    )


def roll_back_unfinished(store: Store) -> None:
    """Roll back all writes made by unfinished attempts."""
    journal = store.journal
    if not journal.exists() or journal.properties().get("last_state") in (
        FINISHED,
        UNDONE,
    ):
        return
    unfinished = to_local_relation(
        read_attempts(store).where(F.col("state") == STARTED)
    )
    if not unfinished.isEmpty():
        log.warning("Undoing attempts that did not finish")
        store.take_back(unfinished)
        _append_entries(store, unfinished, UNDONE)


def run_pending(store: Store, batches: DataFrame, process_fn: Work) -> DataFrame | None:
    """Roll back unfinished attempts, then call ``process_fn`` with the pending ``batches``.

    ``process_fn`` must return them with ``success``, ``row_count``, ``quality_score`` and
    ``invalid_rows`` added. That report is persisted and returned; the result is None if nothing was
    pending. Failures are recorded and the exception propagates.
    """
    roll_back_unfinished(store)
    pending = _next_attempts(store, batches)
    try:
        return None if pending.isEmpty() else _run_attempt(store, pending, process_fn)
    finally:
        _sync_audit_log(store)


def run_deliveries(
    store: Store,
    landing: LandingZone,
    batches: DataFrame,
    process_fn: Callable[[DataFrame, Delivered], DataFrame],
) -> DataFrame | None:
    """Like :func:`run_pending`, but also read the files. Call :func:`roll_back_unfinished` first.

    If a delivery cannot be read, earlier ones are completed, only that one is recorded as failed,
    and its exception is re-raised. Later deliveries stay pending to preserve processing order.
    """
    pending = _next_attempts(store, batches)

    def run_or_bisect(batch_ids: Sequence[int]) -> DataFrame:
        attempts = pending.where(F.col("batch_id").between(batch_ids[0], batch_ids[-1]))
        try:
            delivered = landing.read(batch_ids)
        except Exception:
            if len(batch_ids) == 1:
                _append_entries(store, _mark_crashed(store, attempts), UNDONE)
                raise
        else:
            return _run_attempt(
                store, attempts, lambda runs: process_fn(runs, delivered)
            )
        log.warning(
            "Deliveries %d to %d cannot all be read; trying each half",
            batch_ids[0],
            batch_ids[-1],
        )
        return run_or_bisect(batch_ids[: len(batch_ids) // 2]).unionByName(
            run_or_bisect(batch_ids[len(batch_ids) // 2 :])
        )

    try:
        return (
            run_or_bisect(batch_ids)
            if (batch_ids := collect_batch_ids(pending))
            else None
        )
    finally:
        _sync_audit_log(store)


def _entries(store: Store) -> DataFrame:
    """Read the journal as a single partition.

    With only two rows per delivery, sorting in one task is faster than a shuffle.
    """
    return store.journal.read_or_empty(JOURNAL_SCHEMA).coalesce(1)


def _mark_crashed(store: Store, pending: DataFrame) -> DataFrame:
    return pending.withColumns(
        {
            "table_name": F.lit(store.table_name),
            "success": F.lit(False),
            "row_count": F.lit(0).cast("bigint"),
        }
    )


def _run_attempt(store: Store, pending: DataFrame, process_fn: Work) -> DataFrame:
    started = _mark_crashed(store, pending)
    _append_entries(store, started, STARTED)
    return _append_entries(
        store, process_fn(started.drop("success", "row_count")), FINISHED
    )


def _sync_audit_log(store: Store) -> None:
    """Write missing attempts to the audit log, keeping the lowest ``batch_id`` per run id."""
    if (version := store.journal.version()) > store.audit.properties().get(
        "journal_version", 0
    ):
        records = first_per_key(read_attempts(store), ["run_id"], ["batch_id"])
        record_runs(store.audit, records, journal_version=version)


def _append_entries(store: Store, entries: DataFrame, state: str) -> DataFrame:
    """Append entries to the journal and return them as read back from storage."""
    entry_id = uuid.uuid4().hex
    metadata_cols = {
        "state": F.lit(state),
        "entry_id": F.lit(entry_id),
        "recorded_at": F.now(),
    }
    store.journal.append(
        entries.withColumns(metadata_cols).coalesce(1), last_state=state
    )
    return (
        store.journal.read()
        .where(F.col("entry_id") == entry_id)
        .select(*entries.columns)
    )


def _next_attempts(store: Store, batches: DataFrame) -> DataFrame:
    batch_status = (
        _entries(store)
        .groupBy("batch_id")
        .agg(
            F.max("attempt").alias("tried"),
            F.bool_or(F.col("state") == FINISHED).alias("done"),
        )
    )
    attempt_count = F.coalesce("tried", F.lit(0))
    run_id = F.concat("run_id", F.repeat(F.lit(RETRY_SUFFIX), attempt_count))
    pending = to_local_relation(
        batches.join(batch_status, "batch_id", "left")
        .where(~F.coalesce("done", F.lit(False)))
        .withColumns({"attempt": attempt_count + 1, "run_id": run_id})
        .drop("tried", "done")
    )
    if pending.isEmpty():
        log.info("No delivery is waiting")
    return pending
