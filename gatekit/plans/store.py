"""Tables under one root directory, and the load, rollback and reporting steps shared by jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gatekit.loads.append import WAREHOUSE_SCHEMA, append_loads, warehouse_table
from gatekit.loads.staging import roll_back
from gatekit.loads.upsert import upsert_batches
from gatekit.models.layer import DEFAULT_SCHEMA, ModelLayer
from gatekit.operators.merge import delete_keys
from gatekit.quality.quarantine import quarantine_table
from gatekit.session import run_concurrently
from gatekit.sources import files
from gatekit.sources.table import Table

log = logging.getLogger(__name__)

# Report tables that each batch run appends to, with rows tagged by run id.
RUN_REPORTS = (
    "status_counts",
    "column_profiles",
    "rule_breakdowns",
    "multiline_records",
    "alerts",
    "loaded_files",
)


@dataclass(frozen=True)
class Store:
    """All tables for one load target; ``table_name`` identifies the target in the audit log."""

    spark: SparkSession
    root: str
    table_name: str = "orders"

    def table(self, name: str) -> Table:
        """Return any table in the store by name, such as a report table."""
        factories = {"warehouse": warehouse_table, "quarantine": quarantine_table}
        return factories.get(name.rpartition("/")[2], Table)(
            self.spark, f"{self.root}/{name}"
        )

    def table_names(self, prefix: str = "") -> list[str]:
        """Recursively list the names of all tables that have been written."""
        folders = files.list_subfolders(self.spark, f"{self.root}/{prefix}")
        if "versions" in folders:
            return [prefix.removesuffix("/")]
        return [
            name
            for folder in folders
            for name in self.table_names(f"{prefix}{folder}/")
        ]

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the store does not exist."""
        if not files.exists(self.spark, self.root):
            raise FileNotFoundError(f"No store at {self.root}")

    @cached_property
    def staging(self) -> Table:
        """The staging table, holding the latest record for each order."""
        return self.table("staging")

    @cached_property
    def warehouse(self) -> Table:
        """The warehouse table, holding every loaded row, partitioned by load date."""
        return self.table("warehouse")

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table, holding rejected rows as CSV, partitioned by batch."""
        return self.table("quarantine")

    @cached_property
    def audit(self) -> Table:
        """The audit log, with one record per run."""
        return self.table("audit")

    @cached_property
    def journal(self) -> Table:
        """The journal, tracking the progress of each load attempt per batch."""
        return self.table("journal")

    def models(self, schema: str = DEFAULT_SCHEMA) -> ModelLayer:
        """Return the model layer for a target schema."""
        return ModelLayer(self.spark, f"{self.root}/models", schema)

    def load(
        self,
        accepted: DataFrame,
        batch_count: int,
        between: Callable[[], None] | None = None,
    ) -> None:
        """Upsert run-tagged batches into staging, call ``between``, then append to the warehouse.

        The idempotent upsert runs first, so a failure in either step leaves the warehouse
        unchanged and the load can be retried with the same rows.
        """
        upsert_batches(self.staging, accepted, batch_count)
        if between:
            between()
        append_loads(self.warehouse, accepted, days=batch_count)

    def take_back(self, runs: DataFrame) -> None:
        """Roll back the writes of the given runs, identified by ``batch_id`` and ``run_id``."""
        run_ids = runs.select("run_id").coalesce(1).distinct()

        def roll_back_loads() -> None:
            delete_keys(self.warehouse, run_ids)
            if self.staging.exists():
                roll_back(
                    self.staging,
                    self.warehouse.read_or_empty(WAREHOUSE_SCHEMA),
                    run_ids,
                )

        layers = map(
            self.models, files.list_subfolders(self.spark, f"{self.root}/models")
        )
        run_concurrently(
            self.spark,
            roll_back_loads,
            partial(delete_keys, self.quarantine, runs.select("batch_id")),
            *(partial(delete_keys, self.table(name), run_ids) for name in RUN_REPORTS),
            *(partial(layer.take_back, runs) for layer in layers),
        )

    def add_reports(self, batches: DataFrame, **reports: DataFrame) -> None:
        """Append each per-batch report to the table of the same name, tagged with the run id."""
        runs = batches.select("batch_id", "run_id")
        writes = (
            partial(self.table(name).append, runs.join(report, "batch_id"))
            for name, report in reports.items()
        )
        run_concurrently(self.spark, *writes)
        log.info("Added %s under %s", ", ".join(reports), self.root)
