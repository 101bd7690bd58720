"""Build and maintain the six model tables of a target schema."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.models import definitions
from gatekit.models.data_tests import failures_per_row
from gatekit.models.incremental import ADDED_BY, update_core_incrementally
from gatekit.operators.joins import lookup
from gatekit.operators.merge import Keys, find_matching_files
from gatekit.schema import ORDER_SCHEMA
from gatekit.session import run_concurrently
from gatekit.sources import catalog
from gatekit.sources.table import Table

DEFAULT_SCHEMA = "order_models"
CORE, TAX = "core_orders", "tax_calc"
COMMENTS = {
    CORE: "Staged orders with a surrogate key; totals that are not plain numbers are null",
    "status": "Orders per status, without cancelled ones",
    "total_by_status": "Orders per status, every status included",
    TAX: "Tax on price times quantity, per order",
    "percentage_calc": "Discount over total and unit price over quantity, per order",
    "date_spine": "One row per calendar day",
}
# Internal aggregate table stored alongside the models; see ModelLayer.totals.
_TOTALS = "core_totals"


@dataclass(frozen=True)
class ModelLayer:
    """Model tables stored under ``root`` and registered in the catalog under ``schema``."""

    spark: SparkSession
    root: str
    schema: str

    def table(self, model: str) -> Table:
        """Return the table that backs a model."""
        return Table(self.spark, f"{self.root}/{self.schema}/{model}")

    def build(self, staged_df: DataFrame, schema_only: bool = False) -> None:
        """Rebuild every model. ``schema_only`` creates the tables without loading any orders.

        An error fails the build, and models downstream of the failed one keep their previous state.
        """
        core_df = definitions.core_orders(
            staged_df.limit(0) if schema_only else staged_df
        )
        self.table(CORE).replace(
            core_df, comment=COMMENTS[CORE], mark=None, source_version=None
        )
        self.build_dependants()

    def advance(self, staged_df: DataFrame) -> None:
        """Append new orders to the core model without refreshing downstream models."""
        update_core_incrementally(self.table(CORE), staged_df, comment=COMMENTS[CORE])

    def build_dependants(self) -> None:
        """Rebuild downstream models concurrently from the core table, and register all models."""
        self._follow_core(since=None, new_files=())

    def update(
        self,
        staged_df: DataFrame,
        source_version: int | None = None,
        max_ids_df: DataFrame | None = None,
    ) -> None:
        """Append new orders to the core model and refresh downstream models.

        Only the percentage model, which is always overwritten, scans more than the new orders.
        For ``max_ids_df``, see :func:`update_core_incrementally`.
        """
        core_table = self.table(CORE)
        previous_version = core_table.version()
        previous_files = core_table.data_files()
        update_core_incrementally(
            core_table,
            staged_df,
            max_ids_df,
            comment=COMMENTS[CORE],
            source_version=source_version,
        )
        self._follow_core(previous_version, core_table.data_files() - previous_files)

    def source_version(self) -> int | None:
        """Return the staging version the core model was last updated to, if known."""
        return self.table(CORE).properties().get("source_version")

    def take_back(self, batches_df: DataFrame) -> None:
        """Roll back the rows added by the given batches. Drop the tables if no rows would remain."""
        core_table = self.table(CORE)
        batch_ids_df = batches_df.select(F.col("batch_id").alias(ADDED_BY)).distinct()
        if ADDED_BY not in core_table.read_or_empty(ORDER_SCHEMA).columns:
            return
        affected_files, matched_count = find_matching_files(
            core_table, Keys(batch_ids_df)
        )
        if affected_files and matched_count == core_table.read().count():
            self._drop_tables()
        elif affected_files:
            remaining_df = lookup(
                core_table.read(affected_files), batch_ids_df, [ADDED_BY], "left_anti"
            )
            core_table.rewrite(affected_files, remaining_df, mark=None)
            self.build_dependants()

    def totals(self) -> DataFrame:
        """Return the core model's ``rows`` and data test ``failures`` counts per batch and status."""
        core_table = self.table(CORE)
        totals_table = self.table(_TOTALS)
        if totals_table.properties().get("core_version") == core_table.version():
            return totals_table.read().coalesce(1)
        return _compute_totals(core_table.read_or_empty(ORDER_SCHEMA))

    def _follow_core(self, since: int | None, new_files: Collection[str]) -> None:
        """Refresh downstream models, given the core files added after version ``since``."""
        core_table = self.table(CORE)

        def append_or_rebuild(
            name: str, transform: Callable[[DataFrame], DataFrame]
        ) -> Table:
            table = self.table(name)
            properties = {
                "core_version": core_table.version(),
                "comment": COMMENTS.get(name),
            }
            if since and table.properties().get("core_version") == since:
                table.append(transform(core_table.read(new_files)), **properties)
            else:
                table.replace(transform(core_table.read()), **properties)
            return table

        def refresh_status_models() -> None:
            grouped_by_status = (
                append_or_rebuild(_TOTALS, _compute_totals)
                .read()
                .coalesce(1)
                .groupBy("status")
            )
            totals_df = grouped_by_status.agg(F.sum("rows").alias("total_status"))
            stored_totals_df = self._store("total_by_status", totals_df)
            self._store("status", definitions.status_from_totals(stored_totals_df))

        def ensure_date_spine() -> None:
            if since and self.table("date_spine").exists():
                catalog.register(self.table("date_spine"), self.schema, "date_spine")
            else:
                self._store("date_spine", definitions.date_spine(self.spark))

        self.register(core_table, CORE)
        run_concurrently(
            self.spark,
            refresh_status_models,
            lambda: catalog.register(
                append_or_rebuild(TAX, definitions.tax_calc), self.schema, TAX
            ),
            lambda: self._store(
                "percentage_calc", definitions.percentage_calc(core_table.read())
            ),
            ensure_date_spine,
        )

    def _store(self, model: str, df: DataFrame) -> DataFrame:
        table = self.table(model)
        table.replace(df, comment=COMMENTS[model])
        catalog.register(table, self.schema, model)
        return table.read()

    def register(self, table: Table, name: str) -> None:
        """Register a table in the catalog as ``name``, creating this layer's schema if needed."""
        catalog.create_schema(self.spark, self.schema, f"{self.root}/{self.schema}.db")
        catalog.register(table, self.schema, name)

    def drop(self) -> None:
        """Drop the schema and its tables, so the next build starts from scratch."""
        catalog.drop_schema(self.spark, self.schema)
        self._drop_tables()

    def _drop_tables(self) -> None:
        """Drop all model tables, the core model last so that an interrupted drop can be retried."""
        for model in (_TOTALS, *reversed(COMMENTS)):
            catalog.unregister(self.spark, self.schema, model)
            self.table(model).drop()

    def describe(self) -> DataFrame:
        """Return the row count and null count of each model table."""
        return reduce(DataFrame.unionByName, map(self._describe, COMMENTS))

    def _describe(self, model: str) -> DataFrame:
        df = self.table(model).read()
        null_count = sum(F.count_if(F.col(column).isNull()) for column in df.columns)
        return df.agg(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            null_count.alias("null_cells"),
        )


def _compute_totals(core: DataFrame) -> DataFrame:
    """Count rows and data test failures per batch and status.

    A fully rebuilt model does not record which batch added each row, so its batch id is null.
    """
    added_by = (
        F.col(ADDED_BY) if ADDED_BY in core.columns else F.lit(None).cast("bigint")
    )
    return core.groupBy(added_by.alias(ADDED_BY), "status").agg(
        F.count("*").alias("rows"), F.sum(failures_per_row()).alias("failures")
    )
