"""Reclaim storage from dropped tables and superseded rows. No job runs this automatically."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.plans.store import Store
from gatekit.sources.datasets import empty_dataframe
from gatekit.sources.table import Table

log = logging.getLogger(__name__)

RECLAIMABLE = "reclaimable_files"
REPORT_SCHEMA = (
    "table_name string, dropped boolean, rows_before bigint, rows_after bigint, "
    "stored_rows bigint, freed_bytes bigint, reclaimable_bytes bigint"
)


def clean_up(store: Store, drop_schema: str | None = None) -> DataFrame:
    """Drop the model schema ``drop_schema``, if given and present, and vacuum unreferenced files.

    Only files written by this application are deleted. Unreferenced files from earlier applications
    are listed in the ``reclaimable_files`` table for the storage owner to delete. Live files are
    never touched, so an interrupted cleanup loses no data and is safe to rerun.

    Returns one row per table with its row counts before and after, the ``stored_rows`` across all
    its remaining files, and the bytes freed and still reclaimable.
    """
    store.require()
    tables = {
        name: store.table(name) for name in store.table_names() if name != RECLAIMABLE
    }
    rows_before = {name: _size(table) for name, table in tables.items()}
    if drop_schema:
        store.models(drop_schema).drop()

    report = []
    reclaimable_dfs = [
        empty_dataframe(store.spark, "table_name string, path string, length bigint")
    ]
    for name, table in tables.items():
        bytes_before = table.stored_bytes()
        table.free_unused()
        rows_after = _size(table)
        unused_files = table.unused_files()
        reclaimable_bytes = 0
        if unused_files:
            reclaimable_dfs.append(
                table.describe_files(unused_files).select(F.lit(name), "path", "length")
            )
            (reclaimable_bytes,) = reclaimable_dfs[-1].agg(F.sum("length")).first()
        stored_rows = rows_after + table.count_rows(unused_files)
        freed_bytes = bytes_before - table.stored_bytes()
        report.append(
            (
                name,
                not table.exists(),
                rows_before[name],
                rows_after,
                stored_rows,
                freed_bytes,
                reclaimable_bytes,
            )
        )
        log.info(
            "Freed %d bytes of %s; %d more can be reclaimed",
            freed_bytes,
            name,
            reclaimable_bytes,
        )
    store.table(RECLAIMABLE).replace(reduce(DataFrame.union, reclaimable_dfs))
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def _size(table: Table) -> int:
    return table.read().count() if table.exists() else 0
