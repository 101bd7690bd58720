"""The append-only warehouse table, partitioned by load date and clustered by run and order."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatekit.functions.dates import utc_day
from gatekit.operators.groups import count_distinct_up_to, first_per_key
from gatekit.operators.joins import lookup
from gatekit.operators.merge import Keys, find_matching_files
from gatekit.schema import KEY, STORED_SCHEMA
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table

log = logging.getLogger(__name__)

WAREHOUSE_SCHEMA = f"{STORED_SCHEMA}, load_date date"
# Without a shuffle each task writes one file per date, so skip it only for loads of a few days.
MAX_UNSHUFFLED_DAYS = 10


def warehouse_table(spark: SparkSession, root: str) -> Table:
    """Return the warehouse table at ``root``. Partitioning and clustering apply only on creation."""
    return Table(spark, root, partition_by=["load_date"], cluster_by=["run_id", KEY])


def with_load_date(rows: DataFrame) -> DataFrame:
    """Add ``load_date``, the UTC date of ``loaded_at``."""
    return rows.withColumn("load_date", utc_day(F.col("loaded_at")))


def append_loads(
    warehouse: Table, rows: DataFrame | None, days: int | None = None
) -> None:
    """Atomically append rows tagged with load metadata, without reading existing data.

    Empty input skips the write. Pass ``days``, an upper bound on the number of distinct load dates,
    to avoid an extra scan of ``rows``.
    """
    if rows is None:
        return
    load_df = with_load_date(rows.drop("batch_id"))
    if days is None:
        days = count_distinct_up_to(load_df, "load_date", MAX_UNSHUFFLED_DAYS + 1)
    if not days:
        log.info("Nothing to append to %s", warehouse.root)
        return
    warehouse.append(
        load_df if days <= MAX_UNSHUFFLED_DAYS else _rebalance_by_day(load_df)
    )


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by ``load_date``, keeping each small date in one task and splitting skewed ones."""
    return rows.hint("rebalance", "load_date")


def compact_retries(warehouse: Table) -> DataFrame:
    """Deduplicate by run and order, keeping the earliest row and rewriting only affected partitions.

    Returns the row counts before and after, and the number of affected runs, for each load date.
    """
    load_keys = [KEY, "run_id", "load_date"]
    # Pre-aggregation limits each window to one row per date, regardless of the duplicate count.
    first_load_date = F.min("load_date").over(Window.partitionBy(KEY, "run_id"))
    before_df = warehouse.read_or_empty(WAREHOUSE_SCHEMA)
    retries = materialize(
        before_df.groupBy(*load_keys)
        .count()
        .withColumn("keeps_one", F.col("load_date") == first_load_date)
        .withColumn("lost", F.col("count") - F.col("keeps_one").cast("int"))
        .where(F.col("lost") > 0),
        "retries",
    )

    affected_files, _ = find_matching_files(
        warehouse, Keys(retries.select("load_date").distinct())
    )
    if affected_files:
        existing = warehouse.read(affected_files)
        unique_rows = lookup(
            existing, retries, load_keys, "left_anti", null_matches=True
        )
        duplicates = lookup(
            existing,
            retries.where("keeps_one"),
            load_keys,
            "left_semi",
            null_matches=True,
        )
        deduplicated = unique_rows.unionByName(
            first_per_key(duplicates, load_keys, ["loaded_at"])
        )
        warehouse.rewrite(affected_files, _rebalance_by_day(deduplicated))

    def count_by_date(rows: DataFrame, alias: str) -> DataFrame:
        return rows.groupBy("load_date").agg(F.count("*").alias(alias))

    affected_runs = retries.groupBy("load_date").agg(
        F.count_distinct("run_id").alias("runs_affected")
    )
    return (
        count_by_date(before_df, "rows_before")
        .join(
            count_by_date(warehouse.read_or_empty(WAREHOUSE_SCHEMA), "rows_after"),
            "load_date",
            "left",
        )
        .join(affected_runs, "load_date", "left")
        .fillna(0)
    )
