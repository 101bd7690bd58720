"""Incremental models, which are appended to on each load instead of being rebuilt.

The core model only loads orders whose id is above its high watermark. This is cheap, but skips
late-arriving and updated orders; ``warehouse.arrivals.watermark_misses`` reports those.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatekit.functions.numbers import order_number
from gatekit.loads.upsert import cumulative_batch_window
from gatekit.models.definitions import core_orders, total_by_status
from gatekit.operators.joins import lookup
from gatekit.schema import KEY
from gatekit.sources.datasets import to_local_relation
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table

ADDED_BY = "added_by_batch"


def update_core_incrementally(
    core_table: Table,
    staged_df: DataFrame,
    max_ids_df: DataFrame | None = None,
    **properties: Any
) -> None:
    """Append orders above the watermark to the core model, or build it in full if it is missing.

    These ids are not in the model yet, so an append is equivalent to a merge. Rows with a
    ``batch_id`` are treated as one build per batch, in order. They are committed atomically with
    the new watermark (the ``mark`` table property), so an interrupted build leaves no partial
    state and reruns are idempotent. Any other writer must set ``mark`` to None so that it is
    recomputed.

    If the ``highest`` order number per ``batch_id``, or per part of a batch, is already known,
    pass it as ``max_ids_df`` to avoid an extra scan.
    """
    is_initial_build = not core_table.exists()
    numeric_id = order_number(F.col(KEY))
    if "batch_id" not in staged_df.columns:
        staged_df = staged_df.withColumn("batch_id", F.lit(None).cast("bigint"))
    if max_ids_df is None:
        max_ids_df = staged_df.select("batch_id", numeric_id.alias("highest"))
    watermark = core_table.properties().get("mark")
    if not is_initial_build:
        if watermark is None:
            (watermark,) = core_table.read().agg(F.max(numeric_id)).first()
        # A literal watermark filters out old orders at read time, before any shuffle.
        staged_df = staged_df.where(_is_above_watermark(numeric_id, watermark))
        max_ids_df = max_ids_df.where(_is_above_watermark(F.col("highest"), watermark))

    batch_max_df = to_local_relation(
        max_ids_df.groupBy("batch_id").agg(F.max("highest").alias("highest"))
    )
    batch_max_ids = [batch.highest for batch in batch_max_df.collect()]
    new_df = (
        _filter_above_watermark(staged_df, batch_max_df, is_initial_build)
        if len(batch_max_ids) > 1
        else staged_df
    )
    new_core_df = core_orders(new_df, "batch_id").withColumnRenamed(
        "batch_id", ADDED_BY
    )
    core_table.append(
        new_core_df,
        mark=max(set(batch_max_ids) - {None}, default=watermark),
        **properties
    )


def _is_above_watermark(numeric_id: Column, watermark: int | None) -> Column:
    return numeric_id.isNotNull() if watermark is None else numeric_id > watermark


def _filter_above_watermark(
    staged_df: DataFrame, batch_max_df: DataFrame, is_initial_build: bool
) -> DataFrame:
    """Keep rows whose numeric id exceeds the maximum id of all earlier batches.

    On an initial build, the first batch is kept in full.
    """
    numeric_id = order_number(F.col(KEY))
    preceding_window = cumulative_batch_window(last=-1)
    watermarks_df = batch_max_df.coalesce(1).select(
        "batch_id",
        F.max("highest").over(preceding_window).alias("mark"),
        ((F.count("*").over(preceding_window) == 0) & is_initial_build).alias(
            "in_full"
        ),
    )
    above_watermark = F.coalesce(numeric_id > F.col("mark"), numeric_id.isNotNull())
    joined_df = lookup(
        staged_df, watermarks_df, ["batch_id"], "inner", null_matches=True
    )
    return joined_df.where(F.col("in_full") | above_watermark)


def totals_at_builds(core_df: DataFrame, builds_df: DataFrame) -> DataFrame:
    """Return the core model's totals per status as of each build in ``builds_df``.

    The model is append-only, so these are running sums of the counts per status and batch, which
    avoids one table scan per build. Rows that predate the first build are included in every build.
    """
    batch_counts_df = total_by_status(core_df, ADDED_BY).withColumnRenamed(
        ADDED_BY, "batch_id"
    )
    batch_counts_df = materialize(batch_counts_df, "added-orders")
    batch_index_df = (
        batch_counts_df.select("batch_id")
        .unionByName(builds_df.select("batch_id"))
        .distinct()
        .withColumn("step", F.count("*").over(cumulative_batch_window()))
        .withColumn(
            "steps",
            F.count("*").over(cumulative_batch_window(Window.unboundedFollowing)),
        )
    )
    # Each status has at most one row per batch here.
    status_window = Window.partitionBy("status").orderBy("step")
    last_step = F.coalesce(F.lead("step").over(status_window) - 1, F.col("steps"))
    running_totals_df = lookup(
        batch_counts_df, batch_index_df, ["batch_id"], "inner", null_matches=True
    ).select(
        "status",
        F.sum("total_status").over(status_window).alias("total_status"),
        F.sequence("step", last_step).alias("held_during"),
    )
    return (
        running_totals_df.withColumn("step", F.explode("held_during"))
        .join(batch_index_df, "step")
        .join(builds_df, "batch_id", "left_semi")
        .select("batch_id", "status", "total_status")
    )


def store_totals(
    table: Table, totals_df: DataFrame, full_refresh: bool = False
) -> None:
    """Append a build's totals to the table, or overwrite it if ``full_refresh`` is set."""
    if full_refresh:
        table.replace(totals_df)
    else:
        table.append(totals_df)
