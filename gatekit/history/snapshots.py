"""Maintain an SCD Type 2 history. Versions span ``valid_from`` to ``valid_to`` (null if open).

Orders have no update timestamp, so changes are detected by comparing tracked columns.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import iso_date
from gatekit.functions.text import differs
from gatekit.operators.groups import first_per_key
from gatekit.operators.joins import lookup
from gatekit.operators.merge import Keys, find_matching_files, range_partition_by_id
from gatekit.operators.timeline import Timeline
from gatekit.schema import KEY
from gatekit.sources.scratch import staged_copy
from gatekit.sources.table import Table
from gatekit.warehouse.current import select_keyed_loads

PRICE_COLUMNS = ("status", "unit_price", "total_amount", "discount")


def is_current_version() -> Column:
    """Check whether a row is the current (open) version of its order."""
    return F.col("valid_to").isNull()


def _build_snapshot_versions(staged: DataFrame, snapshot_time: datetime) -> DataFrame:
    """Return each order's latest loaded row as an open version valid from ``snapshot_time``."""
    tiebreakers = [name for name in staged.columns if name not in (KEY, "loaded_at")]
    latest_first = [F.desc_nulls_last("loaded_at"), *tiebreakers]
    return first_per_key(
        staged.where(F.col(KEY).isNotNull()), [KEY], latest_first
    ).withColumns(
        {
            "order_day": iso_date(F.col("order_date")),
            "valid_from": F.lit(snapshot_time),
            "valid_to": F.lit(None).cast("timestamp"),
        }
    )


def _filter_new_or_changed(
    versions: DataFrame, history: DataFrame, watched: Sequence[str]
) -> DataFrame:
    """Keep versions whose order has no open version, or one with different ``watched`` values."""
    tracked = F.struct(*watched)
    current = history.where(is_current_version()).groupBy(KEY)
    current = current.agg(
        F.min(tracked).alias("_lowest"), F.max(tracked).alias("_highest")
    )
    has_changed = differs(tracked, F.col("_lowest")) | differs(
        tracked, F.col("_highest")
    )
    return (
        versions.join(current, KEY, "left").where(has_changed).select(*versions.columns)
    )


def take_snapshot(
    history: Table,
    staged: DataFrame,
    snapshot_time: datetime,
    watched: Sequence[str] = ("status",),
) -> None:
    """Close open versions whose ``watched`` columns changed and insert new ones in one commit.

    The merge is idempotent, and orders missing from ``staged`` stay open. Closed and open versions
    go to separate files, with open versions range-partitioned by id. Only files containing an open
    version of a changed order are rewritten, so write volume scales with the changes.
    """
    comment = f"Order versions by {', '.join(watched)}; last snapshot {snapshot_time.isoformat()}"
    if not history.exists():
        history.append(
            range_partition_by_id(_build_snapshot_versions(staged, snapshot_time)),
            comment=comment,
        )
        return

    changed = _filter_new_or_changed(
        _build_snapshot_versions(staged, snapshot_time), history.read(), watched
    )
    with staged_copy(changed, "snapshot") as source:
        changed_keys = Keys(source.select(KEY))
        affected_files, _ = find_matching_files(
            history, changed_keys, among=is_current_version()
        )
        target = history.read(affected_files)
        source_values = source.select(KEY, F.struct(*watched).alias("_now"))
        is_outdated = F.col("_now").isNotNull() & differs(
            F.struct(*watched), F.col("_now")
        )
        joined = lookup(target.where(is_current_version()), source_values, [KEY])
        # Both branches read the same columns so that Spark shuffles the open versions only once.
        closing_time = F.coalesce("valid_to", F.lit(snapshot_time))
        closed = (
            joined.where(is_outdated).withColumn("valid_to", closing_time).drop("_now")
        )
        still_open = joined.where(~is_outdated).drop("_now")
        inserts = source.join(still_open.select(KEY).distinct(), KEY, "left_anti")
        current = still_open.unionByName(inserts, allowMissingColumns=True)
        current = range_partition_by_id(
            current, changed_keys.ranges_to_write(affected_files)
        )
        historical = target.where(~is_current_version()).unionByName(closed)
        merged = historical.unionByName(current, allowMissingColumns=True)
        history.rewrite(affected_files, merged, comment=comment)


def build_history_from_loads(
    warehouse: DataFrame, watched: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Build the full history, with a version for each warehouse load that changes ``watched``."""
    loads = select_keyed_loads(warehouse, watched)
    tracked = F.struct(*watched)
    return (
        Timeline.of_distinct(loads, [KEY], ["loaded_at"], prefer=[F.desc("run_id")])
        .with_previous(previous=tracked)
        .where(differs(tracked, F.col("previous")))
        .with_earlier(earlier_versions=(F.sum, F.lit(1)))
        .with_next(valid_to=F.col("loaded_at"))
        .rows()
        .select(
            KEY,
            (F.coalesce("earlier_versions", F.lit(0)) + 1)
            .cast("int")
            .alias("version_no"),
            *watched,
            "run_id",
            F.col("loaded_at").alias("valid_from"),
            "valid_to",
        )
    )


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Find orders with zero or multiple open versions, empty periods, overlaps or gaps."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    copies = F.col("copies")
    periods = (
        history.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "valid_from", "valid_to")
        .agg(F.count("*").alias("copies"))
        .withColumn("open", is_current_version())
    )
    periods_with_previous = (
        Timeline.of(periods, [KEY], ["valid_from", "open", "valid_to"])
        .with_previous(previous_open=F.col("open"), previous_end=end)
        .rows()
    )

    def sum_if(condition: Column, weight: Column | int) -> Column:
        return F.sum(F.when(condition, weight).otherwise(0))

    # Compare a period's first row with the previous period, and its duplicates with itself.
    overlaps = sum_if(F.col("previous_open") | (F.col("previous_end") > start), 1)
    overlaps += sum_if(is_current_version() | (end > start), copies - 1)
    gaps = sum_if(F.col("previous_end") < start, 1) + sum_if(end < start, copies - 1)
    order_stats = periods_with_previous.groupBy(KEY).agg(
        F.sum(copies).alias("version_count"),
        sum_if(is_current_version(), copies).alias("open_versions"),
        sum_if(end <= start, copies).alias("empty_periods"),
        overlaps.alias("overlap_count"),
        gaps.alias("gap_count"),
    )
    violation_count = (
        F.col("empty_periods") + F.col("overlap_count") + F.col("gap_count")
    )
    return order_stats.where((F.col("open_versions") != 1) | (violation_count > 0))
