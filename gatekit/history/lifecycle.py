"""Order status lifecycle metrics, computed from a history that may have integrity violations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatekit.functions.dates import explode_date_range, hours_between, utc_day
from gatekit.functions.text import differs
from gatekit.history.snapshots import is_current_version
from gatekit.operators.groups import first_per_key, with_group_total
from gatekit.operators.intervals import point_in_time_join
from gatekit.operators.joins import lookup
from gatekit.operators.percentiles import exact_percentiles
from gatekit.operators.timeline import Timeline
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize
from gatekit.warehouse.current import select_keyed_loads


def _select_versions(history: DataFrame, *columns: str) -> DataFrame:
    return history.where(F.col(KEY).isNotNull()).select(
        KEY, "status", "valid_from", *columns
    )


def compute_status_durations(history: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the hours each order spent in each status, counting open versions to ``as_of``."""
    hours = hours_between(F.col("valid_from"), F.coalesce("valid_to", F.lit(as_of)))
    return (
        _select_versions(history, "valid_to")
        .distinct()
        .groupBy(KEY, "status")
        .agg(
            F.count("*").alias("version_count"),
            F.sum(F.greatest(hours, F.lit(0.0))).alias("hours_in_status"),
            F.min("valid_from").alias("first_entered_at"),
            F.bool_or(is_current_version()).alias("is_current"),
        )
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each status transition."""
    transitions = (
        Timeline.of_distinct(_select_versions(history), [KEY], ["valid_from", "status"])
        .with_previous(from_status=F.col("status"), since=F.col("valid_from"))
        .rows()
        .where(
            F.col("since").isNotNull() & differs(F.col("from_status"), F.col("status"))
        )
    )
    counts = transitions.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count("*").alias("transition_count"),
        F.avg(hours_between(F.col("since"), F.col("valid_from"))).alias("mean_hours"),
    )
    counts = materialize(counts, "transitions")
    return with_group_total(
        counts, ["from_status"], "transition_count", "departures"
    ).select(
        "from_status",
        "to_status",
        "transition_count",
        (F.col("transition_count") / F.col("departures")).alias("share"),
        "mean_hours",
    )


def compute_time_to_ship(history: DataFrame) -> DataFrame:
    """Compute pending and shipped order counts and hours-to-ship statistics per region."""
    status = F.col("status")
    hours = F.col("hours")
    order_count = F.col("orders")
    pending = _select_versions(history, "order_region").where(status == "Pending")
    first_pending = first_per_key(
        pending.select(KEY, F.col("valid_from").alias("started_at"), "order_region"),
        [KEY],
        ["started_at", "order_region"],
    )
    shipments = (
        lookup(
            _select_versions(history).where(status == "Shipped"),
            first_pending,
            [KEY],
            "inner",
        )
        .where(F.col("valid_from") >= F.col("started_at"))
        .groupBy(KEY)
        .agg(
            F.min(hours_between(F.col("started_at"), F.col("valid_from"))).alias(
                "hours"
            )
        )
    )
    histogram = first_pending.join(shipments, KEY, "left").groupBy(
        "order_region", "hours"
    )
    histogram = materialize(histogram.agg(F.count("*").alias("orders")), "waits")

    shipped_count = F.sum(F.when(hours.isNotNull(), order_count).otherwise(0))
    region_stats = histogram.groupBy("order_region").agg(
        F.sum(order_count).alias("pending_orders"),
        shipped_count.alias("shipped_orders"),
        F.try_divide(F.sum(hours * order_count), shipped_count).alias("mean_hours"),
    )
    percentiles = exact_percentiles(
        histogram, ["order_region"], "hours", "orders", median_hours=0.5, p90_hours=0.9
    )
    return lookup(region_stats, percentiles, ["order_region"], null_matches=True)


def compute_daily_backlog(history: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each UTC day.

    Each version emits a +1 delta on its first day and a -1 after its last, excluding days already
    covered by an earlier version of the same order and status. Only the running totals are
    exploded by date, never the versions. Both windows have at most one row per day per partition.
    """
    last_day = history.agg(utc_day(F.max("valid_from"))).scalar()
    end_exclusive = F.date_add(last_day, 1)
    intervals = (
        _select_versions(history, "valid_to")
        .withColumn("end", F.least(utc_day(F.col("valid_to")), end_exclusive))
        .groupBy(KEY, "status", utc_day(F.col("valid_from")).alias("start"))
        .agg(F.max("end").alias("end"))
    )
    interval_window = Window.partitionBy(KEY, "status").orderBy("start")
    covered_until = F.max("end").over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = F.stack(F.lit(2), F.col("start"), F.lit(1), F.col("end"), F.lit(-1))
    daily_deltas = (
        intervals.withColumn("start", F.greatest(F.col("start"), covered_until))
        .where(F.col("start") < F.col("end"))
        .select("status", deltas.alias("day", "change"))
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"))
    )
    day_window = Window.partitionBy("status").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "order_count": F.sum("change").over(day_window),
            "until": F.lead("day").over(day_window),
        }
    )
    return running_totals.where(F.col("order_count") > 0).select(
        explode_date_range(F.col("day"), F.date_sub("until", 1)).alias("date_day"),
        "status",
        "order_count",
    )


def get_status_at_load_time(warehouse: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each load's status with the snapshot status as of its load time."""
    loads = select_keyed_loads(warehouse, ["status"]).withColumnRenamed(
        "status", "loaded_status"
    )
    joined = point_in_time_join(loads, history, KEY, "loaded_at", ["run_id"], "status")
    status_mismatch = differs(F.col("loaded_status"), F.col("status"))
    return joined.select(
        KEY,
        "run_id",
        "loaded_at",
        "loaded_status",
        F.col("status").alias("snapshot_status"),
        "valid_from",
        F.when(F.col("valid_from").isNotNull(), status_mismatch).alias("differs"),
    )
