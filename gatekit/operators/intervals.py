"""Point-in-time join against possibly overlapping validity intervals, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.operators.joins import lookup
from gatekit.operators.timeline import Timeline
from gatekit.sources.scratch import materialize

_MAX_MICROS = 2**63 - 1
# Any two timestamps are less than 2**59 microseconds apart.
_LEVELS = 59


def point_in_time_join(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    timestamp_col: str,
    tiebreakers: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Join each point to the ``valid_from`` and ``value_col`` of the covering interval for its key.

    Intervals are half-open, ``[valid_from, valid_to)``; a null ``valid_to`` means open-ended. If
    several cover a point, the latest start is chosen, with ties broken by the smallest value.
    Points are deduplicated on ``key``, ``timestamp_col`` and ``tiebreakers``.

    A single sweep over each key's points and interval starts finds the latest interval. A fallback
    search is needed only where that interval has expired while an earlier one is still active.
    """
    bounds = intervals.where(F.col(key).isNotNull()).select(
        key,
        value_col,
        F.unix_micros("valid_from").alias("_time"),
        F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_MICROS)).alias("_end"),
    )
    candidate = F.struct(
        (-F.col("_time")).alias("age"), F.col(value_col), F.col("_end")
    )
    start_events = bounds.withColumns({"_is_point": F.lit(False), "_best": candidate})
    point_events = points.withColumns(
        {"_is_point": F.lit(True), "_time": F.unix_micros(timestamp_col)}
    )
    events = point_events.unionByName(start_events, allowMissingColumns=True)

    event_time = F.col("_time")
    is_covered = F.col("_best._end") > event_time
    sweep_df = materialize(
        Timeline.of_distinct(
            events,
            [key],
            ["_time", "_is_point", value_col, *tiebreakers],
            [F.desc("_end")],
        )
        .with_earlier(_best=(F.min, F.col("_best")), _end=(F.max, F.col("_end")))
        .rows()
        .where("_is_point")
        .select(
            *points.columns,
            event_time,
            F.when(is_covered, F.col("_best")).alias("_best"),
            F.coalesce(~is_covered & (F.col("_end") > event_time), F.lit(False)).alias(
                "_hidden"
            ),
        ),
        "swept",
    )
    unresolved_df = sweep_df.where("_hidden").drop("_hidden", "_best")
    resolved_df = sweep_df.where(~F.col("_hidden")).drop("_hidden")
    return resolved_df.unionByName(
        _search_cells(unresolved_df, start_events, key)
    ).select(
        *points.columns,
        F.col("_best")[value_col].alias(value_col),
        F.timestamp_micros(-F.col("_best.age")).alias("valid_from"),
    )


def _search_cells(points: DataFrame, start_events: DataFrame, key: str) -> DataFrame:
    """Find the best covering interval for each point with an equi-join on hierarchical time cells.

    Each level divides the time axis into cells of ``2**level`` microseconds. Taken over all levels,
    the first and last cells contained in an interval cover it exactly. Each cell therefore stores
    only its best interval, and each point looks up one cell per level.
    """

    def cell_index(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_level"))

    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))
    point_bounds = points.groupBy(key).agg(
        F.min("_time").alias("_low"), F.max("_time").alias("_high")
    )
    first_cell = -cell_index(-F.greatest("_time", "_low"))
    last_cell = cell_index(F.least(F.col("_end"), F.col("_high") + 1)) - 1
    cell_keys = [key, "_level", "_cell"]
    cells = (
        lookup(start_events, point_bounds, [key], "inner")
        .withColumn("_level", levels)
        .where(first_cell <= last_cell)
        .withColumn("_cell", F.explode(F.array(first_cell, last_cell)))
        .groupBy(*cell_keys)
        .agg(F.min("_best").alias("_best"))
    )
    point_cells = points.withColumn("_level", levels).withColumn(
        "_cell", cell_index(F.col("_time"))
    )
    matched_df = lookup(point_cells, cells, cell_keys, "inner")
    return matched_df.groupBy(*points.columns).agg(F.min("_best").alias("_best"))
