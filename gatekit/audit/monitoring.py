"""Monitor table loads via the audit log for quality degradation, outages and missed days."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatekit.functions.dates import explode_date_range, hours_between, utc_day
from gatekit.operators.timeline import Timeline

RUN_ORDER = ("recorded_at", "run_id")


def compute_quality_trend(audit: DataFrame, baseline_size: int = 7) -> DataFrame:
    """Compare each scored run's quality and row count with its table's preceding scored runs."""
    score = F.col("quality_score")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_size, -1)
        return {
            "baseline_runs": F.count("*").over(baseline_window).cast("int"),
            "score_sum": F.sum(score).over(baseline_window),
            "lowest_score": F.min(score).over(baseline_window),
            "mean_rows": F.avg("row_count").over(baseline_window),
        }

    scored_runs = Timeline.of(audit.where(score.isNotNull()), ["table_name"], RUN_ORDER)
    run_count = F.col("baseline_runs")
    return (
        scored_runs.with_neighbours(build_baseline_columns, reach=baseline_size)
        .rows()
        .select(
            "run_id",
            "table_name",
            score,
            run_count,
            F.try_divide(F.col("score_sum").cast("double"), run_count).alias(
                "baseline_score"
            ),
            F.try_divide("row_count", "mean_rows").alias("volume_ratio"),
            ((run_count == baseline_size) & (score < F.col("lowest_score"))).alias(
                "new_low"
            ),
        )
    )


def find_failure_streaks(audit: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failed runs, with their recovery times.

    The count of prior successes is the grouping key: it is the same for every failure in a streak
    and for the successful run that ends it.
    """
    success = F.col("success")
    streaks = (
        Timeline.of(audit, ["table_name"], RUN_ORDER)
        .with_earlier(successes=(F.sum, success.cast("int")))
        .rows()
        .groupBy("table_name", F.coalesce("successes", F.lit(0)))
        .agg(
            F.min(F.struct(*RUN_ORDER)).alias("first"),
            F.count_if(~success).alias("failed_runs"),
            F.count_if(~success & F.col("quality_score").isNotNull()).alias(
                "gate_failures"
            ),
            F.max(F.when(success, F.col("recorded_at"))).alias("recovered_at"),
        )
    )
    started_at = F.col("first.recorded_at")
    return streaks.where(F.col("failed_runs") > 0).select(
        F.col("first.run_id").alias("first_run_id"),
        "table_name",
        started_at.alias("started_at"),
        "failed_runs",
        "gate_failures",
        "recovered_at",
        hours_between(started_at, F.col("recovered_at")).alias("hours_to_recover"),
    )


def find_missed_days(audit: DataFrame) -> DataFrame:
    """Return UTC dates with no successful run, from a table's first run to the end of the log."""
    day, run_date = F.col("day"), F.col("run_date")
    last_day = audit.agg(utc_day(F.max("recorded_at"))).scalar()
    daily_runs = audit.groupBy(
        "table_name", utc_day(F.col("recorded_at")).alias("day")
    ).agg(F.count("*").alias("runs"), F.bool_or("success").alias("succeeded"))
    # Each window partition has at most one row per day, regardless of the number of runs.
    window = Window.partitionBy("table_name").orderBy("day")
    date_ranges = daily_runs.withColumns(
        {
            "last_success": F.max(F.when(F.col("succeeded"), day)).over(window),
            "until": F.coalesce(F.date_sub(F.lead(day).over(window), 1), last_day),
        }
    )
    first_missed = F.when(F.col("succeeded"), F.date_add(day, 1)).otherwise(day)
    return date_ranges.withColumn(
        "run_date", explode_date_range(first_missed, F.col("until"))
    ).select(
        "table_name",
        run_date,
        F.when(run_date == day, F.col("runs")).otherwise(0).alias("failed_runs"),
        F.datediff(run_date, "last_success").alias("days_stale"),
    )
