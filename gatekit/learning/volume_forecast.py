"""Forecast daily row counts per table as a baseline for detecting truncated or inflated loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatekit.functions.dates import explode_date_range, utc_day
from gatekit.sources.scratch import materialize

MIN_TRAINING_DAYS = 28
# The trend fit excludes days over this many median absolute deviations from their weekday median.
TREND_TOLERANCE = 3.0
# Maximum number of days to extrapolate the trend past a table's last observed day.
TREND_HORIZON = 28
# Forecasts are capped at this multiple of the table's peak daily volume.
MAX_GROWTH = 2.0


def aggregate_daily_volumes(audit: DataFrame) -> DataFrame:
    """Sum the rows loaded by successful runs per table and UTC day, omitting days without one."""
    grouped = audit.where("success").groupBy(
        "table_name", utc_day(F.col("recorded_at")).alias("day")
    )
    return grouped.agg(F.sum("row_count").alias("volume"))


def _fit(history: DataFrame) -> DataFrame:
    """Fit a growth rate and per-weekday levels for each table, on a log scale.

    Levels are medians because reruns double a day's volume and truncated files reduce it. All
    windows share one shuffle and contain one row per day.
    """
    table_window = Window.partitionBy("table_name")
    weekday_window = Window.partitionBy("table_name", "weekday")
    log_volume = F.col("size")
    day_offset = F.col("age")
    residual = F.col("residual")
    is_inlier = F.abs(residual) <= TREND_TOLERANCE * F.col("spread")
    slope = F.regr_slope(F.when(is_inlier, residual), day_offset).over(table_window)
    detrended = log_volume - F.col("growth") * day_offset
    return (
        history.withColumns(
            {
                "size": F.log1p(F.greatest("volume", F.lit(0))),
                "weekday": F.weekday("day"),
                "days": F.count("*").over(table_window),
                "last_day": F.max("day").over(table_window),
            }
        )
        .where(F.col("days") >= MIN_TRAINING_DAYS)
        .withColumn("age", F.datediff("day", "last_day"))
        .withColumn("residual", log_volume - F.median(log_volume).over(weekday_window))
        .withColumn("spread", F.median(F.abs(residual)).over(table_window))
        .withColumn("growth", F.coalesce(slope, F.lit(0.0)))
        .withColumn("overall", F.median(detrended).over(table_window))
        .groupBy("table_name", "last_day", "growth", "overall")
        .agg(
            F.array(
                *(
                    F.median(F.when(F.col("weekday") == weekday, detrended))
                    for weekday in range(7)
                )
            ).alias("levels"),
            F.max("volume").alias("peak"),
        )
    )


def forecast_volumes(
    audit: DataFrame, start_date: date, num_days: int = 14
) -> DataFrame:
    """Return daily ``expected_rows`` and ``actual_rows``, training only before ``start_date``."""
    volumes = materialize(aggregate_daily_volumes(audit), "volumes")
    day = F.col("day")
    level = F.coalesce(F.col("levels")[F.weekday(day)], "overall")
    days_ahead = F.least(F.datediff(day, "last_day"), F.lit(TREND_HORIZON))
    projected = F.expm1(level + F.col("growth") * days_ahead)
    expected = F.greatest(F.least(projected, F.col("peak") * MAX_GROWTH), F.lit(0.0))
    return (
        _fit(volumes.where(day < F.lit(start_date)))
        .withColumn(
            "day",
            explode_date_range(
                F.lit(start_date), F.lit(start_date + timedelta(num_days - 1))
            ),
        )
        .join(volumes, ["table_name", "day"], "left")
        .select(
            "table_name",
            day.alias("forecast_date"),
            F.col("volume").alias("actual_rows"),
            expected.alias("expected_rows"),
        )
    )
