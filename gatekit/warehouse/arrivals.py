"""Order arrival lag and the effect of late arrivals on an id-based high watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import iso_date, utc_day
from gatekit.functions.numbers import order_number
from gatekit.functions.text import differs
from gatekit.operators.groups import first_per_key
from gatekit.operators.joins import lookup
from gatekit.operators.timeline import Timeline
from gatekit.schema import DETAIL_COLUMNS, KEY
from gatekit.sources.scratch import materialize
from gatekit.warehouse.current import LOAD_ORDER, select_keyed_loads


def late_arrivals(warehouse: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Summarise the lag in days between order date and first load, per load date."""
    first_loads = first_per_key(
        select_keyed_loads(warehouse, ["order_date"]), [KEY], LOAD_ORDER
    )
    load_date = utc_day(F.col("loaded_at"))
    lag = F.col("lag")
    lags = first_loads.select(
        load_date.alias("load_date"),
        F.datediff(load_date, iso_date(F.col("order_date"))).alias("lag"),
    )
    # The exact median keeps one counter per distinct lag, so the date range bounds its memory use.
    return lags.groupBy("load_date").agg(
        F.count("*").alias("new_orders"),
        F.count_if(lag.isNull()).alias("undated_orders"),
        F.count_if(lag > allowed_lag_days).alias("late_orders"),
        F.count_if(lag < 0).alias("future_orders"),
        F.median(lag).alias("median_lag"),
        F.max(lag).alias("max_lag"),
    )


def watermark_misses(warehouse: DataFrame) -> DataFrame:
    """Find orders left ``missed`` or ``stale`` by loading only ids above the high watermark."""
    numeric_id = order_number(F.col(KEY))
    numeric_id_loads = warehouse.where(numeric_id.isNotNull())
    max_ids = numeric_id_loads.groupBy("loaded_at").agg(
        F.max(numeric_id).alias("highest")
    )
    watermarks = (
        Timeline.of(materialize(max_ids, "highest-ids"), [], ["loaded_at"])
        .with_earlier(watermark=(F.max, F.col("highest")))
        .rows()
        .select(F.col("loaded_at").alias("first_loaded_at"), "watermark")
    )
    details = F.struct(*DETAIL_COLUMNS)
    sort_key = F.struct(*LOAD_ORDER)
    orders = numeric_id_loads.groupBy(KEY).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min_by(details, sort_key).alias("first"),
        F.max_by(details, sort_key).alias("last"),
    )
    summaries = orders.select(
        KEY,
        "first_loaded_at",
        differs(F.col("first"), F.col("last")).alias("changed"),
        F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"),
    )
    problem = F.when(numeric_id <= F.col("watermark"), "missed").when(
        F.col("changed"), "stale"
    )
    return (
        lookup(summaries, watermarks, ["first_loaded_at"])
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            KEY,
            "problem",
            "first_loaded_at",
            "watermark",
            "first_status",
            "last_status",
        )
    )
