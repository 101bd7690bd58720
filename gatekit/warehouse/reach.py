"""Approximate distinct order and customer counts over any date range, from daily HLL sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import explode_date_range, utc_day
from gatekit.functions.sketches import distinct_sketch
from gatekit.functions.text import customer_key
from gatekit.schema import KEY


def daily_summaries(warehouse: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of orders and customers per load date."""
    return warehouse.groupBy(utc_day(F.col("loaded_at")).alias("load_date")).agg(
        F.count("*").alias("loaded_rows"),
        distinct_sketch(F.col(KEY)).alias("orders"),
        distinct_sketch(customer_key(F.col("email"))).alias("customers"),
    )


def estimate_rolling_reach(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Count rows and estimate distinct orders and customers per trailing ``days``-day window.

    Each window ends on a load date. A date may have several summaries, so summaries for new loads
    can simply be appended.
    """
    day = F.col("load_date")
    return (
        summaries.withColumn(
            "window_end", explode_date_range(day, F.date_add(day, days - 1))
        )
        .groupBy("window_end")
        .agg(
            F.max(day).alias("load_date"),
            F.sum("loaded_rows").alias("window_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
        .where(day == F.col("window_end"))
        .drop("window_end")
    )
