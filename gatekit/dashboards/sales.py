"""Sales by day, region and product, excluding cancelled orders and those with a null status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import explode_date_range, iso_date
from gatekit.functions.numbers import plain_number, sum_or_zero
from gatekit.operators.groups import top_with_share
from gatekit.sources.scratch import materialize


def is_sale() -> Column:
    """Return whether an order counts as a sale. A null status yields null, so filters drop it."""
    return F.col("status") != "Cancelled"


def _total_revenue() -> Column:
    return sum_or_zero(plain_number(F.col("total_amount")))


def _return_count() -> Column:
    return F.count_if(F.col("status") == "Returned")


def aggregate_daily_orders(orders: DataFrame, date_spine: DataFrame) -> DataFrame:
    """Compute order count, revenue and rolling seven-day revenue for each day in the date spine."""
    day = F.col("date_day")
    daily_sales = (
        orders.where(is_sale())
        .groupBy(iso_date(F.col("order_date")).alias("date_day"))
        .agg(F.count("*").alias("order_count"), _total_revenue().alias("revenue"))
    )
    gap_filled_sales = date_spine.join(daily_sales, "date_day", "left").fillna(0)
    return (
        gap_filled_sales.withColumn(
            "week_end", explode_date_range(day, F.date_add(day, 6))
        )
        .groupBy("week_end")
        .agg(
            F.max(day).alias("date_day"),
            F.max_by("order_count", day).alias("order_count"),
            F.max_by("revenue", day).alias("revenue"),
            F.sum("revenue").alias("revenue_7d"),
        )
        .where(day == F.col("week_end"))
        .drop("week_end")
    )


def aggregate_revenue_by_region_month(orders: DataFrame) -> DataFrame:
    """Roll up orders, returns and revenue by region and month, by region, and overall."""
    month = F.trunc(iso_date(F.col("order_date")), "month")
    monthly_sales = (
        orders.where(is_sale())
        .groupBy("order_region", month.alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            _return_count().alias("returned_orders"),
            _total_revenue().alias("revenue"),
        )
    )
    # A rollup of empty input has no grand total, so always add a placeholder row with zero orders.
    zero_row = orders.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("order_count")
    )
    grain = (
        F.when(F.grouping("order_region") == 1, "total")
        .when(F.grouping("order_month") == 1, "region")
        .otherwise("region_month")
    )
    metrics = ("order_count", "returned_orders", "revenue")
    return (
        monthly_sales.unionByName(zero_row, allowMissingColumns=True)
        .rollup("order_region", "order_month")
        .agg(
            grain.alias("grain"),
            *(sum_or_zero(F.col(name)).alias(name) for name in metrics)
        )
        .where((F.col("order_count") > 0) | (F.col("grain") == "total"))
        .select("grain", "order_region", "order_month", *metrics)
    )


def get_top_products(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each region's most ordered products, with regional order share and return rate."""
    counts = (
        orders.where(is_sale())
        .dropna(subset=["order_region", "product_name"])
        .groupBy("order_region", "product_name")
        .agg(
            F.count("*").alias("order_count"),
            (_return_count() / F.count("*")).alias("return_rate"),
        )
    )
    counts = materialize(counts, "product-counts")
    ranked = top_with_share(
        counts, "order_region", "order_count", "product_name", limit, "rank"
    )
    return ranked.select(
        "order_region",
        F.col("rank").alias("product_rank"),
        "product_name",
        "order_count",
        F.col("share").alias("region_share"),
        "return_rate",
    )
