"""Model definitions. Each model is a function of its upstream table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatekit.functions.money import TAX_RATE_PERCENT, percentage, tax
from gatekit.functions.numbers import keep_if_plain_number
from gatekit.functions.text import surrogate_key
from gatekit.ingest.feed import status_counts
from gatekit.schema import KEY, ORDER_COLUMNS

# Date range covered by the dashboards; the end date is exclusive.
SPINE_START = date(2026, 1, 1)
SPINE_END = date(2030, 12, 31)


def core_orders(staged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return orders with a surrogate key, setting totals that are not unsigned decimals to null."""
    order_sk = surrogate_key(F.col(KEY), F.col("customer_name"))
    return staged_df.select(
        order_sk.alias("order_sk"), *ORDER_COLUMNS, *extra_columns
    ).withColumn("total_amount", keep_if_plain_number(F.col("total_amount")))


def status(core: DataFrame) -> DataFrame:
    """Count orders per status, excluding null and cancelled statuses."""
    return status_counts(core)


def status_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive :func:`status` from the output of :func:`total_by_status` instead of the orders."""
    non_cancelled_df = totals_df.where(F.col("status") != "Cancelled")
    return non_cancelled_df.withColumnRenamed("total_status", "order_count")


def total_by_status(core: DataFrame, *group_columns: str) -> DataFrame:
    """Count orders per status, including all statuses."""
    return core.groupBy(*group_columns, "status").agg(
        F.count("*").alias("total_status")
    )


def tax_calc(core: DataFrame, rate: float = TAX_RATE_PERCENT) -> DataFrame:
    """Calculate the tax on unit price times quantity for each order."""
    tax_amount = tax(F.col("unit_price"), F.col("quantity"), rate)
    return core.select(KEY, "total_amount", tax_amount.alias("tax_amount"))


def percentage_calc(core: DataFrame) -> DataFrame:
    """Calculate discount / total and unit price / quantity as percentages for each order."""
    return core.select(
        KEY,
        percentage(F.col("discount"), F.col("total_amount")).alias(
            "discount_percentage"
        ),
        percentage(F.col("unit_price"), F.col("quantity")).alias(
            "unitprice_percentage"
        ),
    )


def date_spine(
    spark: SparkSession, start: date = SPINE_START, end: date = SPINE_END
) -> DataFrame:
    """Generate one row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets_df = spark.range((end - start).days, numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )
