"""Customer dashboard metrics. Customers are keyed by normalised email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.dashboards.sales import is_sale
from gatekit.functions.dates import iso_date
from gatekit.functions.money import tax
from gatekit.functions.numbers import plain_number, sum_or_zero
from gatekit.functions.text import customer_key
from gatekit.operators.groups import top_per_key
from gatekit.schema import KEY, OPEN_STATUSES


def _with_customer_and_order_day(orders: DataFrame) -> DataFrame:
    email = F.col("email")
    return orders.where(email.contains("@")).withColumns(
        {"customer": customer_key(email), "order_day": iso_date(F.col("order_date"))}
    )


def summarize_customers(orders: DataFrame) -> DataFrame:
    """Aggregate order counts by status, spend, tax, and first and last order date per customer."""
    status = F.col("status")
    sale_amount = F.when(is_sale(), plain_number(F.col("total_amount")))
    tax_amount = F.when(is_sale(), tax(F.col("unit_price"), F.col("quantity")))
    return (
        _with_customer_and_order_day(orders)
        .groupBy("customer")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(status.isin(*OPEN_STATUSES)).alias("open_orders"),
            F.count_if(status == "Delivered").alias("delivered_orders"),
            F.count_if(status == "Returned").alias("returned_orders"),
            F.count_if(status == "Cancelled").alias("cancelled_orders"),
            sum_or_zero(sale_amount).alias("total_spent"),
            sum_or_zero(tax_amount).alias("total_tax"),
            F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("last_order_date"),
        )
    )


def get_recent_orders(orders: DataFrame, limit: int = 5) -> DataFrame:
    """Return each customer's most recent orders, ranking null dates last."""
    sort_order = [F.desc_nulls_last("order_day"), F.desc(KEY)]
    recent_orders = top_per_key(
        _with_customer_and_order_day(orders),
        ["customer"],
        sort_order,
        limit,
        "order_rank",
    )
    return recent_orders.select(
        "customer",
        "order_rank",
        KEY,
        "order_day",
        "product_name",
        "total_amount",
        "status",
    )
