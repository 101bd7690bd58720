"""Estimate price bounds per product, to catch misplaced decimal points that pass the rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import plain_number
from gatekit.operators.joins import lookup
from gatekit.sources.scratch import materialize

PRODUCT = "product_name"


def price_bounds(
    orders: DataFrame, num_stddevs: float = 3.0, tolerance: float = 0.005
) -> DataFrame:
    """Remove each product's price outliers by iterative sigma clipping and summarise the rest.

    A price is an outlier if it is more than ``num_stddevs`` standard deviations plus ``tolerance``
    from the mean of the remaining prices. These always form a range, so each iteration's state is
    one row per product, and only for the products that have not yet converged.
    """
    price = F.col("price")
    valid_prices = orders.select(
        PRODUCT, plain_number(F.col("unit_price")).alias("price")
    ).dropna()
    price_counts = materialize(valid_prices.groupBy(PRODUCT, "price").count(), "prices")

    def is_outlier(value: Column) -> Column:
        return (
            F.abs(value - F.col("mean_price"))
            > num_stddevs * F.col("deviation") + tolerance
        )

    initial_stats = price_counts.groupBy(PRODUCT).agg(
        F.sum("count").alias("price_count"), _most_frequent_price().alias("pivot")
    )
    state = _summarise_prices(
        lookup(price_counts, initial_stats, [PRODUCT], "inner"), passes=0
    )
    has_outliers = is_outlier(F.col("low_price")) | is_outlier(F.col("high_price"))
    converged = [state.where(~has_outliers)]
    while not state.where(has_outliers).isEmpty():
        candidates = lookup(price_counts, state.where(has_outliers), [PRODUCT], "inner")
        is_inlier = price.between(
            F.col("low_price"), F.col("high_price")
        ) & ~is_outlier(price)
        state = _summarise_prices(candidates.where(is_inlier), passes=len(converged))
        converged.append(state.where(~has_outliers))
    return reduce(DataFrame.unionByName, converged).drop("deviation", "pivot")


def _most_frequent_price() -> Column:
    return F.max(F.struct("count", "price"))["price"]


def _summarise_prices(inliers: DataFrame, passes: int) -> DataFrame:
    # Compute moments around a frequent price to avoid catastrophic cancellation in the variance.
    offset = F.col("price") - F.col("pivot")
    weight = F.col("count")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    summary = inliers.groupBy(PRODUCT, "price_count").agg(
        (F.col("price_count") - F.sum(weight)).alias("outlier_count"),
        F.lit(passes).alias("round_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        (F.max("pivot") + mean_offset).alias("mean_price"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("deviation"),
        _most_frequent_price().alias("pivot"),
    )
    return materialize(summary, "price-bounds")
