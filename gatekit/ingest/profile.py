"""Exact and sketch-based profiling of raw columns. Each profile scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import (
    lenient_number,
    percent_of,
    plain_number,
    sum_or_zero,
)
from gatekit.functions.sketches import distinct_sketch
from gatekit.operators.groups import value_counts
from gatekit.operators.reshape import aggregate_columns
from gatekit.schema import ORDER_COLUMNS

# The columns that should hold numbers for a row to be loaded.
NUMERIC_COLUMNS = ("unit_price", "total_amount", "discount")
# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_columns(
    df: DataFrame, *group_cols: str, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Compute the null percentage and exact distinct count per group and column."""
    total_rows = F.sum("row_count")
    null_rows = sum_or_zero(F.when(F.col("value").isNull(), F.col("row_count")))
    return (
        value_counts(df, group_cols, columns)
        .groupBy(*group_cols, "column_name")
        .agg(
            total_rows.alias("total_rows"),
            null_rows.alias("null_rows"),
            percent_of(null_rows, total_rows).alias("null_pct"),
            F.count("value").alias("distinct_values"),
        )
    )


def coercion_warnings(df: DataFrame, *group_cols: str) -> DataFrame:
    """Report the numeric columns with non-null values that fail to parse, per group."""
    counts = aggregate_columns(
        df,
        group_cols,
        [column for column in NUMERIC_COLUMNS if column in df.columns],
        bad_values=lambda col: F.count_if(
            col.isNotNull() & lenient_number(col).isNull()
        ),
    )
    return counts.where(F.col("bad_values") > 0)


def approx_profile_columns(
    df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Compute exact null and approximate distinct counts, shuffling only one sketch per task."""
    return aggregate_columns(
        df,
        [],
        columns,
        total_rows=lambda col: F.count("*"),
        null_rows=lambda col: F.count_if(col.isNull()),
        approx_distinct=lambda col: F.hll_sketch_estimate(distinct_sketch(col)),
    )


def approx_quantiles(
    df: DataFrame,
    *group_cols: str,
    columns: Sequence[str] = ("quantity", *NUMERIC_COLUMNS),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles per group and column, over the values that parse as plain numbers."""
    numeric_df = df.select(
        *group_cols, *(plain_number(F.col(name)).alias(name) for name in columns)
    )
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = aggregate_columns(
        numeric_df,
        group_cols,
        columns,
        value_count=F.count,
        estimates=lambda col: F.percentile_approx(col, fractions, QUANTILE_ACCURACY),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        summaries.where(F.col("value_count") > 0)
        .select("*", F.explode(by_percentile).alias("pct", "estimate"))
        .select(*group_cols, "column_name", "pct", "value_count", "estimate")
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("order_id", "customer_name", "email", "product_name"),
    support: float = 0.01,
) -> DataFrame:
    """Find all values with a relative frequency of at least ``support``, and none below half of it.

    The sketch tracks enough values to keep its error under a quarter of ``support``, so a
    threshold at three quarters of it satisfies both guarantees.
    """
    top_k = F.lit(int(2 / support))
    max_tracked = F.lit(int(20 / support))
    summaries = aggregate_columns(
        df,
        [],
        columns,
        total_rows=lambda col: F.count("*"),
        top=lambda col: F.call_function("approx_top_k", col, top_k, max_tracked),
    )
    return (
        summaries.select("column_name", F.inline("top"), "total_rows")
        .toDF("column_name", "frequent_value", "approx_rows", "total_rows")
        .where(F.col("frequent_value").isNotNull())
        .where(F.col("approx_rows") >= 0.75 * support * F.col("total_rows"))
    )
