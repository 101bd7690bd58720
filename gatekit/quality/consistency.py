"""Checks for issues that single-value rules miss: mismatched totals and distribution drift."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import cast_if_matches, sum_or_zero
from gatekit.operators.groups import value_counts, with_group_total
from gatekit.operators.joins import lookup
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize

CENT = Decimal("0.01")
# Matches amounts with few enough digits to multiply as decimals without losing precision.
EXACT_AMOUNT = r"[0-9]{1,9}(?:\.[0-9]{0,2})?"
DRIFT_COLUMNS = ("product_name", "order_region", "status", "discount")


def find_total_mismatches(orders: DataFrame, tolerance: Decimal = CENT) -> DataFrame:
    """Return orders whose total differs from quantity * discounted price, using exact decimals."""
    quantity, price, discount, total = (
        cast_if_matches(F.col(column), EXACT_AMOUNT, "decimal(11,2)")
        for column in ("quantity", "unit_price", "discount", "total_amount")
    )
    paid_percent = F.when(discount <= 100, (100 - discount).try_cast("decimal(5,2)"))
    expected = quantity * price * paid_percent * F.lit(CENT)
    return orders.where(F.abs(total - expected) > F.lit(tolerance)).select(
        KEY,
        "run_id",
        "total_amount",
        expected.cast("double").alias("expected_total"),
        (total - expected).cast("double").alias("difference"),
    )


def distribution_drift(
    orders: DataFrame, baseline: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the total variation distance between each batch and the baseline, per column.

    Positive and negative differences in relative frequency balance out, so summing the positive
    ones over a batch's own values is enough. This avoids comparing it with every baseline value.
    """
    batch_counts = materialize(
        value_counts(orders, ["batch_id"], columns), "batch-values"
    )
    ref_df = materialize(
        value_counts(baseline, [], columns).withColumnRenamed(
            "row_count", "known_count"
        ),
        "baseline-values",
    )
    ref_total = (
        ref_df.where(F.col("column_name") == columns[0])
        .agg(F.sum("known_count"))
        .scalar()
    )
    ref_frequency = F.coalesce("known_count", F.lit(0)) / ref_total
    counts = with_group_total(
        batch_counts, ["batch_id", "column_name"], "row_count", "batch_rows"
    )
    is_new = F.col("known_count").isNull()
    distance = F.sum(F.when(F.col("excess") < 0, 0.0).otherwise(F.col("excess")))
    return (
        lookup(counts, ref_df, ["column_name", "value"], null_matches=True)
        .withColumn("excess", F.col("row_count") / F.col("batch_rows") - ref_frequency)
        .groupBy("batch_id", "column_name")
        .agg(
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            F.count_if(is_new).alias("new_values"),
            sum_or_zero(F.when(is_new, F.col("row_count"))).alias("new_value_rows"),
        )
    )
