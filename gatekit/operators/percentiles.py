"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.operators.joins import lookup
from gatekit.operators.timeline import Timeline


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **fractions: float
) -> DataFrame:
    """Compute linearly interpolated percentiles per group from distinct values and their counts.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    uses a cumulative count to find each value's positions in the sorted group instead. Null values
    are ignored, and groups with only nulls are omitted.
    """
    non_null_df = histogram.where(F.col(value_col).isNotNull())
    group_sizes = non_null_df.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    ranked_df = (
        Timeline.of(non_null_df, keys, [value_col])
        .with_earlier(_before=(F.sum, F.col(count_col)))
        .rows()
    )
    offset = F.coalesce("_before", F.lit(0))

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (offset <= position) & (position < offset + F.col(count_col)),
                F.col(value_col),
            )
        )

    def percentile(fraction: float) -> Column:
        position = (F.col("_size") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        lookup(ranked_df, group_sizes, keys, "inner", null_matches=True)
        .groupBy(*keys)
        .agg(
            *(percentile(fraction).alias(name) for name, fraction in fractions.items())
        )
    )
