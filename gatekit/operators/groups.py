"""Per-group row selection and aggregation. Rows are reduced map-side first to handle key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatekit.operators.joins import lookup
from gatekit.operators.reshape import alias_columns, unpivot_columns

Order = Sequence[str | Column]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1000 within each task before the shuffle (a partial
    ``WindowGroupLimit``), so each task shuffles at most ``limit`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row per key by ``order``, nulls first. Null keys form their own group.

    List the most selective key first: Spark sorts by the keys and compares the first one fastest.
    """
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, tiebreakers: Order = ()
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row. Ties go to the first by ``tiebreakers``."""
    return first_per_key(df, keys, [*map(F.desc, order), *tiebreakers])


def pick_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Callable[[Column], Column],
    **aggregates: Column
) -> DataFrame:
    """Return one full row per key, plus aggregates over all the key's rows, in a single shuffle.

    ``row_selector`` is the aggregate that selects the row, e.g. ``lambda row: F.min_by(row, "time")``.
    Spark cannot prune columns from it, so pass only the columns you need.
    """
    value_columns = [column for column in df.columns if column not in keys]
    agg_df = df.groupBy(*keys).agg(
        row_selector(F.struct(*value_columns)).alias("_row"), *alias_columns(aggregates)
    )
    return agg_df.select(*keys, "_row.*", *aggregates).select(*df.columns, *aggregates)


def top_with_share(
    counts_df: DataFrame,
    key: str,
    count_col: str,
    tiebreaker_col: str,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the ``limit`` highest counts per key, each with its ``share`` of the key's total."""
    totals_df = counts_df.groupBy(key).agg(F.sum(count_col).alias("_total"))
    top_df = top_per_key(
        counts_df, [key], [F.desc(count_col), tiebreaker_col], limit, rank_col
    )
    return (
        top_df.join(totals_df, key)
        .withColumn("share", F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def with_group_total(
    counts_df: DataFrame, keys: Sequence[str], count_col: str, total_col: str
) -> DataFrame:
    """Add the group's sum of ``count_col`` to each row, without shuffling the group into one task."""
    totals_df = counts_df.groupBy(*keys).agg(F.sum(count_col).alias(total_col))
    return lookup(counts_df, totals_df, keys, "inner", null_matches=True)


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``, ignoring keys that contain nulls."""
    key_counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts_df.where(F.col("copies") > 1)


def count_distinct_up_to(df: DataFrame, column: str, limit: int) -> int:
    """Count the distinct values in a column, capped at ``limit``."""
    return len(df.select(column).distinct().take(limit))


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` per group, ``column_name`` and string ``value`` in a single pass."""
    grouped_values = unpivot_columns(df, keys, columns).groupBy(
        *keys, "column_name", "value"
    )
    return grouped_values.agg(F.count("*").alias("row_count"))
