"""DataFrame reshaping helpers that avoid repeating expensive computation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.text import named


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``agg`` or ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without having downstream filters re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every filter on it, but Spark
    never pushes such a filter through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``column_name`` and a string ``value``."""
    string_df = df.select(*keys, *(df[column].cast("string") for column in columns))
    return string_df.unpivot(list(keys), list(columns), "column_name", "value")


def aggregate_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    **aggregations: Callable[[Column], Column],
) -> DataFrame:
    """Apply each aggregation to each column, returning one row per group and ``column_name``.

    Unpivoting happens after the aggregation to avoid multiplying the input rows.
    """

    def build_stats(name: str, column: Column) -> Column:
        agg_exprs = (
            agg_fn(column).alias(alias) for alias, agg_fn in aggregations.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *agg_exprs)

    column_stats = [build_stats(name, named(name)) for name in columns]
    # If there are no columns, a placeholder struct provides the schema of the empty result.
    stats_array = F.array(
        *column_stats or [build_stats("", F.lit(None).cast("string"))]
    )
    summary_df = df.groupBy(*group_cols).agg(stats_array.alias("_entries"))
    return summary_df.select(*group_cols, F.inline("_entries")).where(
        F.lit(bool(columns))
    )
