"""Declarative column tests, defined as table rows so checks can be added without code changes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import is_not_positive, signed_number
from gatekit.operators.groups import value_counts
from gatekit.operators.reshape import unpivot_columns
from gatekit.schema import ORDER_COLUMNS

UNIQUE = "unique"


def is_unlisted(value: Column) -> Column:
    """Return whether a value is absent from the test's ``accepted`` list; false for null."""
    return value.isNotNull() & ~F.coalesce(
        F.array_contains("accepted", value), F.lit(False)
    )


def _is_out_of_range(value: Column) -> Column:
    number = signed_number(value)
    out_of_bounds = (number < F.col("min_value")) | (number > F.col("max_value"))
    return value.isNotNull() & (number.isNull() | out_of_bounds)


# Per-value failure predicate for each test kind; parameters come from columns of the test's row.
VALUE_TESTS = {
    "not_null": F.isnull,
    "is_positive": is_not_positive,
    "in_range": _is_out_of_range,
    "accepted_values": is_unlisted,
}


def run_column_tests(
    tests: DataFrame,
    df: DataFrame,
    columns: Sequence[str] = ORDER_COLUMNS,
    kinds: Mapping[str, Callable[[Column], Column]] = VALUE_TESTS,
    once_per_value: bool = False,
) -> DataFrame:
    """Return each test's ``outcome`` and failing row count, using a single pass over ``df``.

    Failures are aggregated map-side; values are shuffled only for ``unique`` tests.
    ``once_per_value`` shuffles all values to test each distinct one, which suits expensive tests.
    A test with an unknown kind or column reports ``error`` and does not affect the others.
    """
    kind, value = F.col("test_kind"), F.col("value")
    is_failure_candidate = F.when(kind == UNIQUE, value.isNotNull())
    for name, predicate in kinds.items():
        is_failure_candidate = is_failure_candidate.when(kind == name, predicate(value))

    if once_per_value:
        values = value_counts(df, [], columns)
    else:
        values = unpivot_columns(df, [], columns).withColumn("row_count", F.lit(1))
    failures = (
        values.join(tests, "column_name")
        .where(is_failure_candidate)
        .groupBy("test_id", F.when(kind == UNIQUE, value).alias("value"))
        .agg(F.sum("row_count").alias("row_count"))
        .where(value.isNull() | (F.col("row_count") > 1))
        .groupBy("test_id")
        .agg(F.sum("row_count").alias("failures"))
    )
    is_runnable = kind.isin(UNIQUE, *kinds) & F.col("column_name").isin(*columns)
    count = F.when(is_runnable, F.coalesce("failures", F.lit(0)))
    outcome = F.when(count == 0, "pass").when(count > 0, "fail").otherwise("error")
    return tests.join(failures, "test_id", "left").select(
        "test_id", outcome.alias("outcome"), count.alias("failures")
    )
