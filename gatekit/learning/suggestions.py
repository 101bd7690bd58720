"""Suggest column tests by profiling loaded orders, and evaluate them against new rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.numbers import signed_number
from gatekit.functions.text import format_mask
from gatekit.operators.groups import value_counts
from gatekit.operators.joins import lookup
from gatekit.operators.reshape import aggregate_columns
from gatekit.quality.column_tests import VALUE_TESTS, is_unlisted, run_column_tests
from gatekit.schema import ORDER_COLUMNS
from gatekit.sources.scratch import materialize

# Minimum fraction of the loaded values that must pass a test for it to be suggested.
MIN_SUPPORT = 0.98
# Minimum frequency of an accepted value or format mask, which caps each list at 500 entries.
MIN_VALUE_FREQUENCY = 0.002
# Fraction of the loaded numeric values allowed outside each bound of a suggested range.
RANGE_TAIL_FRACTION = 0.002
# The declarable test types, plus one for format masks such as ``9-9-9`` or ``a@a.a``.
SUGGESTED_TEST_TYPES = {
    **VALUE_TESTS,
    "accepted_shapes": lambda value: is_unlisted(format_mask(value)),
}


def _infer_accepted_values(orders: DataFrame, column_stats: DataFrame) -> DataFrame:
    """Return each column's frequent values and format masks, where they meet ``MIN_SUPPORT``."""
    values = value_counts(orders, [], ORDER_COLUMNS).dropna(subset="value")
    entries = values.withColumn("shape", format_mask(F.col("value"))).unpivot(
        ["column_name", "row_count"], ["value", "shape"], "list", "entry"
    )
    counts = entries.groupBy("column_name", "list", "entry").agg(
        F.sum("row_count").alias("rows")
    )
    frequency = F.col("rows") / F.col("filled")
    # Exclude values seen only once, such as ids, because they do not generalize to new rows.
    candidates = counts.where((F.col("rows") > 1) | (F.col("list") == "shape"))
    frequent = lookup(candidates, column_stats, ["column_name"], "inner").where(
        frequency >= MIN_VALUE_FREQUENCY
    )

    def collect_accepted(list_name: str) -> Column:
        in_list = F.col("list") == list_name
        accepted = F.sort_array(F.collect_list(F.when(in_list, F.col("entry"))))
        return F.when(F.sum(F.when(in_list, frequency)) >= MIN_SUPPORT, accepted).alias(
            f"{list_name}s"
        )

    return frequent.groupBy("column_name").agg(
        collect_accepted("value"), collect_accepted("shape")
    )


def suggest_tests(orders: DataFrame) -> DataFrame:
    """Return tests that nearly all ``orders`` pass, in the schema of declared column tests."""
    orders = materialize(orders.select(*ORDER_COLUMNS), "loaded-orders")
    column_stats = aggregate_columns(
        orders,
        [],
        ORDER_COLUMNS,
        total=lambda col: F.count("*"),
        filled=F.count,
        numbers=lambda col: F.count(signed_number(col)),
        range=lambda col: F.percentile_approx(
            signed_number(col), [RANGE_TAIL_FRACTION, 1 - RANGE_TAIL_FRACTION]
        ),
    )
    column_stats = materialize(
        column_stats.where(F.col("filled") > 0), "column-summaries"
    )
    # Id columns get no range test because new ids will exceed the observed range.
    is_numeric = F.col("numbers") >= MIN_SUPPORT * F.col("filled")
    test_conditions = {
        "not_null": F.col("filled") >= MIN_SUPPORT * F.col("total"),
        "is_positive": is_numeric & (F.col("range")[0] > 0),
        "in_range": is_numeric & ~F.col("column_name").endswith("_id"),
        "accepted_values": F.col("values").isNotNull(),
        "accepted_shapes": F.col("values").isNull() & F.col("shapes").isNotNull(),
    }
    test_type = F.col("test_kind")
    test_types = F.array(
        *(F.when(condition, name) for name, condition in test_conditions.items())
    )
    column_position = F.array_position(F.lit(list(ORDER_COLUMNS)), F.col("column_name"))
    accepted = F.when(test_type.startswith("accepted_"), F.coalesce("values", "shapes"))
    return (
        column_stats.join(
            _infer_accepted_values(orders, column_stats), "column_name", "left"
        )
        .select("*", F.posexplode(test_types).alias("kind_no", "test_kind"))
        .where(test_type.isNotNull())
        .select(
            (column_position * 10 + F.col("kind_no")).alias("test_id"),
            "column_name",
            test_type,
            accepted.alias("accepted"),
            F.when(test_type == "in_range", F.col("range")[0]).alias("min_value"),
            F.when(test_type == "in_range", F.col("range")[1]).alias("max_value"),
        )
    )


def evaluate_tests(tests: DataFrame, df: DataFrame) -> DataFrame:
    """Return each test with the count and fraction of rows in ``df`` that it would reject."""
    tests = materialize(tests, "suggested-tests")
    results = run_column_tests(
        tests, df, kinds=SUGGESTED_TEST_TYPES, once_per_value=True
    )
    return tests.join(results, "test_id").select(
        *tests.columns,
        F.col("failures").alias("rejected_rows"),
        F.try_divide("failures", df.agg(F.count("*")).scalar()).alias("rejected_share"),
    )
