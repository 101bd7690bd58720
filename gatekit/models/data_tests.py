"""Data tests for the core model. All run in a single pass, so one failure cannot mask another."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.errors import DataTestError
from gatekit.functions.numbers import is_not_positive
from gatekit.schema import KEY

# Core model columns covered by the data tests.
NOT_NULL_COLUMNS = ("order_id", "customer_name", "status")
POSITIVE_COLUMNS = ("order_id", "total_amount")


def failure_conditions() -> dict[str, Column]:
    """Map each test name to the predicate that matches its failing rows."""
    return {
        **{f"not_null:{name}": F.col(name).isNull() for name in NOT_NULL_COLUMNS},
        "id_null_check": F.col(KEY).isNull(),
        **{
            f"is_positive:{name}": is_not_positive(F.col(name))
            for name in POSITIVE_COLUMNS
        },
    }


def failures_per_row() -> Column:
    """Return the number of tests each row fails."""
    return sum(condition.cast("int") for condition in failure_conditions().values())


def run_data_tests(core_df: DataFrame) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``passed`` flag."""
    conditions = failure_conditions()
    counts_df = core_df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    results_df = counts_df.unpivot([], list(conditions), "test_name", "failures")
    return results_df.withColumn("passed", F.col("failures") == 0)


def require_passing(core_df: DataFrame) -> None:
    """Run all tests and, if any fail, raise a ``DataTestError`` listing them."""
    if failed_tests := run_data_tests(core_df).where(~F.col("passed")).collect():
        summary = ", ".join(
            f"{test.test_name} ({test.failures} rows)" for test in failed_tests
        )
        raise DataTestError(f"Data tests failed: {summary}")


def failing_rows(core_df: DataFrame) -> DataFrame:
    """Return each failing row once per failed test, labeled with ``test_name``."""
    failed_test_names = [
        F.when(condition, name) for name, condition in failure_conditions().items()
    ]
    return core_df.withColumn(
        "test_name", F.explode(F.array(*failed_test_names))
    ).dropna(subset="test_name")


def failures_by_run(core_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Count failures per test and ``run_id``, and join each run's audit record."""
    grouped_failures = failing_rows(core_df).groupBy("test_name", "run_id")
    runs_df = audit_df.select(
        "run_id", F.col("success").alias("run_success"), "recorded_at"
    )
    return (
        grouped_failures.agg(
            F.count("*").alias("failures"), F.min(KEY).alias("example_order_id")
        )
        .join(runs_df, "run_id", "left")
        .select(
            "test_name",
            "run_id",
            "failures",
            "example_order_id",
            "run_success",
            "recorded_at",
        )
    )
