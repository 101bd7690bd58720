"""Change detection between consecutive loads, and reconciliation of staging with the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.text import differs, concat_matching_labels
from gatekit.operators.timeline import Timeline
from gatekit.schema import DETAIL_COLUMNS, KEY
from gatekit.warehouse.current import LOAD_ORDER, current_orders, select_keyed_loads


def _columns_differing_from(other: Column) -> Column:
    conditions = {name: differs(F.col(name), other[name]) for name in DETAIL_COLUMNS}
    return concat_matching_labels(conditions, ",")


def build_change_log(warehouse: DataFrame) -> DataFrame:
    """Classify each load of an order as ``insert``, ``update`` or ``unchanged``."""
    loads = Timeline.of_distinct(select_keyed_loads(warehouse), [KEY], LOAD_ORDER)
    previous = F.col("previous")
    changed_columns = F.when(previous.isNotNull(), _columns_differing_from(previous))
    change_type = (
        F.when(previous.isNull(), "insert")
        .when(F.col("changed_columns").isNotNull(), "update")
        .otherwise("unchanged")
    )
    return (
        loads.with_previous(previous=F.struct("run_id", *DETAIL_COLUMNS))
        .rows()
        .withColumn("changed_columns", changed_columns)
        .select(
            KEY,
            "run_id",
            "loaded_at",
            change_type.alias("change_type"),
            "changed_columns",
            previous["run_id"].alias("previous_run_id"),
        )
    )


def reconcile(staged: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Find and classify order mismatches between staging and the warehouse's current state."""
    # Details are only compared for orders with a single staged row, so first() is safe here.
    staged_orders = (
        staged.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.first(F.struct(*DETAIL_COLUMNS)).alias("staged"),
        )
    )
    warehouse_orders = current_orders(warehouse).withColumn("loaded", F.lit(True))
    is_comparable = F.col("loaded") & (F.col("staged_rows") == 1)
    diff_cols = F.when(is_comparable, _columns_differing_from(F.col("staged")))
    problem = (
        F.when(F.col("loaded").isNull(), "only_staging")
        .when(F.col("staged_rows") == 0, "only_warehouse")
        .when(F.col("staged_rows") > 1, "repeated_in_staging")
        .when(differs(F.struct(*DETAIL_COLUMNS), F.col("staged")), "different")
    )
    return (
        staged_orders.join(warehouse_orders, KEY, "full")
        .fillna(0, ["staged_rows"])
        .select(
            KEY,
            problem.alias("problem"),
            "staged_rows",
            diff_cols.alias("differing_columns"),
        )
        .where(F.col("problem").isNotNull())
    )
