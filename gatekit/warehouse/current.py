"""The current state of orders in the warehouse, which holds one row per order and load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.operators.groups import Order, last_per_key
from gatekit.schema import DETAIL_COLUMNS, KEY

# Two runs may share a load time; the higher run id breaks the tie and counts as later.
LOAD_ORDER = ("loaded_at", "run_id")


def select_keyed_loads(
    warehouse: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Select the key, ``columns`` and load metadata from rows with a non-null order id."""
    return warehouse.where(F.col(KEY).isNotNull()).select(
        KEY, *columns, "run_id", "loaded_at"
    )


def current_orders(warehouse: DataFrame, ties: Order = ()) -> DataFrame:
    """Return the latest row per order. Columns unused downstream are neither read nor shuffled.

    If several rows share a load time and run, the first when ordered by ``ties`` is kept.
    """
    return last_per_key(select_keyed_loads(warehouse), [KEY], LOAD_ORDER, ties)


def latest_orders(warehouse: DataFrame, ties: Order = ()) -> DataFrame:
    """Return the latest row per order, with its distinct run count and first load time.

    Runs are counted in a separate aggregation so that the wide rows are shuffled only once.
    """
    loads_by_order = select_keyed_loads(warehouse, ()).groupBy(KEY)
    load_stats = loads_by_order.agg(
        F.count_distinct("run_id").alias("load_count"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    return current_orders(warehouse, ties).join(load_stats, KEY)


def create_latest_view(warehouse: DataFrame, name: str = "latest_orders") -> DataFrame:
    """Register :func:`latest_orders` as the temporary view ``name``, without persisting data."""
    latest = latest_orders(warehouse)
    latest.createOrReplaceTempView(name)
    return latest
