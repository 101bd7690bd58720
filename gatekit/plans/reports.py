"""Reports built from stored tables, without reading the source files or a dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.audit.run_log import LOG_SCHEMA, reconcile_runs
from gatekit.dashboards.customers import summarize_customers
from gatekit.models.layer import CORE, DEFAULT_SCHEMA, TAX
from gatekit.operators.joins import lookup
from gatekit.plans.store import Store
from gatekit.schema import DETAIL_COLUMNS, KEY, ORDER_SCHEMA, STORED_SCHEMA
from gatekit.session import run_concurrently
from gatekit.warehouse.current import latest_orders

REPORTS = ("orders", "latest_orders", "customer_dashboard", "run_reconciliation")


def write_reports(
    store: Store, model_schema: str = DEFAULT_SCHEMA
) -> dict[str, DataFrame]:
    """Overwrite the tables under the store's ``reports/`` and return them by name.

    Writes ``orders`` (see :func:`order_report`), ``latest_orders``, ``customer_dashboard`` and
    ``run_reconciliation``. No other table is modified. Fails fast if the store does not exist.
    """
    store.require()
    warehouse = store.warehouse.read_or_empty(STORED_SCHEMA)
    staging = store.staging.read_or_empty(STORED_SCHEMA)
    audit = store.audit.read_or_empty(LOG_SCHEMA)
    layer = store.models(model_schema)
    core = layer.table(CORE).read_or_empty(ORDER_SCHEMA)
    taxes = layer.table(TAX).read_or_empty(f"{KEY} string, tax_amount double")
    tables = {name: store.table(f"reports/{name}") for name in REPORTS}

    def write_orders() -> None:
        tables["latest_orders"].replace(latest_orders(warehouse, ties=DETAIL_COLUMNS))
        tables["orders"].replace(
            order_report(tables["latest_orders"].read(), audit, core, taxes)
        )

    reconciliation = reconcile_runs(audit, warehouse, staging, store.table_name)
    run_concurrently(
        store.spark,
        write_orders,
        lambda: tables["customer_dashboard"].replace(summarize_customers(staging)),
        lambda: tables["run_reconciliation"].replace(reconciliation),
    )
    return {name: table.read() for name, table in tables.items()}


def order_report(
    latest: DataFrame, audit: DataFrame, core: DataFrame, taxes: DataFrame
) -> DataFrame:
    """Join each order's latest record with its run's success flag, model status and tax amount.

    ``latest`` must have one row per order, as returned by :func:`latest_orders`.
    """
    core_agg = core.groupBy(KEY).agg(
        F.lit(True).alias("in_model"), F.min("status").alias("model_status")
    )
    tax_agg = taxes.groupBy(KEY).agg(F.min("tax_amount").alias("tax_amount"))
    df = (
        latest.join(core_agg, KEY, "left")
        .join(tax_agg, KEY, "left")
        .fillna(False, ["in_model"])
    )
    runs = audit.select("run_id", F.col("success").alias("run_success"))
    return lookup(df, runs, ["run_id"]).select(
        KEY,
        *("email", "status", "total_amount", "run_id", "loaded_at"),
        *("run_success", "in_model", "model_status", "tax_amount"),
    )
