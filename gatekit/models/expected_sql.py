"""DuckDB reference SQL for the expected results of the model queries."""

from gatekit.sql_terms import ACCEPTED_CTES, parse_numeric_id, plain

CORE_COLUMNS = rf"""
    md5(coalesce(order_id, '_null_') || '-' || coalesce(customer_name, '_null_')) AS order_sk,
    order_id, customer_name, email, product_name, quantity, unit_price,
    CASE WHEN total_amount SIMILAR TO '\d+\.?\d*' THEN total_amount END AS total_amount,
    order_date, order_region, status, discount
"""
CORE_ORDERS_MODEL = f"SELECT {CORE_COLUMNS} FROM staged_orders"

STATUS_MODEL = """
SELECT status, count(*) AS order_count FROM staged_orders
WHERE status <> 'Cancelled' GROUP BY status
"""

TOTAL_BY_STATUS_MODEL = (
    "SELECT status, count(*) AS total_status FROM staged_orders GROUP BY status"
)

TAX_MODEL = f"""
SELECT order_id, total_amount, {plain("unit_price")} * {plain("quantity")} * 10 / 100 AS tax_amount
FROM ({CORE_ORDERS_MODEL})
"""

PERCENTAGE_MODEL = f"""
SELECT order_id,
    {plain("discount")} / nullif({plain("total_amount")}, 0) * 100 AS discount_percentage,
    {plain("unit_price")} / nullif({plain("quantity")}, 0) * 100 AS unitprice_percentage
FROM staged_orders
"""

DATE_SPINE = "SELECT DATE '2026-01-01' + range::INT AS date_day FROM range(1825)"

_MODELS = {
    "core_orders": CORE_ORDERS_MODEL,
    "status": STATUS_MODEL,
    "total_by_status": TOTAL_BY_STATUS_MODEL,
    "tax_calc": TAX_MODEL,
    "percentage_calc": PERCENTAGE_MODEL,
    "date_spine": DATE_SPINE,
}
MODEL_LAYER_BUILD = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, count(*) AS row_count,
        coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_cells
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({sql}))
    """ for model, sql in _MODELS.items())


def _not_positive(expr: str) -> str:
    return rf"CASE WHEN {expr} SIMILAR TO '-?\d+(\.\d+)?' THEN {expr}::DOUBLE <= 0 ELSE false END"


DATA_TESTS = {
    "not_null:order_id": "order_id IS NULL",
    "not_null:customer_name": "customer_name IS NULL",
    "not_null:status": "status IS NULL",
    "id_null_check": "order_id IS NULL",
    "is_positive:order_id": _not_positive("order_id"),
    "is_positive:total_amount": _not_positive("total_amount"),
}
MODEL_DATA_TESTS = " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, count(*) AS failures, count(*) = 0 AS passed "
    f"FROM ({CORE_ORDERS_MODEL}) WHERE {condition}"
    for name, condition in DATA_TESTS.items()
)

MODEL_FAILING_ROWS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS test_name FROM ({CORE_ORDERS_MODEL}) WHERE {condition}"
    for name, condition in DATA_TESTS.items()
)

REPEATED_ORDER_IDS = """
SELECT order_id, count(*) AS copies FROM staged_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING copies > 1
"""

_FAILING_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, run_id, order_id FROM core WHERE {condition}"
    for name, condition in DATA_TESTS.items()
)
DATA_TEST_FAILURES_BY_RUN = f"""
WITH core AS (SELECT {CORE_COLUMNS}, run_id FROM staged_orders)
SELECT test_name, run_id, count(*) AS failures, min(order_id) AS example_order_id,
    success AS run_success, recorded_at
FROM ({_FAILING_ROWS}) LEFT JOIN run_audit USING (run_id)
GROUP BY test_name, run_id, success, recorded_at
"""

_INCREMENTAL_CORE_CTES = f"""{ACCEPTED_CTES},
marks AS (
    SELECT batch_id, greatest(
        (SELECT max({parse_numeric_id("order_id")}) FROM staged_orders),
        (SELECT max({parse_numeric_id("order_id")}) FROM accepted WHERE batch_id < p.batch_id)
    ) AS mark
    FROM passing p
),
core AS (
    SELECT {CORE_COLUMNS}, NULL::BIGINT AS added_by_batch FROM staged_orders
    UNION ALL
    SELECT {CORE_COLUMNS}, batch_id FROM accepted JOIN marks USING (batch_id)
    WHERE {parse_numeric_id("order_id")} > coalesce(mark, -1000000000000000000)
)"""
CORE_ORDERS_INCREMENTAL = f"WITH {_INCREMENTAL_CORE_CTES} SELECT * FROM core"

STATUS_TOTALS_APPENDED = f"""
WITH {_INCREMENTAL_CORE_CTES}, builds AS (SELECT batch_id FROM passing UNION ALL SELECT NULL)
SELECT batch_id, status, count(*) AS total_status
FROM builds JOIN core ON added_by_batch IS NULL OR added_by_batch <= batch_id
GROUP BY batch_id, status
"""
