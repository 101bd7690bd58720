"""Reference DuckDB SQL for the expected results of the warehouse queries."""

from gatekit.sql_terms import (
    CURRENT_ORDERS_CTE,
    DETAIL_COLUMNS_SQL,
    differing_columns,
    parse_numeric_id,
    parse_date,
    utc_day,
)

_FIRST_LOADS_CTE = """first_loads AS (
    SELECT * FROM warehouse_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, run_id) = 1
)"""

WAREHOUSE_LATEST_ORDERS = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT * FROM current_orders JOIN (
    SELECT order_id, count(DISTINCT run_id) AS load_count, min(loaded_at) AS first_loaded_at
    FROM warehouse_orders GROUP BY order_id
) USING (order_id)
"""

WAREHOUSE_CHANGE_LOG = f"""
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, run_id) AS load_no
    FROM (SELECT DISTINCT * FROM warehouse_orders WHERE order_id IS NOT NULL)
)
SELECT l.order_id, l.run_id, l.loaded_at,
    CASE WHEN l.load_no = 1 THEN 'insert' WHEN {differing_columns("l", "p")} IS NULL THEN 'unchanged'
        ELSE 'update' END AS change_type,
    CASE WHEN l.load_no > 1 THEN {differing_columns("l", "p")} END AS changed_columns,
    p.run_id AS previous_run_id
FROM loads l LEFT JOIN loads p ON p.order_id = l.order_id AND p.load_no = l.load_no - 1
"""

STAGING_WAREHOUSE_RECONCILE = f"""
WITH {CURRENT_ORDERS_CTE},
staged AS (
    SELECT DISTINCT ON (order_id) order_id, {DETAIL_COLUMNS_SQL}, count(*) OVER (PARTITION BY order_id) AS n
    FROM staged_orders WHERE order_id IS NOT NULL
)
SELECT coalesce(s.order_id, w.order_id) AS order_id,
    CASE WHEN w.order_id IS NULL THEN 'only_staging' WHEN s.order_id IS NULL THEN 'only_warehouse'
        WHEN n > 1 THEN 'repeated_in_staging'
        WHEN {differing_columns("s", "w")} IS NOT NULL THEN 'different' END AS problem,
    coalesce(n, 0) AS staged_rows,
    CASE WHEN problem = 'different' THEN {differing_columns("s", "w")} END AS differing_columns
FROM staged s FULL JOIN current_orders w ON s.order_id = w.order_id WHERE problem IS NOT NULL
"""

LATE_ARRIVAL_REPORT = f"""
WITH {_FIRST_LOADS_CTE},
lags AS (
    SELECT {utc_day("loaded_at")} AS load_date, load_date - {parse_date("order_date")} AS days
    FROM first_loads
)
SELECT load_date, count(*) AS new_orders, count(*) - count(days) AS undated_orders,
    count(*) FILTER (days > 1) AS late_orders, count(*) FILTER (days < 0) AS future_orders,
    quantile_cont(days, 0.5) AS median_lag, max(days)::INT AS max_lag
FROM lags GROUP BY load_date
"""

WATERMARK_MISSED_CHANGES = f"""
WITH {_FIRST_LOADS_CTE}, {CURRENT_ORDERS_CTE},
marks AS (
    SELECT loaded_at, max(max({parse_numeric_id("order_id")})) OVER (
        ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS watermark
    FROM warehouse_orders GROUP BY loaded_at
)
SELECT f.order_id,
    CASE WHEN {parse_numeric_id("f.order_id")} <= watermark THEN 'missed'
        WHEN {differing_columns("f", "l")} IS NOT NULL THEN 'stale' END AS problem,
    f.loaded_at AS first_loaded_at, watermark, f.status AS first_status, l.status AS last_status
FROM first_loads f JOIN current_orders l ON l.order_id = f.order_id
JOIN marks m ON m.loaded_at = f.loaded_at
WHERE {parse_numeric_id("f.order_id")} IS NOT NULL AND problem IS NOT NULL
"""
