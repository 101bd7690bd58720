"""DuckDB reference SQL for the expected results of the dashboard queries."""

from gatekit.models.expected_sql import DATE_SPINE
from gatekit.sql_terms import CURRENT_ORDERS_CTE, normalise_text, plain, parse_date

DATE_SPINE_DAILY_ORDERS = f"""
WITH sold AS (
    SELECT {parse_date("order_date")} AS date_day, status, {plain("total_amount")} AS amount
    FROM staged_orders WHERE status <> 'Cancelled'
)
SELECT date_day, count(status) AS order_count, coalesce(sum(amount), 0) AS revenue,
    sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d
FROM ({DATE_SPINE}) LEFT JOIN sold USING (date_day) GROUP BY date_day
"""

REGION_MONTH_REVENUE = f"""
WITH {CURRENT_ORDERS_CTE},
sold AS (
    SELECT *, date_trunc('month', {parse_date("order_date")})::DATE AS order_month
    FROM current_orders WHERE status <> 'Cancelled'
)
SELECT CASE grouping(order_region, order_month) WHEN 0 THEN 'region_month' WHEN 1 THEN 'region'
        ELSE 'total' END AS grain,
    order_region, order_month, count(*) AS order_count,
    count(*) FILTER (status = 'Returned') AS returned_orders,
    coalesce(sum({plain("total_amount")}), 0) AS revenue
FROM sold GROUP BY ROLLUP (order_region, order_month)
"""

TOP_PRODUCTS_BY_REGION = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_region,
    row_number() OVER (PARTITION BY order_region ORDER BY count(*) DESC, product_name)::INT
        AS product_rank,
    product_name, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY order_region) AS region_share,
    avg((status = 'Returned')::INT) AS return_rate
FROM current_orders
WHERE order_region IS NOT NULL AND product_name IS NOT NULL AND status <> 'Cancelled'
GROUP BY order_region, product_name QUALIFY product_rank <= 10
"""

CUSTOMER_DASHBOARD = f"""
SELECT {normalise_text("email")} AS customer, count(*) AS order_count,
    count(*) FILTER (status IN ('Pending', 'Processing', 'Shipped')) AS open_orders,
    count(*) FILTER (status = 'Delivered') AS delivered_orders,
    count(*) FILTER (status = 'Returned') AS returned_orders,
    count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
    coalesce(sum({plain("total_amount")}) FILTER (status <> 'Cancelled'), 0) AS total_spent,
    coalesce(
        sum({plain("unit_price")} * {plain("quantity")} * 10 / 100) FILTER (status <> 'Cancelled'),
        0
    ) AS total_tax,
    min({parse_date("order_date")}) AS first_order_date,
    max({parse_date("order_date")}) AS last_order_date
FROM staged_orders WHERE email LIKE '%@%' GROUP BY 1
"""

CUSTOMER_RECENT_ORDERS = f"""
WITH {CURRENT_ORDERS_CTE},
dated AS (
    SELECT *, {normalise_text("email")} AS customer, {parse_date("order_date")} AS order_day
    FROM current_orders WHERE email LIKE '%@%'
)
SELECT customer,
    row_number() OVER (PARTITION BY customer ORDER BY order_day DESC NULLS LAST, order_id DESC)::INT
        AS order_rank,
    order_id, order_day, product_name, total_amount, status
FROM dated QUALIFY order_rank <= 5
"""
