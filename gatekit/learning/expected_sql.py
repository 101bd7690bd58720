"""DuckDB reference queries for the learning jobs that have an exact result."""

from gatekit.sql_terms import CURRENT_ORDERS_CTE, normalise_text, plain

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT {normalise_text("email")} AS email, {normalise_text("customer_name")} AS name
    FROM warehouse_orders WHERE email LIKE '%@%' AND email NOT LIKE '%{{%'
),
links AS (
    SELECT DISTINCT a.email, b.email AS other FROM uses a JOIN uses b USING (name)
    WHERE name <> '' AND name NOT LIKE '%{{%'
),
reached AS (
    SELECT email, email AS origin FROM uses
    UNION
    SELECT other, origin FROM reached JOIN links USING (email) WHERE origin < other
)
SELECT email, min(origin) AS group_email, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY email
"""

PRODUCT_PRICE_BOUNDS = f"""
WITH RECURSIVE {CURRENT_ORDERS_CTE},
passes AS (
    SELECT product_name, count(*) AS price_count, 0 AS round_count, list(price) AS kept
    FROM (SELECT product_name, {plain("unit_price")} AS price FROM current_orders)
    WHERE product_name IS NOT NULL AND price IS NOT NULL GROUP BY product_name
    UNION ALL
    SELECT product_name, price_count, round_count + 1, remaining
    FROM (
        SELECT *, [p FOR p IN kept IF NOT abs(p - mean) > reach] AS remaining
        FROM (
            SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.005 AS reach FROM passes
        )
    )
    WHERE len(remaining) < len(kept)
)
SELECT product_name, price_count, price_count - len(kept) AS outlier_count, round_count,
    list_min(kept) AS low_price, list_max(kept) AS high_price, list_avg(kept) AS mean_price
FROM passes QUALIFY round_count = max(round_count) OVER (PARTITION BY product_name)
"""
