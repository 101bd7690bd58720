"""Reference DuckDB SQL for the streaming jobs' results once all input has been processed."""

from gatekit.audit.expected_sql import FIRST_REPORT_PER_RUN
from gatekit.quality.expected_sql import QUALITY_BATCH_REPORT, QUALITY_ROW_REASONS
from gatekit.sql_terms import (
    CURRENT_ORDERS_CTE,
    ORDER_COLUMNS_SQL,
    FAILURE_REASONS_SQL,
    hours,
    plain,
)

STREAM_QUALITY_ROUTING = f"""
SELECT batch_id, if(reasons IS NULL, 'clean', 'quarantine') AS sink, reasons, count(*) AS row_count
FROM ({QUALITY_ROW_REASONS}) GROUP BY batch_id, reasons
"""

STREAM_QUARANTINE_ALERTS = f"""
SELECT batch_id, 'etl.quarantine.rows' AS event_name, 'etl.run.' || run_id AS resource_id,
    invalid_rows, quality_score
FROM ({QUALITY_BATCH_REPORT}) JOIN feed_batches USING (batch_id) WHERE invalid_rows > 0
"""

STREAM_STAGING_UPSERT = f"""
SELECT row_id, batch_id, {ORDER_COLUMNS_SQL}, run_id, received_at AS loaded_at
FROM order_feed JOIN feed_batches USING (batch_id)
WHERE order_id IS NOT NULL AND {FAILURE_REASONS_SQL} IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, row_id) = 1
"""

STREAM_STATUS_CHANGES = f"""
WITH turns AS (
    SELECT *, lag(status) OVER line AS from_status
    FROM (SELECT DISTINCT order_id, run_id, loaded_at, status FROM warehouse_orders)
    WHERE order_id IS NOT NULL WINDOW line AS (PARTITION BY order_id ORDER BY loaded_at, run_id)
    QUALIFY row_number() OVER line = 1 OR status IS DISTINCT FROM from_status
)
SELECT order_id, run_id, loaded_at AS changed_at, from_status, status AS to_status,
    {hours("lag(loaded_at) OVER line", "loaded_at")} AS hours_in_previous
FROM turns WINDOW line AS (PARTITION BY order_id ORDER BY loaded_at, run_id)
QUALIFY row_number() OVER line > 1
"""

STREAM_CURRENT_STATUS_COUNTS = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_region, status, count(*) AS order_count,
    coalesce(sum({plain("total_amount")}), 0) AS amount
FROM current_orders GROUP BY order_region, status
"""

STREAM_RUN_HEALTH = f"""
SELECT to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS window_start,
    count(*) AS run_count, count(*) FILTER (NOT success) AS failed_runs,
    coalesce(sum(row_count) FILTER (success), 0)::BIGINT AS loaded_rows,
    coalesce(sum(invalid_rows), 0)::BIGINT AS invalid_rows, min(quality_score) AS worst_score
FROM ({FIRST_REPORT_PER_RUN}) GROUP BY window_start
"""

STREAM_LOAD_CONFIRMATION = """
SELECT w.order_id, w.run_id, w.loaded_at,
    CASE WHEN success THEN 'confirmed' WHEN NOT success THEN 'failed' ELSE 'unconfirmed' END
        AS verdict,
    recorded_at
FROM warehouse_orders w LEFT JOIN run_audit a ON a.run_id = w.run_id
    AND recorded_at BETWEEN loaded_at AND loaded_at + INTERVAL 1 HOUR
"""
