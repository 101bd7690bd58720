"""DuckDB SQL queries for the expected reports of the end-to-end jobs."""

from gatekit.ingest.expected_sql import CSV_ORDERS_READ, CSV_SCHEMA_GATE
from gatekit.loads.expected_sql import STAGING_UPSERT_LOAD
from gatekit.models.expected_sql import MODEL_LAYER_BUILD
from gatekit.sql_terms import ACCEPTED_CTES, FAILURE_REASONS_SQL

STRICT_FILE_RUN = f"""
WITH checked AS (
    SELECT file_id, order_id, {FAILURE_REASONS_SQL} IS NULL AS clean,
        count(*) OVER (PARTITION BY file_id, order_id) AS copies
    FROM ({CSV_ORDERS_READ})
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_id, order_id)
),
runs AS (
    SELECT file_id, passed, coalesce(sum(copies), 0)::BIGINT AS n_read, count(clean) AS n_total,
        count(*) FILTER (clean) AS n_clean,
        CASE WHEN NOT found THEN 'missing' WHEN NOT passed THEN 'schema_failed'
            WHEN n_total = 0 OR 5 * n_clean < 4 * n_total THEN 'gate_failed' ELSE 'loaded'
        END AS outcome
    FROM ({CSV_SCHEMA_GATE}) LEFT JOIN checked USING (file_id) GROUP BY file_id, found, passed
),
staged AS (
    SELECT file_id FROM checked JOIN runs USING (file_id) WHERE clean AND outcome = 'loaded'
    QUALIFY order_id IS NULL OR file_id = max(file_id) OVER (PARTITION BY order_id)
)
SELECT file_id, outcome, if(passed, n_read, NULL) AS rows_read,
    if(passed, n_total, NULL) AS total_rows, if(passed, n_clean, NULL) AS clean_rows,
    if(passed, (SELECT count(*) FROM staged s WHERE s.file_id = runs.file_id), NULL) AS rows_staged
FROM runs
"""

STORE_CLEANUP = f"""
SELECT 'staging' AS table_name, false AS dropped, count(*) AS rows_before, count(*) AS rows_after,
    count(*) AS stored_rows
FROM ({STAGING_UPSERT_LOAD})
UNION ALL
SELECT model, true, row_count, 0, 0 FROM ({MODEL_LAYER_BUILD})
"""

CRASHED_RUN_RESTART = f"""
WITH {ACCEPTED_CTES},
staged AS (
    SELECT batch_id FROM accepted
    QUALIFY order_id IS NULL OR batch_id = max(batch_id) OVER (PARTITION BY order_id)
),
batches AS (
    SELECT *, batch_id IS NOT DISTINCT FROM (SELECT max(batch_id) FROM accepted) AS stopped
    FROM feed_batches
)
SELECT batch_id, if(stopped, 2, 1) AS attempt, run_id || if(stopped, '-retry', '') AS run_id,
    batch_id IN (SELECT batch_id FROM accepted) AS success,
    (SELECT count(*) FROM checked WHERE batch_id = b.batch_id AND reasons IS NULL) AS row_count,
    (SELECT count(*) FROM staged WHERE batch_id = b.batch_id) AS staged_rows,
    (SELECT count(*) FROM accepted WHERE batch_id = b.batch_id) AS warehouse_rows
FROM batches b
UNION ALL
SELECT batch_id, 1, run_id, false, 0, 0, 0 FROM batches WHERE stopped
"""
