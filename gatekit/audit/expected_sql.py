"""DuckDB reference SQL for the expected results of the audit queries."""

from gatekit.sql_terms import hours, utc_day

FIRST_REPORT_PER_RUN = """
SELECT * EXCLUDE (report_id) FROM run_reports
QUALIFY report_id = min(report_id) OVER (PARTITION BY run_id)
"""

RUN_AUDIT_APPEND = f"""
SELECT * FROM run_audit
UNION ALL
SELECT * FROM ({FIRST_REPORT_PER_RUN}) WHERE run_id NOT IN (SELECT run_id FROM run_audit)
"""

RUN_ROW_RECONCILE = """
WITH records AS (SELECT * FROM run_audit WHERE table_name = 'orders'),
runs AS (
    SELECT run_id FROM records UNION SELECT run_id FROM warehouse_orders
    UNION SELECT run_id FROM staged_orders WHERE run_id IS NOT NULL
),
counted AS (
    SELECT run_id, success, row_count::BIGINT AS recorded_rows,
        (SELECT count(*) FROM warehouse_orders w WHERE w.run_id = runs.run_id) AS warehouse_rows,
        (SELECT count(*) FROM staged_orders s WHERE s.run_id = runs.run_id) AS staged_rows
    FROM runs LEFT JOIN records USING (run_id)
)
SELECT *, CASE WHEN success IS NULL THEN 'unaudited'
    WHEN NOT success AND (warehouse_rows > 0 OR staged_rows > 0) THEN 'failed_but_loaded'
    WHEN success AND warehouse_rows <> recorded_rows THEN 'count_mismatch' ELSE 'ok' END AS verdict
FROM counted
"""

RUN_QUALITY_TREND = """
SELECT run_id, table_name, quality_score, (count(*) OVER recent)::INT AS baseline_runs,
    avg(quality_score) OVER recent AS baseline_score,
    row_count / nullif(avg(row_count) OVER recent, 0) AS volume_ratio,
    baseline_runs = 7 AND quality_score < min(quality_score) OVER recent AS new_low
FROM run_audit WHERE quality_score IS NOT NULL
WINDOW recent AS (
    PARTITION BY table_name ORDER BY recorded_at, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
"""

RUN_FAILURE_STREAKS = f"""
WITH ordered AS (
    SELECT *, lead(recorded_at) OVER (PARTITION BY table_name ORDER BY recorded_at, run_id) AS next,
        row_number() OVER (PARTITION BY table_name ORDER BY recorded_at, run_id) AS place,
        row_number() OVER (PARTITION BY table_name, success ORDER BY recorded_at, run_id) AS own
    FROM run_audit
)
SELECT first(run_id ORDER BY place) AS first_run_id, table_name, min(recorded_at) AS started_at,
    count(*) AS failed_runs, count(quality_score) AS gate_failures,
    last(next ORDER BY place) AS recovered_at,
    {hours("started_at", "recovered_at")} AS hours_to_recover
FROM ordered WHERE NOT success GROUP BY table_name, place - own
"""

MISSED_SCHEDULE_DAYS = f"""
WITH runs AS (SELECT table_name, {utc_day("recorded_at")} AS run_date, success FROM run_audit),
due AS (
    SELECT table_name, unnest(generate_series(
        min(run_date), (SELECT max(run_date) FROM runs), INTERVAL 1 DAY
    ))::DATE AS run_date
    FROM runs GROUP BY table_name
),
missed AS (
    SELECT table_name, run_date, count(success) AS failed_runs
    FROM due LEFT JOIN runs USING (table_name, run_date)
    GROUP BY table_name, run_date HAVING count(*) FILTER (success) = 0
)
SELECT *, (run_date - (
    SELECT max(r.run_date) FROM runs r
    WHERE r.table_name = m.table_name AND r.success AND r.run_date < m.run_date
))::INT AS days_stale
FROM missed m
"""
