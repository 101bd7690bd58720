"""DuckDB SQL that computes the expected results of the history queries."""

from gatekit.sql_terms import TIEBREAKERS_NULLS_FIRST, hours, parse_date, utc_day

_AS_OF = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"
_SOURCE_CTE = f"""source AS (
    SELECT * FROM staged_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY loaded_at DESC NULLS LAST, {TIEBREAKERS_NULLS_FIRST}
    ) = 1
)"""

FIRST_STATUS_SNAPSHOT = f"""
WITH {_SOURCE_CTE}
SELECT *, {parse_date("order_date")} AS order_day, {_AS_OF} AS valid_from,
    NULL::TIMESTAMPTZ AS valid_to
FROM source
"""


def _build_snapshot_merge_sql(*tracked_columns: str) -> str:
    changed = " OR ".join(
        f"s.{name} IS DISTINCT FROM h.{name}" for name in tracked_columns
    )
    return f"""
    WITH {_SOURCE_CTE},
    closed AS (
        SELECT h.* REPLACE (coalesce(h.valid_to, CASE
            WHEN s.order_id IS NOT NULL AND ({changed}) THEN {_AS_OF}
        END) AS valid_to)
        FROM order_snapshots h LEFT JOIN source s ON s.order_id = h.order_id
    )
    SELECT * FROM closed
    UNION ALL
    SELECT *, {parse_date("order_date")}, {_AS_OF}, NULL FROM source s
    WHERE NOT EXISTS (FROM closed c WHERE c.order_id = s.order_id AND c.valid_to IS NULL)
    """


STATUS_SNAPSHOT_MERGE = _build_snapshot_merge_sql("status")

AMOUNT_SNAPSHOT_MERGE = _build_snapshot_merge_sql("status", "total_amount")

PRICE_CORRECTION_HISTORY = """
WITH loads AS (
    SELECT *, [status, unit_price, total_amount, discount] AS watched
    FROM warehouse_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, loaded_at ORDER BY run_id DESC) = 1
),
openings AS (
    SELECT * FROM loads
    QUALIFY watched IS DISTINCT FROM lag(watched) OVER (PARTITION BY order_id ORDER BY loaded_at)
)
SELECT order_id, (row_number() OVER versions)::INT AS version_no,
    status, unit_price, total_amount, discount, run_id,
    loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM openings WINDOW versions AS (PARTITION BY order_id ORDER BY loaded_at)
"""

SNAPSHOT_INTEGRITY_CHECK = """
SELECT order_id, count(*) AS version_count, count(*) - count(valid_to) AS open_versions,
    count(*) FILTER (valid_to <= valid_from) AS empty_periods,
    count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count,
    count(*) FILTER (valid_to < next_from) AS gap_count
FROM (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY order_id ORDER BY valid_from, valid_to NULLS LAST
    ) AS next_from
    FROM order_snapshots WHERE order_id IS NOT NULL
)
GROUP BY order_id HAVING open_versions <> 1 OR empty_periods + overlap_count + gap_count > 0
"""

STATUS_DURATIONS = f"""
SELECT order_id, status, count(*) AS version_count,
    sum(greatest({hours("valid_from", f"coalesce(valid_to, {_AS_OF})")}, 0)) AS hours_in_status,
    min(valid_from) AS first_entered_at, bool_or(valid_to IS NULL) AS is_current
FROM (SELECT DISTINCT order_id, status, valid_from, valid_to FROM order_snapshots)
WHERE order_id IS NOT NULL GROUP BY order_id, status
"""

STATUS_TRANSITIONS = f"""
WITH steps AS (
    SELECT status AS from_status, lead(status) OVER line AS to_status,
        {hours("valid_from", "lead(valid_from) OVER line")} AS took
    FROM (SELECT DISTINCT order_id, valid_from, status FROM order_snapshots)
    WHERE order_id IS NOT NULL
    WINDOW line AS (PARTITION BY order_id ORDER BY valid_from, status NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(took) AS mean_hours
FROM steps WHERE took IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""

PENDING_TO_SHIPPED_TIME = f"""
WITH starts AS (
    SELECT * FROM order_snapshots WHERE order_id IS NOT NULL AND status = 'Pending'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY valid_from, order_region NULLS FIRST
    ) = 1
),
waits AS (
    SELECT p.order_region, min({hours("p.valid_from", "s.valid_from")}) AS waited
    FROM starts p LEFT JOIN order_snapshots s
        ON s.order_id = p.order_id AND s.status = 'Shipped' AND s.valid_from >= p.valid_from
    GROUP BY p.order_id, p.order_region
)
SELECT order_region, count(*) AS pending_orders, count(waited) AS shipped_orders,
    avg(waited) AS mean_hours, quantile_cont(waited, 0.5) AS median_hours,
    quantile_cont(waited, 0.9) AS p90_hours
FROM waits GROUP BY order_region
"""

DAILY_STATUS_BACKLOG = f"""
WITH days AS (
    SELECT unnest(generate_series(
        {utc_day("min(valid_from)")}, {utc_day("max(valid_from)")}, INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM order_snapshots
)
SELECT date_day, status, count(DISTINCT order_id) AS order_count
FROM days JOIN order_snapshots ON epoch_us(valid_from) < epoch_us(date_day + 1)
    AND (valid_to IS NULL OR epoch_us(valid_to) >= epoch_us(date_day + 1))
WHERE order_id IS NOT NULL GROUP BY date_day, status
"""

STATUS_AT_LOAD_TIME = """
SELECT w.order_id, w.run_id, w.loaded_at, w.status AS loaded_status, s.status AS snapshot_status,
    s.valid_from,
    CASE WHEN s.valid_from IS NOT NULL THEN w.status IS DISTINCT FROM s.status END AS differs
FROM (SELECT DISTINCT order_id, run_id, loaded_at, status FROM warehouse_orders) w
LEFT JOIN order_snapshots s ON s.order_id = w.order_id AND s.valid_from <= w.loaded_at
    AND coalesce(s.valid_to, 'infinity') > w.loaded_at
WHERE w.order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY w.order_id, w.run_id, w.loaded_at ORDER BY s.valid_from DESC, s.status NULLS FIRST
) = 1
"""
