"""DuckDB reference queries for the expected output of the load jobs."""

from gatekit.ingest.expected_sql import CSV_SCHEMA_GATE, SPLIT_RECORDS
from gatekit.schema import ORDER_COLUMNS
from gatekit.sql_terms import (
    ACCEPTED_CTES,
    TIEBREAKERS_NULLS_FIRST,
    STORED_COLUMNS_SQL,
    ascii_lower,
    parse_date,
    utc_day,
)

STAGING_UPSERT_LOAD = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM staged_orders s WHERE NOT EXISTS (FROM accepted a WHERE a.order_id = s.order_id)
UNION ALL
SELECT {STORED_COLUMNS_SQL} FROM accepted s
WHERE NOT EXISTS (FROM accepted a WHERE a.order_id = s.order_id AND a.batch_id > s.batch_id)
"""

STAGING_PLAIN_APPEND = f"""
WITH {ACCEPTED_CTES}
SELECT * FROM staged_orders UNION ALL SELECT {STORED_COLUMNS_SQL} FROM accepted
"""

WAREHOUSE_APPEND_LOAD = f"""
WITH {ACCEPTED_CTES}
SELECT *, {utc_day("loaded_at")} AS load_date
FROM (SELECT * FROM warehouse_orders UNION ALL SELECT {STORED_COLUMNS_SQL} FROM accepted)
"""

WAREHOUSE_KEYED_UPSERT = f"""
WITH {ACCEPTED_CTES},
lives AS (
    SELECT born, (
        SELECT min(a.batch_id) FROM accepted a
        WHERE a.order_id = r.order_id AND (born IS NULL OR a.batch_id > born)
    ) AS died
    FROM (
        SELECT order_id, NULL::BIGINT AS born FROM warehouse_orders
        UNION ALL SELECT order_id, batch_id FROM accepted
    ) r
)
SELECT batch_id,
    (SELECT count(DISTINCT order_id) FROM accepted WHERE batch_id = b.batch_id) AS incoming_keys,
    (SELECT count(*) FROM lives WHERE died = b.batch_id) AS deleted_rows,
    (SELECT count(*) FROM lives WHERE born = b.batch_id) AS inserted_rows,
    (
        SELECT count(*) FROM lives
        WHERE (born IS NULL OR born <= b.batch_id) AND (died IS NULL OR died > b.batch_id)
    ) AS table_rows
FROM feed_batches b
"""

WAREHOUSE_RETRY_COMPACTION = f"""
SELECT load_date, count(*) AS rows_before, count(*) FILTER (copy_no = 1) AS rows_after,
    count(DISTINCT run_id) FILTER (copy_no > 1) AS runs_affected
FROM (
    SELECT run_id, {utc_day("loaded_at")} AS load_date,
        row_number() OVER (PARTITION BY run_id, order_id ORDER BY loaded_at) AS copy_no
    FROM warehouse_orders
) GROUP BY load_date
"""

WAREHOUSE_FIELD_ADDITION = f"""
WITH {SPLIT_RECORDS},
admitted AS (SELECT file_id FROM ({CSV_SCHEMA_GATE}) WHERE passed),
whole AS (SELECT * FROM bodies JOIN admitted USING (file_id) WHERE len(fields) = len(names)),
places AS (
    SELECT file_id, {ascii_lower("name")} AS column_name, min(place) AS place
    FROM (
        SELECT file_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM heads JOIN admitted USING (file_id)
    ) WHERE name IS NOT NULL GROUP BY file_id, column_name
)
SELECT column_name, min(file_id) AS first_file_id, count(DISTINCT file_id) AS file_count,
    count(fields[place]) AS filled_rows,
    (SELECT count(*) FROM whole) - count(fields[place]) AS null_rows
FROM places LEFT JOIN whole USING (file_id) GROUP BY column_name
"""

STAGING_DEDUPE = f"""
SELECT * FROM staged_orders QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id ORDER BY loaded_at NULLS FIRST, {TIEBREAKERS_NULLS_FIRST}
) = 1
"""

FAILED_RUN_ROLLBACK = """
WITH failed AS (SELECT run_id FROM run_audit WHERE NOT success),
kept AS (SELECT * FROM staged_orders ANTI JOIN failed USING (run_id))
SELECT *, false AS restored FROM kept
UNION ALL
SELECT *, true FROM warehouse_orders w ANTI JOIN failed USING (run_id)
WHERE EXISTS (FROM staged_orders s WHERE s.order_id = w.order_id)
    AND NOT EXISTS (FROM kept k WHERE k.order_id = w.order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, run_id DESC) = 1
"""

TYPED_ORDERS_TABLE = rf"""
WITH converted AS (
    SELECT *, {parse_date("order_date")} AS day,
        CASE WHEN quantity SIMILAR TO '[+-]?\d+' THEN try_cast(quantity AS INT) END AS units
    FROM staged_orders
)
SELECT order_id, customer_name, email, product_name, units AS quantity, unit_price, total_amount,
    day AS order_date, order_region, status, discount,
    CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN day IS NULL THEN 'bad_order_date'
        WHEN converted.quantity IS NOT NULL AND units IS NULL THEN 'bad_quantity'
    END AS reject_reason
FROM converted
"""

ORDERS_ON_DATE = "SELECT * FROM staged_orders WHERE order_date = '2024-01-15'"


def _exported(text: str) -> str:
    return rf"""CASE WHEN {text} IS NULL THEN '\N'
        WHEN {text} = '\N' OR regexp_matches({text}, '[,"\r\n]')
        THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


_LOAD_TIME = (
    "strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m-%d %H:%M:%S.%f+00:00')"
)
_RECORD = ", ".join(map(_exported, (*ORDER_COLUMNS, "run_id", _LOAD_TIME)))
CSV_BULK_EXPORT = (
    f"SELECT order_id, concat_ws(',', {_RECORD}) AS record_text FROM staged_orders"
)


def _quote_and_escape(text: str) -> str:
    return rf"""coalesce('"' || replace(replace({text}, '\', '\\'), '"', '\"') || '"', '\N')"""


_QUOTED = ", ".join(map(_quote_and_escape, (*ORDER_COLUMNS, "run_id", _LOAD_TIME)))
CSV_QUOTED_EXPORT = (
    f"SELECT order_id, concat_ws(',', {_QUOTED}) AS record_text FROM staged_orders"
)

CSV_EXPORT_CHECK = """
SELECT run_id, count(*) AS table_rows, count(*) AS file_rows, 0::BIGINT AS unmatched_rows
FROM staged_orders GROUP BY run_id
"""
