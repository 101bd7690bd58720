"""DuckDB SQL that computes the expected results of the ingestion queries."""

from gatekit.schema import DETAIL_COLUMNS, HEADERS, ORDER_COLUMNS, REQUIRED_HEADERS
from gatekit.sql_terms import (
    DETAIL_COLUMNS_SQL,
    DEDUPLICATED_CTE,
    unpivot_columns,
    number,
    percent,
    parse_date,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
SPLIT_RECORDS = f"""
texts AS (
    SELECT file_id, record_no,
        CASE WHEN record_no = 0 AND starts_with(record_text, chr(65279))
            THEN substr(record_text, 2) ELSE record_text END || ',' AS text
    FROM csv_records WHERE record_no = 0 OR record_text <> ''
),
split AS (
    SELECT file_id, record_no, CASE WHEN regexp_full_match(text, '({_FIELD_PATTERN},)+') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(text, '{_FIELD_PATTERN},', 1)
    ] END AS fields
    FROM texts
),
heads AS (SELECT file_id, coalesce(fields, []) AS names FROM split WHERE record_no = 0),
bodies AS (SELECT * FROM split JOIN heads USING (file_id) WHERE record_no <> 0)
"""

_COLUMNS_BY_HEADER = ", ".join(
    f"fields[list_position(names, '{header}')] AS {column}"
    for column, header in HEADERS.items()
)
CSV_ORDERS_READ = f"""
WITH {SPLIT_RECORDS}
SELECT file_id, record_no, {_COLUMNS_BY_HEADER},
    CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long' END AS damage
FROM bodies
"""

CSV_SCHEMA_GATE = f"""
WITH {SPLIT_RECORDS},
compared AS (
    SELECT file_id, names IS NOT NULL AS found,
        [h FOR h IN {list(REQUIRED_HEADERS)} IF list_position(names, h) IS NULL] AS absent,
        [n FOR n IN coalesce(names, []) IF n NOT IN {tuple(HEADERS.values())}] AS others
    FROM csv_files LEFT JOIN heads USING (file_id)
)
SELECT file_id, found, len(absent) = 0 AS passed,
    nullif(array_to_string(absent, ', '), '') AS missing_columns,
    len(list_distinct(others))::INT AS extra_columns
FROM compared
"""

CSV_TYPE_INFERENCE = rf"""
WITH {SPLIT_RECORDS},
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM heads
),
data_fields AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS v FROM bodies
)
SELECT file_id, column_no::INT AS column_no, column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INT)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'bigint'
        WHEN count(v) FILTER (v SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
        WHEN count({parse_date("v")}) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(v) AS filled_values
FROM header_fields LEFT JOIN data_fields USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
"""

FEED_DEDUPE = f"WITH {DEDUPLICATED_CTE} SELECT * FROM survivors"

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in DETAIL_COLUMNS
)
FEED_DUPLICATE_CONFLICTS = f"""
SELECT batch_id, order_id, count(*) AS copies, count(DISTINCT [{DETAIL_COLUMNS_SQL}]) AS variants,
    nullif(concat_ws(',', {_CONFLICTING_COLUMNS}), '') AS differing_columns,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM order_feed WHERE order_id IS NOT NULL GROUP BY batch_id, order_id HAVING count(*) > 1
"""

RESENT_DELIVERY_CHECK = f"""
WITH {DEDUPLICATED_CTE},
versions AS (
    SELECT batch_id, order_id, [{DETAIL_COLUMNS_SQL}] AS version FROM survivors
    WHERE order_id IS NOT NULL AND batch_id IN (SELECT batch_id FROM feed_batches)
),
compared AS (
    SELECT v.batch_id, v.order_id, e.batch_id AS earlier,
        v.version IS NOT DISTINCT FROM e.version AS same
    FROM versions v LEFT JOIN versions e ON e.order_id = v.order_id AND e.batch_id < v.batch_id
),
orders AS (
    SELECT batch_id, order_id, bool_or(same) AS resent, NOT arg_max(same, earlier) AS changed
    FROM compared GROUP BY ALL
),
closest AS (
    SELECT batch_id, earlier, count(*) AS shared FROM compared WHERE same GROUP BY batch_id, earlier
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY shared DESC, earlier) = 1
)
SELECT batch_id, count(order_id) AS order_count, count(*) FILTER (resent) AS resent_orders,
    count(*) FILTER (resent AND changed) AS reverting_orders, earlier AS closest_batch_id,
    coalesce(shared, 0) AS shared_orders
FROM feed_batches LEFT JOIN orders USING (batch_id) LEFT JOIN closest USING (batch_id)
GROUP BY batch_id, earlier, shared
"""

INGEST_STATUS_COUNTS = f"""
WITH {DEDUPLICATED_CTE}
SELECT batch_id, status, count(*) AS order_count FROM survivors
WHERE status <> 'Cancelled' GROUP BY batch_id, status
"""

COLUMN_PROFILE = f"""
WITH {DEDUPLICATED_CTE},
counted AS (
    SELECT batch_id, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
        count(DISTINCT cell) AS distinct_values
    FROM ({unpivot_columns("survivors", ORDER_COLUMNS, "batch_id")}) GROUP BY batch_id, column_name
)
SELECT batch_id, column_name, total_rows, null_rows,
    {percent("null_rows", "total_rows")} AS null_pct, distinct_values
FROM counted
"""

NUMERIC_COERCION_WARNINGS = f"""
WITH {DEDUPLICATED_CTE}
SELECT batch_id, column_name, count(*) AS bad_values
FROM ({unpivot_columns("survivors", ("unit_price", "total_amount", "discount"), "batch_id")})
WHERE cell IS NOT NULL AND {number("cell")} IS NULL GROUP BY batch_id, column_name
"""
