"""Reference DuckDB SQL defining the expected results of the data quality queries."""

from gatekit.schema import ORDER_COLUMNS
from gatekit.sql_terms import (
    ACCEPTED_CTES,
    VALIDATED_CTES,
    CURRENT_ORDERS_CTE,
    ORDER_COLUMNS_SQL,
    FAILURE_REASONS_SQL,
    RULES,
    DEDUPLICATED_CTE,
    unpivot_columns,
    hours,
    percent,
)

QUALITY_ROW_REASONS = (
    f"SELECT row_id, batch_id, {FAILURE_REASONS_SQL} AS reasons FROM order_feed"
)

_VERDICT = f"""
    coalesce({percent("clean_rows", "nullif(total_rows, 0)")}, 0) AS quality_score,
    total_rows > 0 AND 5 * clean_rows >= 4 * total_rows AS passed
"""
QUALITY_BATCH_REPORT = f"""
WITH {VALIDATED_CTES},
counted AS (
    SELECT batch_id, coalesce(sum(copies), 0)::BIGINT AS rows_read, count(row_id) AS total_rows,
        count(reasons) AS invalid_rows, count(row_id) - count(reasons) AS clean_rows
    FROM feed_batches LEFT JOIN checked USING (batch_id) GROUP BY batch_id
)
SELECT *, {_VERDICT} FROM counted
"""

QUALITY_RULE_BREAKDOWN = f"""
WITH {VALIDATED_CTES}
SELECT batch_id, label, count(*) AS failing_rows,
    count(*) FILTER (reasons NOT LIKE '%;%') AS sole_rows
FROM (SELECT batch_id, reasons, unnest(string_split(reasons, '; ')) AS label FROM checked)
GROUP BY batch_id, label
"""

QUARANTINE_ROWS = f"""
WITH {VALIDATED_CTES}
SELECT row_id, batch_id, {ORDER_COLUMNS_SQL}, reasons AS quarantine_reason FROM checked
WHERE reasons IS NOT NULL
"""

CLEAN_ORDERS_COPY = f"""
WITH {VALIDATED_CTES} SELECT row_id, batch_id, {ORDER_COLUMNS_SQL} FROM checked WHERE reasons IS NULL
"""

_JSON_COUNTS = ", ".join(
    f"""'"{label}":' || nullif(count(*) FILTER ({condition}), 0)"""
    for label, _, condition in RULES
)
STAGING_QUALITY_REPORT = f"""
WITH counted AS (
    SELECT count(*) AS total_rows, count({FAILURE_REASONS_SQL}) AS invalid_rows,
        '{{' || concat_ws(',', {_JSON_COUNTS}) || '}}' AS breakdown,
        total_rows - invalid_rows AS clean_rows
    FROM staged_orders
)
SELECT *, {_VERDICT} FROM counted
"""

VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{label}' AS label, row_id, batch_id, order_id, {column} AS bad_value "
    f"FROM order_feed WHERE {condition}"
    for label, column, condition in RULES
)

TOP_OFFENDING_VALUES = f"""
SELECT label,
    row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, bad_value NULLS FIRST)::INT
        AS value_rank,
    bad_value, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM ({VIOLATIONS}) GROUP BY label, bad_value QUALIFY value_rank <= 5
"""

QUARANTINE_RECOVERY = f"""
WITH {ACCEPTED_CTES}
SELECT c.row_id, c.batch_id, c.order_id, min(a.batch_id) AS recovered_batch_id,
    arg_min({hours("b.received_at", "a.loaded_at")}, a.batch_id) AS hours_waited
FROM checked c JOIN feed_batches b ON b.batch_id = c.batch_id
LEFT JOIN accepted a ON a.order_id = c.order_id AND a.batch_id > c.batch_id
WHERE c.reasons IS NOT NULL AND c.order_id IS NOT NULL GROUP BY c.row_id, c.batch_id, c.order_id
"""


def _repair_column_sql(column: str) -> str:
    labels = [label for label, rule_column, _ in RULES if rule_column == column]
    is_invalid = f"list_has_any(string_split(reasons, '; '), {labels}::VARCHAR[])"
    return f"if(w.order_id IS NOT NULL AND {is_invalid}, w.{column}, c.{column}) AS {column}"


QUARANTINE_REPAIR = f"""
WITH {VALIDATED_CTES}, {CURRENT_ORDERS_CTE},
proposed AS (
    SELECT row_id, {", ".join(map(_repair_column_sql, ORDER_COLUMNS))}, w.order_id IS NOT NULL AS matched
    FROM checked c LEFT JOIN current_orders w ON w.order_id = c.order_id WHERE reasons IS NOT NULL
)
SELECT *, {FAILURE_REASONS_SQL} AS remaining_reasons FROM proposed
"""

DECLARED_COLUMN_TESTS = rf"""
WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, cell) AS copies,
        CASE WHEN cell SIMILAR TO '-?\d+(\.\d+)?' THEN cell::DOUBLE END AS amount
    FROM ({unpivot_columns("staged_orders", ORDER_COLUMNS, "true AS present")})
),
counted AS (
    SELECT test_id, CASE WHEN any_value(t.column_name) IN {ORDER_COLUMNS} AND any_value(test_kind)
        IN ('not_null', 'unique', 'accepted_values', 'is_positive', 'in_range')
    THEN count(present) FILTER (CASE
        WHEN cell IS NULL THEN test_kind = 'not_null'
        WHEN test_kind = 'unique' THEN copies > 1
        WHEN test_kind = 'accepted_values' THEN list_position(accepted, cell) IS NULL
        WHEN test_kind = 'is_positive' THEN amount <= 0
        WHEN test_kind = 'in_range' THEN amount IS NULL OR amount < min_value OR amount > max_value
    END) END AS failures
    FROM column_tests t LEFT JOIN tested USING (column_name) GROUP BY test_id
)
SELECT test_id,
    CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END
        AS outcome,
    failures
FROM counted
"""


def _to_cents(expr: str) -> str:
    is_exact_amount = rf"{expr} SIMILAR TO '\d{{1,9}}(\.\d{{0,2}})?'"
    return (
        f"CASE WHEN {is_exact_amount} THEN ({expr}::DECIMAL(18, 2) * 100)::HUGEINT END"
    )


TOTAL_AMOUNT_MISMATCHES = f"""
WITH scaled AS (
    SELECT order_id, run_id, total_amount, {_to_cents("total_amount")} * 1000000 AS stated,
        {_to_cents("quantity")} * {_to_cents("unit_price")} * (10000 - {_to_cents("discount")}) AS expected
    FROM staged_orders WHERE {_to_cents("discount")} <= 10000
)
SELECT order_id, run_id, total_amount, expected / 1e8 AS expected_total,
    (stated - expected) / 1e8 AS difference
FROM scaled WHERE abs(stated - expected) > 1000000
"""

_MIX = ("product_name", "order_region", "status", "discount")
BATCH_DISTRIBUTION_DRIFT = f"""
WITH {DEDUPLICATED_CTE}, {CURRENT_ORDERS_CTE},
known AS (
    SELECT column_name, cell, count(*) AS n
    FROM ({unpivot_columns("current_orders", _MIX, "order_id")}) GROUP BY column_name, cell
),
sides AS (
    SELECT batch_id, column_name, cell, 1 AS delivered, 0 AS loaded
    FROM ({unpivot_columns("survivors", _MIX, "batch_id")})
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_id) FROM survivors)), column_name, cell, 0, n
    FROM known
),
shares AS (
    SELECT batch_id, column_name, sum(delivered) AS here, sum(loaded) AS there,
        here / sum(here) OVER mix - there / nullif(sum(there) OVER mix, 0) AS gap
    FROM sides GROUP BY batch_id, column_name, cell
    WINDOW mix AS (PARTITION BY batch_id, column_name)
)
SELECT batch_id, column_name, sum(abs(gap)) / 2 AS distance,
    count(*) FILTER (there = 0) AS new_values,
    coalesce(sum(here) FILTER (there = 0), 0)::BIGINT AS new_value_rows
FROM shares GROUP BY batch_id, column_name
"""
