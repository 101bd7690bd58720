"""Shared DuckDB SQL fragments for each package's ``expected_sql`` module.

The reference SQL defines the expected query results as simply as possible and is not optimised
for scale. Tests compare the Spark output against it; the jobs themselves never use it.
"""

from gatekit.schema import DETAIL_COLUMNS, ORDER_COLUMNS, STORED_COLUMNS

ORDER_COLUMNS_SQL = ", ".join(ORDER_COLUMNS)
DETAIL_COLUMNS_SQL = ", ".join(DETAIL_COLUMNS)
STORED_COLUMNS_SQL = ", ".join(STORED_COLUMNS)
TIEBREAKERS_NULLS_FIRST = ", ".join(
    f"{name} NULLS FIRST" for name in (*DETAIL_COLUMNS, "run_id")
)


def plain(expr: str) -> str:
    """Return SQL that parses an unsigned decimal string as a double, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[0-9]+\.?[0-9]*') THEN {expr}::DOUBLE END"


def number(expr: str) -> str:
    """Return SQL that parses a double, allowing outer whitespace, signs, exponents and infinity."""
    trimmed = rf"regexp_replace({expr}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}', 'i') THEN {trimmed}::DOUBLE END"


def parse_numeric_id(expr: str) -> str:
    """Return SQL that parses an order id as a bigint, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,18}}') THEN {expr}::BIGINT END"


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or null if invalid."""
    is_iso_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({expr} AS DATE) END"


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def hours(start: str, end: str) -> str:
    """Return SQL for the number of hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def normalise_text(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and lowercases ASCII letters."""
    return ascii_lower(f"trim({expr}, ' ')")


def percent(part: str, total: str) -> str:
    """Return SQL for a percentage rounded half-even to one decimal, using integer arithmetic."""
    tenths = f"(1000 * {part} // {total})"
    twice_remainder = f"2 * (1000 * {part} % {total})"
    round_up = f"{twice_remainder} > {total} OR ({twice_remainder} = {total} AND {tenths} % 2 = 1)"
    return f"(({tenths} + ({round_up})::INT) / 10)::DOUBLE"


def differing_columns(left: str, right: str) -> str:
    """Return SQL that lists the detail columns that differ between two rows, or null if none do."""
    cases = ", ".join(
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in DETAIL_COLUMNS
    )
    return f"nullif(concat_ws(',', {cases}), '')"


def unpivot_columns(table: str, columns: tuple[str, ...], id_columns_sql: str) -> str:
    """Return SQL that unpivots ``columns`` into ``column_name`` and ``cell`` pairs."""
    return " UNION ALL ".join(
        f"SELECT {id_columns_sql}, '{name}' AS column_name, {name} AS cell FROM {table}"
        for name in columns
    )


def placeholder(expr: str) -> str:
    """Return SQL that checks whether a string contains a template placeholder."""
    return rf"regexp_matches({expr}, '\{{[^\n]*\}}')"


def _is_blank(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[\t-\r\x1c-\x1f\x85\p{{Z}}]*')"


def _is_invalid_amount(expr: str) -> str:
    return f"coalesce({number(expr)} < 0, true)"


_VALID_STATUSES_SQL = (
    "'Pending', 'Processing', 'Shipped', 'Delivered', 'Returned', 'Cancelled'"
)
# The twenty row-level validation rules, as (label, column, failure condition).
RULES = (
    ("placeholder:CustomerName", "customer_name", placeholder("customer_name")),
    ("placeholder:Email", "email", placeholder("email")),
    ("placeholder:ProductName", "product_name", placeholder("product_name")),
    ("placeholder:UnitPrice", "unit_price", placeholder("unit_price")),
    ("placeholder:TotalAmount", "total_amount", placeholder("total_amount")),
    ("placeholder:OrderDate", "order_date", placeholder("order_date")),
    ("placeholder:Region", "order_region", placeholder("order_region")),
    ("placeholder:Status", "status", placeholder("status")),
    ("placeholder:Discount", "discount", placeholder("discount")),
    ("Unknown Status", "status", "status = '{UNKNOWN}'"),
    (
        "invalid_status",
        "status",
        f"status IS NULL OR (status NOT IN ({_VALID_STATUSES_SQL}) AND NOT {placeholder('status')})",
    ),
    (
        "null_or_empty:CustomerName",
        "customer_name",
        _is_blank("coalesce(customer_name, '')"),
    ),
    ("null_or_empty:Email", "email", _is_blank("coalesce(email, '')")),
    (
        "null_or_empty:ProductName",
        "product_name",
        _is_blank("coalesce(product_name, '')"),
    ),
    ("null_or_empty:OrderDate", "order_date", _is_blank("coalesce(order_date, '')")),
    ("null_or_empty:Region", "order_region", _is_blank("coalesce(order_region, '')")),
    (
        "bad_email",
        "email",
        f"email IS NULL OR (NOT {_is_blank('email')} AND email NOT LIKE '%@%')",
    ),
    ("bad_numeric:UnitPrice", "unit_price", _is_invalid_amount("unit_price")),
    ("bad_numeric:TotalAmount", "total_amount", _is_invalid_amount("total_amount")),
    (
        "bad_discount",
        "discount",
        f"coalesce({number('discount')} NOT BETWEEN 0 AND 100, true)",
    ),
)
_RULE_LABELS_SQL = ",\n".join(
    f"CASE WHEN {condition} THEN '{label}' END" for label, _, condition in RULES
)
FAILURE_REASONS_SQL = f"nullif(concat_ws('; ', {_RULE_LABELS_SQL}), '')"

DEDUPLICATED_CTE = """survivors AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, order_id) AS copies FROM order_feed
    QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_id, order_id)
)"""
VALIDATED_CTES = f"{DEDUPLICATED_CTE}, checked AS (SELECT *, {FAILURE_REASONS_SQL} AS reasons FROM survivors)"
ACCEPTED_CTES = f"""{VALIDATED_CTES},
passing AS (
    SELECT * FROM feed_batches WHERE batch_id IN (
        SELECT batch_id FROM checked GROUP BY batch_id HAVING 5 * count(reasons) <= count(*)
    )
),
accepted AS (
    SELECT batch_id, {ORDER_COLUMNS_SQL}, run_id, received_at AS loaded_at
    FROM checked JOIN passing USING (batch_id) WHERE reasons IS NULL
)"""
CURRENT_ORDERS_CTE = """current_orders AS (
    SELECT * FROM warehouse_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, run_id DESC) = 1
)"""
