"""Column names and schemas for the order data."""

KEY = "order_id"

# The eleven order columns in table order, mapped to their CSV header names.
HEADERS = {
    "order_id": "OrderID",
    "customer_name": "CustomerName",
    "email": "Email",
    "product_name": "ProductName",
    "quantity": "Quantity",
    "unit_price": "UnitPrice",
    "total_amount": "TotalAmount",
    "order_date": "OrderDate",
    "order_region": "Region",
    "status": "Status",
    "discount": "Discount",
}
REQUIRED_HEADERS = tuple(header for header in HEADERS.values() if header != "Quantity")

ORDER_COLUMNS = tuple(HEADERS)
DETAIL_COLUMNS = ORDER_COLUMNS[1:]
STORED_COLUMNS = (*ORDER_COLUMNS, "run_id", "loaded_at")
# Struct column that holds a file's extra columns until they are written.
EXTRAS = "extras"

# Valid order statuses, in lifecycle order.
OPEN_STATUSES = ("Pending", "Processing", "Shipped")
STATUSES = (*OPEN_STATUSES, "Delivered", "Returned", "Cancelled")

# Raw columns are all strings, because any of them may contain a placeholder such as {MISSING}.
ORDER_SCHEMA = ", ".join(f"{column} string" for column in ORDER_COLUMNS)
STORED_SCHEMA = f"{ORDER_SCHEMA}, run_id string, loaded_at timestamp"
FEED_SCHEMA = f"row_id bigint, batch_id bigint, {ORDER_SCHEMA}"
BATCH_SCHEMA = "batch_id bigint, run_id string, file_name string, received_at timestamp"
FILE_SCHEMA = "file_id bigint, run_id string, file_name string, received_at timestamp"
RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"
CHUNK_SCHEMA = "file_id bigint, chunk_no bigint, chunk_text string"
SNAPSHOT_SCHEMA = (
    f"{STORED_SCHEMA}, order_day date, valid_from timestamp, valid_to timestamp"
)
AUDIT_SCHEMA = (
    "run_id string, table_name string, row_count int, success boolean, recorded_at timestamp, "
    "quality_score decimal(5,1), invalid_rows int"
)
REPORT_SCHEMA = f"report_id bigint, {AUDIT_SCHEMA}"
COLUMN_TEST_SCHEMA = (
    "test_id bigint, column_name string, test_kind string, accepted array<string>, "
    "min_value double, max_value double"
)
