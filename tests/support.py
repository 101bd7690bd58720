"""Test helpers for building small inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.schema import HEADERS, ORDER_SCHEMA
from gatekit.sources.datasets import SCHEMAS
from tests.awkward_data import CLEAN_ORDER, arrow_table, csv_record


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in January 2026."""
    return datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def order(order_id, **changes) -> dict:
    """Build a valid order, overriding or adding the columns in ``changes``."""
    return {
        **CLEAN_ORDER,
        "order_id": None if order_id is None else str(order_id),
        **changes,
    }


def loaded(order_id, day: int, **changes) -> dict:
    """Build an order with load metadata for ``run-<day>`` on the given day."""
    return order(order_id, **{"run_id": f"run-{day}", "loaded_at": at(day), **changes})


def create_df(spark, rows, schema: str = ORDER_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    return spark.createDataFrame(arrow_table(rows, schema))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalise_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in ascending order, nulls first."""
    return [value for (value,) in collect_tuples(df, column)]


def with_task_failure(df: DataFrame) -> DataFrame:
    """Replace the last column with an expression that fails any task that evaluates it."""
    return df.withColumn(
        df.columns[-1], F.raise_error("lost task").cast(df.dtypes[-1][1])
    )


def write_orders_csv(path: Path, orders, headers=HEADERS) -> str:
    """Write orders to a CSV file. ``headers`` maps the columns to write to their header names."""
    records = [
        headers.values(),
        *([row[column] for column in headers] for row in orders),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{csv_record(fields)}\n" for fields in records).encode())
    return str(path)


def write_landing(folder: Path, batches: dict[int, list[dict]]) -> str:
    """Write a landing zone where batch ``n`` has run ID ``run-n`` and was received on day ``n``."""
    manifest = ["batch_id,run_id,file_name,received_at"]
    for batch_id, orders in batches.items():
        write_orders_csv(folder / f"batch_id={batch_id}" / "orders.csv", orders)
        manifest.append(
            f"{batch_id},run-{batch_id},orders.csv,{at(batch_id, 1).isoformat()}"
        )
    (folder / "manifest").mkdir(exist_ok=True)
    (folder / "manifest" / "deliveries.csv").write_text("\n".join(manifest))
    return str(folder)


def read_dataset_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset table as a list of dictionaries."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a dataset and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{source}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], _normalise_and_sort(
            result.fetchall()
        )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result, within floating-point tolerance."""
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql)
    assert actual_df.columns == expected_columns
    actual_rows = collect_tuples(actual_df)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _normalise_and_sort(rows) -> list[tuple]:
    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        non_float_key = [(0, 0) if isinstance(v, float | None) else (1, v) for v in row]
        return non_float_key, [f"{v:.6e}" if isinstance(v, float) else "" for v in row]

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)
