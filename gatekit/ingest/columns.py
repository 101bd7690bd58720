"""DataFrame schema validation and mapping of header names to table columns."""

from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.errors import SchemaError
from gatekit.schema import HEADERS, REQUIRED_HEADERS

# Metadata columns added to orders by the load, quarantine and snapshot steps.
_ADDED_COLUMNS = frozenset(
    "batch_id file_name first_line last_line load_date order_day quarantine_reason record_text "
    "row_id valid_from valid_to".split()
)


def stored_name(name: str) -> str:
    """Return the table column name for the field ``name``, percent-encoded where needed.

    Spark column names are case-insensitive in every alphabet, and some characters have special
    meaning. A leading underscore and a few names are reserved for columns added by the library.
    """
    is_reserved = name.startswith("_") or name in _ADDED_COLUMNS
    return "".join(
        (
            "".join(f"%{byte:02X}" for byte in char.encode())
            if char in "%.`*" or char != char.lower() or is_reserved and index == 0
            else char
        )
        for index, char in enumerate(name)
    )


def field_name(column: str) -> str:
    """Decode a column name encoded by :func:`stored_name`."""
    return unquote(column)


def require_column_names(
    names: Collection[str], required: Sequence[str] = REQUIRED_HEADERS
) -> None:
    """Raise a ``SchemaError`` listing all missing required columns, if there are any."""
    if missing := [name for name in required if name not in names]:
        raise SchemaError(f"Missing required columns: {', '.join(missing)}")


def require_columns(
    df: DataFrame | None, required: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Validate that ``df`` has the required columns and return it. Extra columns are allowed."""
    if df is None:
        raise SchemaError("Expected a DataFrame but got None")
    require_column_names(df.columns, required)
    return df


def map_headers_to_columns(df: DataFrame, *passthrough: str | Column) -> DataFrame:
    """Select ``passthrough`` plus the eleven order columns as strings, null for missing headers."""
    return df.select(
        *passthrough,
        *(
            (F.col(header) if header in df.columns else F.lit(None))
            .cast("string")
            .alias(column)
            for column, header in HEADERS.items()
        ),
    )
