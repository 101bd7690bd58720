"""Parse many CSV files at once, each with its own header.

The input is a table of raw records: ``file_id``, ``record_no`` (0 for the header) and
``record_text``. Each header is parsed once and joined to its file's records, so a large file
is spread over many tasks and ten thousand small ones do not need ten thousand jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.functions.csv_text import field_value, parse_header_names, raw_fields
from gatekit.functions.dates import iso_date
from gatekit.functions.numbers import DECIMAL_PATTERN, whole_number
from gatekit.functions.text import ascii_lower, concat_matching_labels, matches
from gatekit.ingest.columns import stored_name
from gatekit.operators.joins import lookup
from gatekit.operators.reshape import alias_columns, with_computed
from gatekit.schema import EXTRAS, HEADERS, REQUIRED_HEADERS, STORED_COLUMNS
from gatekit.sources.scratch import materialize

# Candidate column types, narrowest first, each mapped to the value types it can hold.
COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "date": ("date",),
}


def headers(records: DataFrame) -> DataFrame:
    """Return each file's header ``names`` in column order."""
    return records.where(F.col("record_no") == 0).select(
        "file_id", parse_header_names(F.col("record_text")).alias("names")
    )


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter out headers and empty records."""
    return records.where((F.col("record_no") != 0) & (F.col("record_text") != ""))


def split_records(
    records: DataFrame,
    file_headers: DataFrame,
    positions: Sequence[Column],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Split the non-empty data records of the files in ``file_headers`` into fields.

    ``positions`` selects entries of a header's ``names`` for :func:`get_selected_field`, and
    ``carried`` lists record or file columns to pass through. ``damage`` is ``quoting``, ``short``
    or ``long`` for a record that does not match its header.
    """
    layouts = file_headers.select(
        "file_id",
        F.size("names").alias("width"),
        F.array(*positions).cast("array<int>").alias("positions"),
        *(column for column in carried if column not in records.columns),
    )
    parse_error = (
        F.when(F.col("fields").isNull(), "quoting")
        .when(F.size("fields") < F.col("width"), "short")
        .when(F.size("fields") > F.col("width"), "long")
    )
    with_layout = lookup(filter_data_records(records), layouts, ["file_id"], "inner")
    with_fields = with_computed(with_layout, "fields", raw_fields(F.col("record_text")))
    output_cols = "file_id", "record_no", *carried, "fields", "positions"
    return with_fields.select(*output_cols, parse_error.alias("damage"))


def get_selected_field(index: int) -> Column:
    """Return the raw field at the ``index``-th selected position, or null."""
    return F.get("fields", F.col("positions")[index] - 1)


def get_extra_column_names(file_headers: DataFrame) -> list[str]:
    """Return the lower-cased header names outside the order schema. Each can become a column."""
    reserved = [*(header.lower() for header in HEADERS.values()), *STORED_COLUMNS]
    names = file_headers.select(F.explode(_lowercase_header_names()).alias("name"))
    return sorted(
        name
        for (name,) in names.where(~F.col("name").isin(reserved)).distinct().collect()
    )


def _lowercase_header_names() -> Column:
    return F.transform("names", ascii_lower)


def parse_orders(
    records: DataFrame,
    file_headers: DataFrame | None = None,
    decode: Callable[[Column], Column] = field_value,
    extras: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse records into order rows, flagging malformed ones in ``damage`` instead of failing.

    ``file_headers`` restricts the read to some files; by default all with a header are read. Any
    ``extras`` (see :func:`get_extra_column_names`) are returned in the ``extras`` struct.
    """
    if file_headers is None:
        file_headers = materialize(headers(records), "headers")
    positions = [F.array_position("names", header) for header in HEADERS.values()]
    positions += [F.array_position(_lowercase_header_names(), name) for name in extras]
    extra_fields = [
        field_value(get_selected_field(index)).alias(stored_name(name))
        for index, name in enumerate(extras, len(HEADERS))
    ]
    raw_orders = split_records(records, file_headers, positions, carried).select(
        "file_id",
        "record_no",
        *carried,
        *(
            get_selected_field(index).alias(column)
            for index, column in enumerate(HEADERS)
        ),
        *([F.struct(*extra_fields).alias(EXTRAS)] if extra_fields else []),
        "damage",
    )
    return raw_orders.withColumns({column: decode(F.col(column)) for column in HEADERS})


def validate_headers(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each listed file with its header ``names`` and whether all required ones exist."""
    names = F.coalesce("names", F.array().cast("array<string>"))
    missing_flags = {
        header: F.array_position(names, header) == 0 for header in REQUIRED_HEADERS
    }
    missing_columns = concat_matching_labels(missing_flags, ", ")
    extra_columns = F.array_except(names, F.lit([*HEADERS.values(), None]))
    return files.join(headers(records), "file_id", "left").select(
        "*",
        F.col("names").isNotNull().alias("found"),
        missing_columns.isNull().alias("passed"),
        missing_columns.alias("missing_columns"),
        F.size(extra_columns).alias("extra_columns"),
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each column of each file."""
    value = F.col("value")
    # Numbers and dates start with a sign, a point or a digit, all of which sort before a colon.
    value_type = (
        F.when(value > ":", "string")
        .when(whole_number(value).between(-(2**31), 2**31 - 1), "int")
        .when(whole_number(value).isNotNull(), "bigint")
        .when(matches(value, DECIMAL_PATTERN), "double")
        .when(iso_date(value).isNotNull(), "date")
        .otherwise("string")
    )
    type_checks = {
        name: F.bool_and(F.col("own_type").isin(*types))
        for name, types in COMPATIBLE_TYPES.items()
    }
    fields = F.posexplode(raw_fields(F.col("record_text")))
    column_stats = (
        filter_data_records(records)
        .select("file_id", fields.alias("position", "raw"))
        .where(~F.col("raw").isin("", '""'))
        .withColumn("value", field_value(F.col("raw")))
        .withColumn("own_type", value_type)
        .groupBy("file_id", "position")
        .agg(F.count("*").alias("filled_values"), *alias_columns(type_checks))
    )
    narrowest_type = F.coalesce(
        *(F.when(F.col(name), name) for name in COMPATIBLE_TYPES), F.lit("string")
    )
    return (
        headers(records)
        .select("file_id", F.posexplode("names").alias("position", "column_name"))
        .join(column_stats, ["file_id", "position"], "left")
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            narrowest_type.alias("inferred_type"),
            F.coalesce("filled_values", F.lit(0)).alias("filled_values"),
        )
    )
