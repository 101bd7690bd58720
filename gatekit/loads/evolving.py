"""Append CSV files to a table, using schema evolution to preserve all their columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.csv_text import field_value
from gatekit.functions.text import ascii_lower
from gatekit.ingest.columns import field_name, stored_name
from gatekit.ingest.records import validate_headers, split_records, get_selected_field
from gatekit.operators.reshape import aggregate_columns
from gatekit.schema import KEY, STORED_COLUMNS
from gatekit.sources.datasets import empty_dataframe
from gatekit.sources.scratch import materialize
from gatekit.sources.table import Table

REPORT_SCHEMA = (
    "column_name string, first_file_id bigint, file_count bigint, filled_rows bigint, "
    "null_rows bigint"
)


def append_files(table: Table, files: DataFrame, records: DataFrame) -> DataFrame:
    """Append the well-formed records from files that pass schema validation.

    Header names are lowercased. All files are written in one append using the union of their
    columns, and existing rows are never rewritten. Returns, for each column in these files, the
    first file containing it, the file count, and its non-null and null row counts in the table.
    """
    headers = _get_valid_headers(files, records)
    column_sources = (
        headers.select(
            "file_id", F.explode(F.array_distinct("names")).alias("column_name")
        )
        .dropna()
        .groupBy("column_name")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("file_count"))
    )
    names = [
        name
        for _, name in sorted(
            column_sources.select("first_file_id", "column_name").collect()
        )
    ]
    if not names:
        return empty_dataframe(table.spark, REPORT_SCHEMA)
    table.append(_build_wide_rows(records, headers, names))

    stored_names = list(map(stored_name, names))
    header_by_column = F.map_from_arrays(F.lit(stored_names), F.lit(names))
    column_stats = aggregate_columns(
        table.read(),
        [],
        stored_names,
        filled_rows=F.count,
        null_rows=lambda value: F.count_if(value.isNull()),
    )
    return column_sources.join(
        column_stats.withColumn("column_name", header_by_column[F.col("column_name")]),
        "column_name",
    )


def explode_extra_values(orders: DataFrame) -> DataFrame:
    """Unpivot the extra columns into one row per order and non-null value.

    An order with no extra values gets one row with null ``column_name`` and ``extra_value``.
    """
    extra_columns = [
        name for name in orders.columns if name not in (*STORED_COLUMNS, "load_date")
    ]
    names = F.lit(list(map(field_name, extra_columns))).cast("array<string>")
    values_by_name = F.map_from_arrays(
        names, F.array(*extra_columns).cast("array<string>")
    )
    exploded = F.explode_outer(
        F.map_filter(values_by_name, lambda _, value: value.isNotNull())
    )
    return orders.select("run_id", KEY, exploded.alias("column_name", "extra_value"))


def _get_valid_headers(files: DataFrame, records: DataFrame) -> DataFrame:
    headers = validate_headers(files, records).select(
        "file_id", "passed", F.transform("names", ascii_lower).alias("names")
    )
    return materialize(headers, "headers").where("passed")


def _build_wide_rows(
    records: DataFrame, headers: DataFrame, names: list[str]
) -> DataFrame:
    positions = [F.array_position("names", name) for name in names]
    valid_df = split_records(records, headers, positions).where(
        F.col("damage").isNull()
    )
    raw_df = valid_df.select(
        *(get_selected_field(index).alias(f"c{index}") for index in range(len(names)))
    )
    return raw_df.select(
        *(field_value(F.col(column)) for column in raw_df.columns)
    ).toDF(*map(stored_name, names))
