r"""Headerless CSV for database bulk loads that distinguishes null (``\N``) from empty strings.

Spark's CSV source cannot distinguish the null marker from a quoted value that equals it, so
records are serialized and parsed as plain text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatekit.functions.csv_text import bulk_field, bulk_value, escaped_field, raw_fields
from gatekit.functions.dates import utc_text
from gatekit.functions.numbers import sum_or_zero
from gatekit.functions.text import named
from gatekit.ingest.lines import read_folder
from gatekit.operators.reshape import with_computed


def record_text(df: DataFrame, quote_all: bool = False) -> Column:
    """Serialize each row as a CSV record without a line terminator.

    If ``quote_all`` is set, values are quoted and backslash-escaped.
    """
    encode_field = escaped_field if quote_all else bulk_field
    string_columns = [
        (
            utc_text(named(name))
            if data_type == "timestamp"
            else named(name).cast("string")
        )
        for name, data_type in df.dtypes
    ]
    return F.concat_ws(",", *map(encode_field, string_columns))


def write_bulk_csv(df: DataFrame, folder: str, quote_all: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV files to a new folder, one file per task."""
    df.select(record_text(df, quote_all)).write.text(folder)


def read_bulk_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written without ``quote_all``, failing if a record does not match ``schema``."""
    decoded = F.transform(raw_fields(F.col("record_text")), bulk_value)
    records = with_computed(read_folder(spark, path), "values", decoded)
    error_message = F.concat(F.lit(f"Expected {len(schema)} fields in "), "record_text")
    valid_df = records.where(
        F.assert_true(F.size("values") == len(schema), error_message).isNull()
    )
    typed_columns = (
        F.get("values", index).cast(field.dataType)
        for index, field in enumerate(schema)
    )
    return valid_df.select(*typed_columns).toDF(*schema.names)


def check_export(df: DataFrame, folder: str, *group_columns: str) -> DataFrame:
    """Reconcile ``df`` with its export, counting table, file and unmatched rows per group."""
    exported_df = read_bulk_csv(df.sparkSession, folder, df.schema)
    in_table = F.col("_in_table")
    combined_df = df.withColumn("_in_table", F.lit(True)).unionByName(
        exported_df.withColumn("_in_table", F.lit(False))
    )
    row_counts = combined_df.groupBy(*map(named, df.columns)).agg(
        F.count_if(in_table).alias("_stored"), F.count_if(~in_table).alias("_exported")
    )
    return row_counts.groupBy(*group_columns).agg(
        sum_or_zero(F.col("_stored")).alias("table_rows"),
        sum_or_zero(F.col("_exported")).alias("file_rows"),
        sum_or_zero(F.abs(F.col("_stored") - F.col("_exported"))).alias(
            "unmatched_rows"
        ),
    )
