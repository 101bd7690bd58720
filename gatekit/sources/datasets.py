"""Input table schemas and readers. A dataset is a directory of ``<name>.parquet`` tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatekit import schema
from gatekit.settings import MAX_INCREMENT_BYTES
from gatekit.sources import files

SCHEMAS = {
    "feed_batches": schema.BATCH_SCHEMA,
    "order_feed": schema.FEED_SCHEMA,
    "csv_files": schema.FILE_SCHEMA,
    "csv_records": schema.RECORD_SCHEMA,
    "raw_file_chunks": schema.CHUNK_SCHEMA,
    "staged_orders": schema.STORED_SCHEMA,
    "warehouse_orders": schema.STORED_SCHEMA,
    "order_snapshots": schema.SNAPSHOT_SCHEMA,
    "run_audit": schema.AUDIT_SCHEMA,
    "run_reports": schema.REPORT_SCHEMA,
    "column_tests": schema.COLUMN_TEST_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    files.require(spark, f"{data_dir}/{name}.parquet")
    reader = spark.readStream.option(
        "maxBytesPerTrigger", MAX_INCREMENT_BYTES.get(spark)
    )
    # File streams need a directory or glob; this glob matches the table as a file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_dataframe(spark: SparkSession, columns: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    struct_type = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return (
        spark.range(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def to_local_relation(df: DataFrame) -> DataFrame:
    """Collect ``df`` (one row per pending batch) into a local relation, readable without a job."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def create_numbered_df(
    spark: SparkSession, values: Sequence[str], id_column: str, value_column: str
) -> DataFrame:
    """Create a DataFrame from strings, such as file names, with rows numbered from 1."""
    ids = pa.array(range(1, len(values) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table({id_column: ids, value_column: pa.array(values, pa.string())})
    )


def create_file_list_df(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return each file's list position as ``file_id`` and its ``uri`` in ``_metadata`` format."""
    return create_numbered_df(
        spark, [files.to_metadata_uri(uri) for uri in uris], "file_id", "uri"
    )


def source_file_uri() -> Column:
    """Return each row's source file path as a ``uri`` column."""
    return F.col("_metadata.file_path").alias("uri")


def with_file_metadata(df: DataFrame, file_list_df: DataFrame) -> DataFrame:
    """Replace :func:`source_file_uri` with :func:`create_file_list_df` columns; fail on unlisted files."""
    unlisted_file_error = F.raise_error(
        F.concat(F.lit("Read a file that was not listed: "), "uri")
    )
    joined_df = df.join(file_list_df, "uri", "left")
    return joined_df.withColumn(
        "file_id", F.coalesce("file_id", unlisted_file_error)
    ).drop("uri")
