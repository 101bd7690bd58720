"""File formats, with read and write options that round-trip values exactly."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from gatekit.sources import files


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    read_options: Mapping[str, Any] = field(default_factory=dict)
    write_options: Mapping[str, Any] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured for this format."""
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured for this format."""
        return df.write.format(self.name).options(**self.write_options)


_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads an empty field as nullValue, then converts that string to null. This sentinel uses
# Unicode noncharacters that never occur in the data, so a quoted empty string stays non-null.
_NULL_TEXT = chr(0xFDD0) + chr(0xFDEF)

PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    read_options={**_RFC_4180, "multiLine": True, "nullValue": _NULL_TEXT},
    write_options={**_RFC_4180, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
)


def read_csv(spark: SparkSession, source: str, infer_types: bool = False) -> DataFrame:
    """Read a CSV file or directory with headers as strings, or infer types with an extra pass."""
    files.require(spark, source)
    return CSV.reader(spark).option("inferSchema", infer_types).load(source)
