"""Read the daily export from the landing zone.

A source is a landing directory with this layout::

    manifest/        CSV with header: batch_id, run_id, file_name, received_at
    batch_id=1/      the batch's CSV files, read in file name order
    batch_id=2/

Any other CSV file or directory is treated as a single batch, identified by its file paths, sizes
and modification times. Reloading it is therefore a no-op, and a corrected file is a new batch.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gatekit.errors import SchemaError
from gatekit.functions.csv_text import field_text
from gatekit.ingest.lines import read_records_from_uris
from gatekit.ingest.records import (
    get_extra_column_names,
    parse_orders,
    validate_headers,
)
from gatekit.operators.joins import lookup
from gatekit.schema import BATCH_SCHEMA
from gatekit.sources import files
from gatekit.sources.datasets import (
    create_file_list_df,
    empty_dataframe,
    source_file_uri,
)
from gatekit.sources.formats import CSV
from gatekit.sources.scratch import materialize, materialize_with_metrics

FILE_STATE_SCHEMA = "uri string, length bigint, changed_at bigint"

# Row ids support a trillion records in each of eight million files.
_RECORD_BITS = 40


def collect_batch_ids(batches: DataFrame) -> list[int]:
    """Collect the batch ids in sorted order, one per landing zone batch directory."""
    return sorted(batch_id for (batch_id,) in batches.select("batch_id").collect())


@dataclass(frozen=True)
class Delivered:
    """The schema-validated ``files`` of a set of batches and their ``records``.

    ``notable`` is a materialized copy of the header, malformed and multiline records, so they can
    be listed without another full scan.
    """

    files: DataFrame
    records: DataFrame
    notable: DataFrame

    def feed(self, keep_extra: bool = False) -> DataFrame:
        """Parse the order rows as strings. ``keep_extra`` adds other columns as ``extras``."""
        extra_columns = get_extra_column_names(self.files) if keep_extra else ()
        parsable = self.records.where(~F.col("broken_quoting"))
        orders = parse_orders(
            parsable, self.files, field_text, extra_columns, carried=["batch_id"]
        )
        return orders.select(_row_id(), "*").drop("file_id", "record_no", "damage")

    def damaged(self) -> DataFrame:
        """Return the location and raw text of records that are unparsable due to bad quoting."""
        return self._located(F.col("broken_quoting"), "record_text")

    def multiline(self) -> DataFrame:
        """Return the locations of multiline records, which two stray quotes can also produce."""
        return self._located(_is_multiline())

    def _located(self, condition: Column, *columns: str) -> DataFrame:
        matched = lookup(
            self.notable.where(condition), self.files, ["file_id"], "inner"
        )
        file_name = F.col("uri").alias("file_name")
        return matched.select(
            "batch_id", file_name, "first_line", "last_line", *columns
        )


class LandingZone:
    """Reader for the batches at ``source``. Fails fast if the source does not exist.

    Without a manifest, files whose state appears in ``loaded`` are excluded from the batch.
    """

    def __init__(
        self, spark: SparkSession, source: str, loaded: DataFrame | None = None
    ):
        files.require(spark, source)
        self.spark = spark
        self.source = source
        self.has_manifest = files.exists(spark, f"{source}/manifest")
        self._loaded = (
            empty_dataframe(spark, FILE_STATE_SCHEMA) if loaded is None else loaded
        )

    def batches(self) -> DataFrame:
        """Return one row per batch."""
        if self.has_manifest:
            reader = CSV.reader(self.spark).options(
                mode="FAILFAST", enforceSchema=False
            )
            return reader.schema(BATCH_SCHEMA).load(f"{self.source}/manifest")
        if self._summary.changed_at is None:
            return empty_dataframe(self.spark, BATCH_SCHEMA)
        return self.spark.range(1, numPartitions=1).select(
            self._batch().alias("batch_id"),
            F.lit(str(self._identity())).alias("run_id"),
            F.lit(self.source).alias("file_name"),
            F.timestamp_millis(F.lit(self._summary.changed_at)).alias("received_at"),
        )

    def file_states(self) -> DataFrame:
        """Return the file states of a batch with no manifest, to pass as ``loaded`` next run."""
        return self._new_files.withColumn("batch_id", self._batch())

    def read(self, batch_ids: Sequence[int]) -> Delivered:
        """Split the given batches' files into records, without opening other batches' files.

        Each file is parsed using its own header. Raise an error if a directory is missing or a
        non-empty file lacks required columns.
        """
        if self.has_manifest:
            batch_dirs = (
                f"{self.source}/batch_id={batch_id}" for batch_id in batch_ids
            )
            uris = sorted(files.list_data_files(self.spark, *batch_dirs).inputFiles())
        else:
            uris = sorted(file.uri for file in self._new_files.select("uri").collect())
        records = read_records_from_uris(self.spark, uris)
        special_records = materialize(
            _select_special_records(records), "notable-records"
        )
        file_list = create_file_list_df(self.spark, uris).withColumn(
            "batch_id", self._batch()
        )
        headers = validate_headers(file_list, special_records).where("found")
        failed_count = F.count_if(~F.col("passed"))
        headers, metrics = materialize_with_metrics(
            headers, "headers", failed=failed_count
        )
        if metrics.failed:
            raise SchemaError(_format_header_failures(headers))
        return Delivered(headers, records, special_records)

    def feed(self, batches: DataFrame) -> DataFrame:
        """Return the order rows of the given batches; see :meth:`read`."""
        return self.read(collect_batch_ids(batches)).feed()

    @cached_property
    def _listed(self) -> tuple[DataFrame, Row]:
        changed_at = F.unix_millis("modificationTime").alias("changed_at")
        states = files.list_data_files(self.spark, self.source).select(
            source_file_uri(), "length", changed_at
        )
        return materialize_with_metrics(
            states.join(self._loaded, states.columns, "left_anti"),
            "new-files",
            changed_at=F.max("changed_at"),
            fingerprint=F.bit_xor(F.xxhash64(*states.columns)),
        )

    @property
    def _new_files(self) -> DataFrame:
        return self._listed[0]

    @property
    def _summary(self) -> Row:
        return self._listed[1]

    def _identity(self) -> uuid.UUID:
        return uuid.uuid5(uuid.NAMESPACE_URL, f"#{self._summary.fingerprint}")

    def _batch(self) -> Column:
        if self.has_manifest:
            return F.regexp_extract("uri", r".*/batch_id=(-?\d+)/", 1).cast("bigint")
        # Ids increase over time; the last six digits distinguish files modified at the same time.
        return (
            F.lit(self._summary.changed_at).cast("bigint") * 10**6
            + self._identity().int % 10**6
        )


def _is_multiline() -> Column:
    return F.col("last_line") > F.col("first_line")


def _select_special_records(records: DataFrame) -> DataFrame:
    """Select header and malformed records with their text, plus multiline record locations."""
    needs_text = (F.col("record_no") == 0) | F.col("broken_quoting")
    special_records = records.where(needs_text | _is_multiline())
    return special_records.withColumn(
        "record_text", F.when(needs_text, F.col("record_text"))
    )


def _row_id() -> Column:
    return (F.shiftleft("file_id", _RECORD_BITS) + F.col("record_no")).alias("row_id")


def _format_header_failures(headers: DataFrame) -> str:
    failed = headers.where(~F.col("passed"))
    groups = failed.groupBy("missing_columns").agg(F.count("*"), F.min("uri")).collect()
    reasons = (
        f"{count} file(s) lack {missing}, such as {uri}"
        for missing, count, uri in groups
    )
    return "; ".join(sorted(reasons))
