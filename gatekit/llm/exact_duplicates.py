"""Incremental exact deduplication of a folder of documents, using stateful streaming.

For each digest seen, the state store holds the first document's id and locator (file and row).
State is stored in RocksDB and never expires. A document with a known digest is compared byte for
byte with the text at that locator, so a hash collision never drops a document.
The job uses only the DataFrame API, and texts are neither stored in state nor grouped.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatekit.llm.tasks import session_options, stored
from gatekit.operators.joins import lookup
from gatekit.settings import MAX_INCREMENT_BYTES
from gatekit.sources import files
from gatekit.sources.datasets import empty_dataframe
from gatekit.sources.scratch import scratch_folder
from gatekit.streaming.jobs import MergingJob, is_epoch_committed

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Micro-batches are large and infrequent, so executors can unload state stores between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_LEDGER_SCHEMA = (
    f"doc_id long, locator {_LOCATOR_TYPE}, text_sha256 string, "
    f"first_id long, first_locator {_LOCATOR_TYPE}, differing_text binary"
)


class ExactDeduplicator(MergingJob):
    """Incrementally finds exact duplicate documents in the Parquet files at ``source``.

    The files contain ``doc_id`` and ``text`` and must not be moved or deleted. The job stores its
    state and a ledger of all documents in ``folder``. Later runs read only new files and earlier
    files referenced by a digest match. ``state_key`` may truncate the hex SHA-256 to reduce state
    size, which requires more comparisons but does not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        state_key: Callable[[Column], Column] = F.unhex,
    ):
        super().__init__(spark, folder)
        self.source = source
        self.ledger = self.table("ledger")
        self._state_key = state_key

    def run(self) -> DataFrame:
        """Process all new files and return the :meth:`result`."""
        files.require(self.spark, self.source)
        parent, _, name = files.qualify_path(self.spark, self.source).rpartition("/")
        reader = self.spark.readStream.schema(_DOCUMENT_SCHEMA)
        reader = reader.option(
            "maxBytesPerTrigger", MAX_INCREMENT_BYTES.get(self.spark)
        )
        # A file stream requires a directory or a glob; this glob matches a file or a directory.
        return self.drain(reader.parquet(f"{parent}/{{{name}}}"))

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        with session_options(self.spark, _ROCKSDB_STATE_CONFIG):
            return super().start(stream, **trigger)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(stream).outputMode("update")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Track each digest's first occurrence, plus one entry per file to identify new files."""
        keys = F.array(F.col("digest"), F.col("locator.file").cast("binary"))
        entries = self._digested(stream).select(
            F.posexplode(keys).alias("is_file", "digest"),
            F.struct(F.current_timestamp().alias("seen_at"), "doc_id", "locator").alias(
                "sighting"
            ),
        )
        return entries.groupBy("digest", "is_file").agg(
            F.min("sighting").alias("first")
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        # Writing the micro-batch commits the state, so replayed batches are written too. Read it
        # back with the caller's session, as the stream's session does not split skewed partitions.
        folder = scratch_folder(self.spark, "touched-state")
        batch_df.write.mode("append").parquet(folder)
        if not is_epoch_committed(self.ledger, epoch):
            state_updates = self.spark.read.schema(batch_df.schema).parquet(folder)
            self.ledger.append(self._ledger_entries(state_updates), epoch=epoch)

    def result(self) -> DataFrame:
        """Return one row per input row processed so far, including duplicates.

        In each group of identical texts, the row with the largest id is ``kept``; ``keep_id`` is
        its id and ``group_size`` is the group's row count. Null text is treated as empty, null ids
        sort first, and exactly one of any fully identical rows is kept. ``text_sha256`` and
        ``locator`` describe the input row itself.
        """
        entries = self.ledger.read_or_empty(_LEDGER_SCHEMA)
        entries = entries.withColumn(
            "group", F.struct("first_locator", "differing_text")
        )
        groups = entries.groupBy("group").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        return lookup(entries, groups, ["group"], "inner").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.locator") == F.col("locator")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def _digested(self, docs: DataFrame) -> DataFrame:
        content = F.coalesce("text", F.lit("")).cast("binary")
        sha256 = F.sha2(content, 256).alias("text_sha256")
        hashed = docs.select("doc_id", _locator(), content.alias("content"), sha256)
        return hashed.withColumn(
            "digest", self._state_key(F.col("text_sha256")).cast("binary")
        )

    def _read_files(self, locators: DataFrame) -> DataFrame:
        """Read and hash all documents in the files referenced by ``locators``."""
        file_rows = locators.select("locator.file").distinct().collect()
        if not file_rows:
            metadata = "_metadata struct<file_path: string, row_index: long>"
            return self._digested(
                empty_dataframe(self.spark, f"{_DOCUMENT_SCHEMA}, {metadata}")
            )
        paths = [files.path_from_uri(row.file) for row in file_rows]
        return self._digested(self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(*paths))

    def _ledger_entries(self, state_updates: DataFrame) -> DataFrame:
        """Join each new document to its digest's first occurrence, adding its text on collision."""
        new_docs = self._read_files(
            state_updates.where("is_file = 1").select("first.locator")
        )
        first_seen = state_updates.where("is_file = 0").select(
            "digest",
            F.col("first.doc_id").alias("first_id"),
            F.col("first.locator").alias("first_locator"),
        )
        entries = lookup(
            new_docs.drop("content"), first_seen, ["digest"], "inner"
        ).drop("digest")
        entries = stored(entries, "sightings")

        candidates = entries.where("locator != first_locator").select(
            "locator", "first_locator"
        )
        locators = candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        )
        locators = stored(locators.distinct(), "hit-locators")
        texts = self._read_files(locators).select("locator", "content")
        texts = stored(texts.join(locators, "locator", "left_semi"), "hit-texts")
        originals = texts.toDF("first_locator", "original")
        pairs = lookup(
            candidates.join(texts, "locator"), originals, ["first_locator"], "inner"
        )
        collisions = pairs.where("content != original")
        collisions = collisions.select(
            "locator", F.col("content").alias("differing_text")
        )
        return entries.join(stored(collisions, "collisions"), "locator", "left")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Run a new :class:`ExactDeduplicator` on the files at ``source`` and return its result."""
    return ExactDeduplicator(
        spark, source, scratch_folder(spark, "exact-duplicates")
    ).run()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with :class:`ExactDeduplicator`, preserving all columns.

    The stream and its locators require files, so the rows are first staged in the shared folder.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "arrivals")
    # Rename other columns by position so that they cannot shadow Spark's ``_metadata`` column.
    staged_columns = [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    staged = docs.toDF(*staged_columns).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    staged.write.mode("append").parquet(folder)
    duplicates = (
        find_exact_duplicates(spark, folder).where("not kept").select("locator")
    )
    with_locators = (
        spark.read.schema(staged.schema).parquet(folder).select("*", _locator())
    )
    deduplicated = with_locators.join(
        stored(duplicates, "dropped-copies"), "locator", "left_anti"
    )
    return deduplicated.select(*staged_columns).toDF(*docs.columns)


def _locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
