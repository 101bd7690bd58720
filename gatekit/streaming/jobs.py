"""Base classes and helpers for the streaming jobs.

No job uses a watermark, because late data must never be dropped. Spark's stateful operators cannot
propagate updates or retractions of earlier results, so jobs where late data can cause them keep
their state in a persisted table and merge each micro-batch into it.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatekit.operators.reshape import alias_columns
from gatekit.sources.datasets import create_numbered_df
from gatekit.sources.scratch import scratch_scope
from gatekit.sources.table import FILE_COLUMN, Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under ``folder``.

    When restarted with the same folder, it resumes without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, using the ``availableNow`` trigger by default."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger or {"availableNow": True}).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MergingJob(StreamJob):
    """A job that merges each micro-batch into persisted tables, then cleans up its scratch data."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Only these steps can prune the scan."""
        return stream

    @abstractmethod
    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        """Process one prepared micro-batch. Spark may replay the last one after a restart."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_micro_batch(micro_batch: DataFrame, epoch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(micro_batch, epoch_id)

        return self.prepare(stream).writeStream.foreachBatch(process_micro_batch)

    def table(self, name: str) -> Table:
        """Return the table ``name`` under the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}")


def is_epoch_committed(table: Table, epoch_id: int) -> bool:
    """Check whether the table already contains this micro-batch. Writes must record ``epoch``."""
    return table.properties().get("epoch", -1) >= epoch_id


def refresh_subtotals(
    state: Table, subtotals: Table, group_by: Sequence[str | Column], **measures: Column
) -> DataFrame:
    """Aggregate ``state`` per file and group, reading only files added since the last refresh.

    Totals computed from these partial aggregates stay exact after any state change, unlike a
    running aggregate that has to retract values from a minimum or a rounded sum.
    """
    active = {path.rpartition("/")[2]: path for path in state.data_files()}
    seen = set(subtotals.properties().get("files", ()))
    new_df = state.read(
        [path for name, path in active.items() if name not in seen], with_file=True
    )
    agg_df = new_df.groupBy(FILE_COLUMN, *group_by).agg(*alias_columns(measures))
    agg_df = agg_df.withColumn(FILE_COLUMN, F.substring_index(FILE_COLUMN, "/", -1))
    if unchanged_files := sorted(seen.intersection(active)):
        unchanged_df = create_numbered_df(
            state.spark, unchanged_files, "_file_no", FILE_COLUMN
        )
        agg_df = agg_df.unionByName(
            subtotals.read().join(unchanged_df, FILE_COLUMN, "left_semi")
        )
    subtotals.replace(agg_df, files=sorted(active))
    return subtotals.read().drop(FILE_COLUMN)
