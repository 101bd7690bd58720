"""Streaming jobs that consume the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatekit.operators.joins import lookup
from gatekit.operators.merge import merge_keep_first
from gatekit.quality.gate import verdict_columns
from gatekit.quality.quarantine import alerts
from gatekit.quality.rules import REASONS, violates_any_rule, is_clean, with_reasons
from gatekit.schema import FEED_SCHEMA, KEY, ORDER_COLUMNS
from gatekit.streaming.jobs import MergingJob, StreamJob, refresh_subtotals


class QualityRouting(StreamJob):
    """Routes rows to ``routed/sink=clean`` or, with failure reasons, ``routed/sink=quarantine``.

    Both partitions share one file sink, so a micro-batch is committed atomically and exactly once.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = F.when(is_clean(), "clean").otherwise("quarantine")
        routed = with_reasons(stream).withColumn("sink", sink)
        writer = routed.writeStream.format("parquet").partitionBy("sink")
        return writer.option("path", f"{self.folder}/routed")

    def result(self) -> DataFrame:
        schema = f"{FEED_SCHEMA}, {REASONS} string, sink string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/routed")


class QuarantineAlerts(MergingJob):
    """Maintains one alert, with the current quality score, per registered batch with invalid rows.

    Deduplication keeps the lowest ``row_id`` even if it arrives late, so an alert can be retracted.
    """

    SCHEMA = (
        "batch_id bigint, event_name string, resource_id string, invalid_rows bigint, "
        "quality_score double"
    )

    def __init__(self, spark: SparkSession, folder: str, batches: DataFrame):
        super().__init__(spark, folder)
        self.batches = batches

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            KEY, "batch_id", "row_id", violates_any_rule(stream).alias("invalid")
        )

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        deduplicated_table = self.table("survivors")
        merge_keep_first(deduplicated_table, micro_batch, [KEY, "batch_id"], ["row_id"])
        subtotals = refresh_subtotals(
            deduplicated_table,
            self.table("subtotals"),
            ["batch_id"],
            total_rows=F.count("*"),
            invalid_rows=F.count_if("invalid"),
        )
        totals = subtotals.groupBy("batch_id").agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("invalid_rows").alias("invalid_rows"),
        )
        scores = self.batches.join(totals, "batch_id").withColumns(verdict_columns())
        self.table("alerts").replace(alerts(scores))

    def result(self) -> DataFrame:
        return self.table("alerts").read_or_empty(self.SCHEMA)


class StagingUpsert(MergingJob):
    """Upserts each order's first valid row from the latest registered batch that contains one."""

    def __init__(self, spark: SparkSession, folder: str, batches: DataFrame):
        super().__init__(spark, folder)
        self.batches = batches

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col(KEY).isNotNull() & ~violates_any_rule(stream))

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        updates = lookup(micro_batch, self.batches, ["batch_id"], "inner").select(
            "row_id",
            "batch_id",
            *ORDER_COLUMNS,
            "run_id",
            F.col("received_at").alias("loaded_at"),
        )
        merge_keep_first(
            self.table("staging"), updates, [KEY], [F.desc("batch_id"), "row_id"]
        )

    def result(self) -> DataFrame:
        schema = f"{FEED_SCHEMA}, run_id string, loaded_at timestamp"
        return self.table("staging").read_or_empty(schema)
