"""Streaming jobs that consume rows appended to the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatekit.functions.dates import hours_between
from gatekit.functions.numbers import plain_number, sum_or_zero
from gatekit.functions.text import differs
from gatekit.operators.joins import lookup
from gatekit.operators.merge import (
    Keys,
    range_partition_by_id,
    merge_keep_last,
    upsert_by_keys,
)
from gatekit.operators.timeline import Timeline
from gatekit.schema import KEY
from gatekit.sources.scratch import materialize
from gatekit.streaming.jobs import MergingJob, is_epoch_committed, refresh_subtotals
from gatekit.warehouse.current import LOAD_ORDER, select_keyed_loads


class LoadDedupe(MergingJob):
    """Deduplicates loads by run and order, no matter how late a retry's duplicates arrive.

    Seen keys are tracked in Spark's state store. An aggregation is used instead of
    ``dropDuplicates``, which would shuffle every duplicate of a key to the same task.
    """

    SCHEMA = "run_id string, order_id string, status string, total_amount string, loaded_at timestamp"

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        grouped = stream.withColumn("seen_at", F.current_timestamp()).groupBy(
            KEY, "run_id"
        )
        return grouped.agg(
            F.min(F.struct("loaded_at", "status", "total_amount")).alias("load"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return super().writer(stream).outputMode("update")

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        output_table = self.table("passed")
        if is_epoch_committed(output_table, epoch_id):
            # The micro-batch must be fully consumed for the state store to be updated.
            micro_batch.write.format("noop").mode("append").save()
            return
        new_loads = micro_batch.where("is_new").select(
            "run_id", KEY, "load.status", "load.total_amount", "load.loaded_at"
        )
        output_table.append(new_loads, epoch=epoch_id)

    def result(self) -> DataFrame:
        return self.table("passed").read_or_empty(self.SCHEMA)


class CurrentStatusCounts(MergingJob):
    """Maintains the order count and total amount per region and current status."""

    SCHEMA = "order_region string, status string, order_count bigint, amount double"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_keyed_loads(stream, ["order_region", "status", "total_amount"])

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        group_by = ["order_region", "status"]
        current_table = self.table("current")
        merge_keep_last(current_table, micro_batch, [KEY], LOAD_ORDER)
        subtotals = refresh_subtotals(
            current_table,
            self.table("subtotals"),
            group_by,
            order_count=F.count("*"),
            amount=sum_or_zero(plain_number(F.col("total_amount"))),
        )
        counts = subtotals.groupBy(*group_by).agg(
            F.sum("order_count").alias("order_count"), F.sum("amount").alias("amount")
        )
        self.table("counts").replace(counts)

    def result(self) -> DataFrame:
        return self.table("counts").read_or_empty(self.SCHEMA)


def status_changes(loads: DataFrame) -> DataFrame:
    """Return each order's status transitions, with the hours spent in the previous status."""
    status = F.col("status")
    loaded_at = F.col("loaded_at")
    return (
        Timeline.of_distinct(loads, [KEY], LOAD_ORDER)
        .with_previous(previous=F.struct(status))
        .where(differs(F.struct(status), F.col("previous")))
        .with_previous(since=loaded_at)
        .rows()
        .where(F.col("since").isNotNull())
        .select(
            KEY,
            "run_id",
            loaded_at.alias("changed_at"),
            F.col("previous.status").alias("from_status"),
            status.alias("to_status"),
            hours_between(F.col("since"), loaded_at).alias("hours_in_previous"),
        )
    )


class StatusChanges(MergingJob):
    """Maintains the status change history of every order.

    A late load may fall between two existing ones, so changes are recomputed from the load
    history, but only for the orders in the micro-batch.
    """

    SCHEMA = (
        "order_id string, run_id string, changed_at timestamp, from_status string, "
        "to_status string, hours_in_previous double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_keyed_loads(stream, ["status"])

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        loads_table = self.table("loads")
        changes_table = self.table("changes")
        if not is_epoch_committed(loads_table, epoch_id):
            loads_table.append(range_partition_by_id(micro_batch), epoch=epoch_id)
        if not changes_table.exists():
            changes_table.append(
                range_partition_by_id(status_changes(loads_table.read()))
            )
            return
        affected_keys = materialize(micro_batch.select(KEY).distinct(), "touched")
        candidates = loads_table.read().where(Keys(affected_keys).nearby())
        affected_loads = materialize(
            lookup(candidates, affected_keys, [KEY], "left_semi"), "loads"
        )
        upsert_by_keys(
            changes_table, affected_keys, status_changes(affected_loads), by_id=True
        )

    def result(self) -> DataFrame:
        return self.table("changes").read_or_empty(self.SCHEMA)
