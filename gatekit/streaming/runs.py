"""Streaming jobs that consume run reports and audit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.functions.dates import hours_between, utc_hour
from gatekit.functions.numbers import sum_or_zero
from gatekit.operators.joins import lookup
from gatekit.operators.merge import Keys, find_matching_files, merge_keep_first
from gatekit.schema import KEY
from gatekit.streaming.jobs import MergingJob, is_epoch_committed, refresh_subtotals


class RunHealth(MergingJob):
    """Maintains run, failure and row counts and the minimum quality score per UTC hour.

    Only a run's first report is counted. If it arrives late, the run may move to another window.
    """

    SCHEMA = (
        "window_start timestamp, run_count bigint, failed_runs bigint, loaded_rows bigint, "
        "invalid_rows bigint, worst_score decimal(5,1)"
    )

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        runs = self.table("runs")
        merge_keep_first(runs, micro_batch, ["run_id"], ["report_id"])
        counts = {
            "run_count": F.count("*"),
            "failed_runs": F.count_if(~F.col("success")),
            "loaded_rows": sum_or_zero(F.when(F.col("success"), F.col("row_count"))),
            "invalid_rows": sum_or_zero(F.col("invalid_rows")),
        }
        hour = utc_hour(F.col("recorded_at")).alias("window_start")
        subtotals = refresh_subtotals(
            runs,
            self.table("subtotals"),
            [hour],
            **counts,
            worst_score=F.min("quality_score"),
        )
        hourly_metrics = subtotals.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("worst_score").alias("worst_score"),
        )
        self.table("windows").replace(hourly_metrics)

    def result(self) -> DataFrame:
        return self.table("windows").read_or_empty(self.SCHEMA)


class LoadConfirmation(MergingJob):
    """Tracks whether each loaded row is confirmed by its run's audit record within an hour.

    Matching uses event time, so arrival order does not matter. A row with no audit record yet is
    stored as ``unconfirmed`` with ``waiting`` set, and is re-evaluated when the record arrives.
    """

    SCHEMA = "order_id string, run_id string, loaded_at timestamp, verdict string, recorded_at timestamp"
    ROW = (KEY, "run_id", "loaded_at")
    RECORD = ("run_id", "success", "recorded_at")

    @classmethod
    def combine(cls, loads: DataFrame, audits: DataFrame) -> DataFrame:
        """Union the load and audit streams into the job's single input stream."""
        return loads.select(*cls.ROW, F.lit(False).alias("is_record")).unionByName(
            audits.select(*cls.RECORD, F.lit(True).alias("is_record")),
            allowMissingColumns=True,
        )

    def apply(self, micro_batch: DataFrame, epoch_id: int) -> None:
        audits = self.table("records")
        verdicts = self.table("verdicts")
        new_audits = micro_batch.where("is_record").select(*self.RECORD)
        if not is_epoch_committed(audits, epoch_id):
            audits.append(new_audits, epoch=epoch_id)
        if is_epoch_committed(verdicts, epoch_id):
            return

        loads = micro_batch.where(~F.col("is_record")).select(*self.ROW)
        audited_run_ids = Keys(new_audits.select("run_id"))
        affected_files, _ = find_matching_files(
            verdicts, audited_run_ids, among=F.col("waiting")
        )
        if affected_files:
            loads = loads.unionByName(verdicts.read(affected_files).select(*self.ROW))
        verdicts.rewrite(
            affected_files, self._with_verdicts(loads, audits.read()), epoch=epoch_id
        )

    def _with_verdicts(self, loads: DataFrame, audits: DataFrame) -> DataFrame:
        recorded_at = F.col("recorded_at")
        within_hour = hours_between(F.col("loaded_at"), recorded_at).between(0, 1)
        verdict = F.when(within_hour & F.col("success"), "confirmed").when(
            within_hour, "failed"
        )
        return lookup(loads, audits, ["run_id"]).select(
            *self.ROW,
            verdict.otherwise("unconfirmed").alias("verdict"),
            F.when(within_hour, recorded_at).alias("recorded_at"),
            recorded_at.isNull().alias("waiting"),
        )

    def result(self) -> DataFrame:
        return self.table("verdicts").read_or_empty(self.SCHEMA).drop("waiting")
