"""Test that streaming results are independent of arrival order, batching, failures and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gatekit.sources.datasets import SCHEMAS
from gatekit.streaming import expected_sql, launch
from gatekit.streaming.jobs import MergingJob
from gatekit.streaming.queries import stream_load_dedupe
from tests.awkward_data import arrow_table
from tests.support import assert_matches_sql, read_dataset_rows, collect_tuples

STREAMED_TABLES = ("order_feed", "warehouse_orders", "run_reports", "run_audit")
NUM_INCREMENTS = 3


def write_increment(source_dir, target_dir, increment):
    """Write a random slice of each streamed table; the first increment holds all static rows."""
    for name in (*STREAMED_TABLES, "feed_batches"):
        rows = read_dataset_rows(source_dir, name)
        random.Random(name).shuffle(rows)
        new_rows = (
            rows[increment::NUM_INCREMENTS]
            if name in STREAMED_TABLES
            else [] if increment else rows
        )
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(new_rows, SCHEMAS[name]), table_dir / f"{increment}.parquet"
        )


def fail_before_checkpoint(job, stream):
    """Fail the job after it writes a micro-batch, so Spark replays that batch on restart."""
    original_apply = job.apply

    def apply_and_fail(batch_df, epoch_id):
        original_apply(batch_df, epoch_id)
        raise RuntimeError("stopped on purpose")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.drain(stream)


def run_in_increments(spark, source_dir, tmp_path, create_job):
    job_dirs = (str(tmp_path / "input"), str(tmp_path / "state"))
    for increment in range(NUM_INCREMENTS):
        write_increment(source_dir, tmp_path / "input", increment)
        job, stream = create_job(spark, *job_dirs)
        if increment == 1 and isinstance(job, MergingJob):
            fail_before_checkpoint(job, stream)
        else:
            result_df = job.drain(stream)
    return result_df


def assert_each_pair_emitted_once(result_df, data_dir):
    rows = read_dataset_rows(data_dir, "warehouse_orders")
    loads = {tuple(row[name] for name in result_df.columns) for row in rows}
    actual = collect_tuples(result_df)
    expected_pairs = {load[:2] for load in loads}
    assert set(actual) <= loads
    assert len(actual) == len(expected_pairs)
    assert {load[:2] for load in actual} == expected_pairs


@pytest.mark.parametrize(
    "name", [name for name in launch.JOBS if name != "load-dedupe"]
)
def test_streaming_result_matches_batch_query(spark, datasets, tmp_path, name):
    create_job = launch.JOBS[name]
    result_df = run_in_increments(spark, datasets["awkward"], tmp_path, create_job)
    if create_job is launch.quality_routing:
        result_df = result_df.groupBy("batch_id", "sink", "reasons").agg(
            F.count("*").alias("row_count")
        )
    sql = getattr(expected_sql, f"STREAM_{create_job.__name__.upper()}")
    assert_matches_sql(result_df, datasets["awkward"], sql)


def test_drops_late_arriving_duplicates(spark, datasets, tmp_path):
    result_df = run_in_increments(
        spark, datasets["awkward"], tmp_path, launch.load_dedupe
    )
    assert_each_pair_emitted_once(result_df, datasets["awkward"])


@pytest.mark.parametrize("dataset", ["sf0.01", "empty"])
def test_emits_each_run_and_order_pair_once(spark, datasets, dataset):
    assert_each_pair_emitted_once(
        stream_load_dedupe(spark, datasets[dataset]), datasets[dataset]
    )
