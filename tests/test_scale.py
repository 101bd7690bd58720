"""Tests for the query plan properties required to run at scale."""

import pytest
from pyspark.sql import functions as F

from gatekit.dashboards.queries import customer_recent_orders, region_month_revenue
from gatekit.ingest.feed import dedupe
from gatekit.loads.queries import orders_on_date
from gatekit.operators.joins import lookup
from gatekit.operators.merge import range_partition_by_id
from gatekit.operators.timeline import Timeline
from gatekit.quality.queries import quality_row_reasons
from gatekit.settings import MAX_GROUP_ROWS
from gatekit.sources.datasets import load

ROW_COUNT = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure):
    """Lower the session's skew thresholds and return a DataFrame with half its rows on one key."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            MAX_GROUP_ROWS.key: 1000,
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROW_COUNT, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("at")
    )


def max_partition_size(df):
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect())


def test_rules_run_without_python_udfs_or_shuffle(spark, datasets, plan_of):
    plan = plan_of(quality_row_reasons(spark, datasets["sf0.001"]))
    assert "Exchange" not in plan and "Python" not in plan


def test_date_predicate_is_pushed_down(spark, datasets, plan_of):
    assert "EqualTo(order_date,2024-01-15)" in plan_of(
        orders_on_date(spark, datasets["sf0.001"])
    )


def test_prunes_unused_columns_of_current_orders(spark, datasets, plan_of):
    assert "email" not in plan_of(region_month_revenue(spark, datasets["sf0.001"]))


def test_dedupe_and_top_n_apply_group_limit_before_shuffle(spark, datasets, plan_of):
    assert ", 1, Partial" in plan_of(
        dedupe(load(spark, datasets["sf0.001"], "order_feed"))
    )
    assert ", 5, Partial" in plan_of(customer_recent_orders(spark, datasets["sf0.001"]))


def test_lookup_splits_skewed_key_across_partitions(skewed):
    assert (
        max_partition_size(lookup(skewed, skewed.groupBy("key").count(), ["key"]))
        < ROW_COUNT / 4
    )


def test_timeline_splits_skewed_key_across_partitions(skewed):
    timeline = Timeline.of(skewed, ["key"], ["at"]).with_previous(previous=F.col("at"))
    assert max_partition_size(timeline.rows()) < ROW_COUNT / 4


def test_null_ids_are_distributed_across_range_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, null, string(id)) as order_id",
        "concat('buyer ', id) as customer_name",
    )
    partition_ids_df = range_partition_by_id(df, 12).selectExpr(
        "spark_partition_id() as part"
    )
    sizes = [size for _, size in partition_ids_df.groupBy("part").count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 1500
