"""Detect resent deliveries by content, regardless of file name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatekit.ingest.feed import dedupe
from gatekit.operators.groups import first_per_key
from gatekit.operators.joins import lookup
from gatekit.schema import KEY, ORDER_COLUMNS
from gatekit.sources.scratch import materialize


def detect_resent_deliveries(batches: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the orders in each batch that exactly match a version from an earlier batch.

    ``reverting_orders`` counts resent orders that differ from their previous delivery and would
    revert it. ``closest_batch_id`` is the earlier batch with the most versions in common
    (``shared_orders``), with ties broken by lowest id. Rows without an order id are ignored.
    """
    batch_ids = batches.select("batch_id")
    batch_id = F.col("batch_id")
    versions = dedupe(
        lookup(feed.dropna(subset=KEY), batch_ids, ["batch_id"], "left_semi")
    )
    # After deduplication, each order has at most one row per batch.
    previous_batch_id = F.lag("batch_id").over(
        Window.partitionBy(KEY).orderBy("batch_id")
    )
    occurrences = F.sort_array(F.collect_list(F.struct("batch_id", "previous"))).alias(
        "sightings"
    )
    # Most versions occur in the same few sets of batches, so pre-aggregate before pairing batches.
    patterns = (
        versions.withColumn("previous", previous_batch_id)
        .groupBy(*ORDER_COLUMNS)
        .agg(occurrences)
    )
    patterns = materialize(patterns.groupBy("sightings").count(), "delivery-patterns")

    earlier_batch_ids = F.filter(
        "sightings.batch_id", lambda other_id: other_id < batch_id
    )
    exploded = patterns.select("*", F.inline("sightings")).withColumn(
        "earlier", earlier_batch_ids
    )
    is_resent = F.size("earlier") > 0
    order_count = F.col("count")
    is_reverting = is_resent & ~F.array_contains("earlier", F.col("previous"))
    counts = exploded.groupBy("batch_id").agg(
        F.sum(order_count).alias("order_count"),
        F.sum(F.when(is_resent, order_count)).alias("resent_orders"),
        F.sum(F.when(is_reverting, order_count)).alias("reverting_orders"),
    )
    pairs = exploded.withColumn("closest_batch_id", F.explode("earlier"))
    overlaps = pairs.groupBy("batch_id", "closest_batch_id").agg(
        F.sum(order_count).alias("shared_orders")
    )
    closest = first_per_key(
        overlaps, ["batch_id"], [F.desc("shared_orders"), "closest_batch_id"]
    )
    report = batch_ids.join(counts, "batch_id", "left").join(
        closest, "batch_id", "left"
    )
    return report.fillna(
        0, ["order_count", "resent_orders", "reverting_orders", "shared_orders"]
    )
