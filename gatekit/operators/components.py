"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the edge count never grows. A node's neighbours
are only combined through a ``min`` aggregate, so high-degree nodes do not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatekit.operators.joins import lookup
from gatekit.sources.scratch import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    links_df = edges_df.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links_df = materialize(links_df.distinct(), "links")
    while not _has_converged(links_df):
        links_df = materialize(_small_star(_large_star(links_df)).distinct(), "links")
    return links_df


def _min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "root"), ["root"])
    return joined_df.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges_df, _min_neighbours(edges_df, "node"), ["node"], "inner")
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(larger_endpoint.alias("node"), F.col("least").alias("root"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    grouped_endpoints = edges_df.unpivot([], ["node", "root"], "end", "member").groupBy(
        "member"
    )
    degrees_df = grouped_endpoints.agg(
        F.bool_or(F.col("end") == "node").alias("points"), F.count("*").alias("all")
    )
    return degrees_df.where(F.col("points") & (F.col("all") > 1)).isEmpty()
