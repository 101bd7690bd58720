"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Every query
block is searched against every tree, and the top results across all trees are kept.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.llm.arrays import flatten
from gatekit.llm.tasks import Columns, map_cogroups, map_groups, stored
from gatekit.llm.vantage_tree import Search, VantageTree
from gatekit.operators.groups import top_per_key
from gatekit.operators.joins import lookup

# Gives about 99% recall on uniformly distributed 64-dimensional vectors.
RELAXATION = 5.0

_INDEX_SCHEMA = "dimensions int, shard long, ids binary, vectors binary, vantage binary, radius binary"


def build_index(embeddings: DataFrame, shard_values: int = 2**19) -> DataFrame:
    """Build a persistable index of ``vec_id`` and ``embedding``, with one row per tree.

    Each tree holds about ``shard_values`` vector components. Rows are skipped if their id or
    vector is null, or if the vector is empty, all zeros or has a null or non-finite component.
    Vectors of different dimensions go to separate trees and are never neighbours.
    """
    vectors = _filter_valid_embeddings(embeddings)
    shard_counts = _compute_partition_counts(vectors, shard_values, "shards")
    sharded = lookup(vectors, shard_counts, ["dimensions"]).withColumn(
        "shard", _partition_id("shards")
    )
    return stored(
        map_groups(sharded, ["dimensions", "shard"], _build_shard_tree, _INDEX_SCHEMA),
        "vantage-trees",
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = RELAXATION,
    block_values: int = 2**19,
) -> DataFrame:
    """Find the ``k`` nearest indexed vectors for each query, excluding its own ``vec_id``.

    A ``relaxation`` of 1 gives an exact search. Larger values prune more of each tree, and may
    return neighbours up to that many times as far away as the true ones.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (double-precision cosine
    similarity). Ties go to the smaller id. Queries that :func:`build_index` would skip have no
    results. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Neither k nor the relaxation can be less than 1")
    valid_queries = _filter_valid_embeddings(queries)
    shard_counts = index.groupBy("dimensions").agg((F.max("shard") + 1).alias("shards"))
    grid = stored(
        _compute_partition_counts(valid_queries, block_values, "blocks").join(
            shard_counts, "dimensions"
        ),
        "grid",
    )
    trees = lookup(index, grid, ["dimensions"], "inner").withColumn(
        "block", _explode_partition_ids("blocks")
    )
    query_blocks = lookup(valid_queries, grid, ["dimensions"], "inner").withColumn(
        "block", _partition_id("blocks")
    )
    candidates = map_cogroups(
        trees.drop("blocks", "shards"),
        query_blocks.withColumn("shard", _explode_partition_ids("shards")).drop(
            "blocks", "shards"
        ),
        ["dimensions", "shard", "block"],
        partial(_search_trees, k=k, relaxation=relaxation),
        "query_id long, vec_id long, score double",
    )
    top_k = top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        retrieved.select(*join_keys, F.lit(True).alias("hit")), join_keys, "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _compute_partition_counts(
    vectors: DataFrame, values_per_partition: int, count_col: str
) -> DataFrame:
    num_partitions = F.ceil(F.sum("dimensions") / values_per_partition).alias(count_col)
    return stored(vectors.groupBy("dimensions").agg(num_partitions), count_col)


def _partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count_col)


def _explode_partition_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(ids), -1)
    )
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_indices]]


def _build_shard_tree(shard: pa.Table) -> Columns:
    tree = VantageTree.build(*_deduplicate_vectors(shard))
    tree_columns = {name: [values.tobytes()] for name, values in vars(tree).items()}
    return {
        "dimensions": shard["dimensions"][:1],
        "shard": shard["shard"][:1],
        **tree_columns,
    }


def _search_trees(
    trees: pa.Table, queries: pa.Table, k: int, relaxation: float
) -> Columns:
    if not len(trees) or not len(queries):
        return {"query_id": [], "vec_id": [], "score": []}
    ids, vantage = (flatten(trees[name], np.int64)[0] for name in ("ids", "vantage"))
    vectors, radius = (
        flatten(trees[name], np.float64)[0] for name in ("vectors", "radius")
    )
    tree = VantageTree(ids, vectors.reshape(len(ids), -1), vantage, radius)
    query_ids, query_vectors = _deduplicate_vectors(queries)
    search = Search(tree, query_ids, query_vectors, k, relaxation)
    has_result = np.isfinite(search.scores)
    return {
        "query_id": np.repeat(query_ids, has_result.sum(axis=1)),
        "vec_id": search.ids[has_result],
        "score": search.scores[has_result],
    }
