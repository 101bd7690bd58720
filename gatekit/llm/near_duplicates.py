"""Cluster near-duplicate documents using BagMinHash LSH banding and exact verification.

Documents with identical shingle bags are collapsed into one node. Nodes that share an LSH bucket
are candidates, and no edge is dropped because of bucket size. Three passes limit the cost:

1. Each node is compared with one hub, the highest-degree node in its buckets. This connects a
   large cluster of near duplicates in linear time.
2. In buckets that are still oversized, e.g. because texts share a long passage, shingle counts
   give an upper bound on each node's overlap. Nodes that cannot reach the threshold are pruned.
3. Nodes in a bucket that are not yet known to share a cluster are paired in bounded-size tiles.
   Their signatures are compared first, and texts are fetched only for likely matches.

Tasks return a spanning forest of the matches they find rather than all pairs.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatekit.llm.arrays import (
    to_list_array,
    binary_to_matrix,
    lengths_to_offsets,
    offsets_to_row_indices,
    matrix_to_binary,
)
from gatekit.llm.bag_minhash import (
    compute_band_keys,
    flatten_bags,
    build_shingle_bags,
    signatures,
)
from gatekit.llm.documents import row_key, replicate_rows, sanitize_text
from gatekit.llm.tasks import Columns, map_groups, map_slices, stored
from gatekit.operators.components import connected_components
from gatekit.operators.groups import first_per_key
from gatekit.operators.joins import lookup

_SIGNED = "doc_id long, row_key string, digest binary, size long, buckets array<long>, sketch binary"
_PROPOSALS = "group string, node long, partners array<long>"
_SHINGLES = "node long, label long, shingle long, weight long"
# Fixed per-node task overhead, measured in shingles and added to the node's own shingle count.
_NODE_LOAD = 1024
# A bucket is oversized if each of its nodes would be replicated to more than this many tiles.
_CROWDED_TILES = 4
# Skip verification if a pair's estimated similarity is this many standard errors below threshold.
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingle bags is at least
    ``threshold``. With the default ``bands`` and ``band_rows``, the false negative rate is about
    one in 10,000 at similarity 0.8 and one in a million at 0.85. ``tile_shingles`` bounds how much
    data a task holds.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = 2**18


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that match directly or transitively.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle only
    matches texts with the same words. Null, empty and blank texts form a single cluster.

    Returns ``doc_id``, ``row_key``, ``class_id`` (the cluster's minimum id), ``class_size`` and
    ``kept`` for each row. Exactly one row per cluster is kept, even if the input has duplicate
    rows: the one with the smallest id, nulls last.
    """
    texts = docs.select("doc_id", row_key("text"), sanitize_text())
    doc_signatures = map_slices(
        texts, partial(_compute_signatures, likeness=likeness), _SIGNED
    )
    doc_signatures = stored(
        doc_signatures.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    nodes = first_per_key(doc_signatures, ["digest"], ["row_key"]).withColumnRenamed(
        "row", "node"
    )
    nodes = stored(nodes.drop("doc_id"), "distinct-bags")

    components = connected_components(
        _find_verified_edges(nodes, texts, likeness), "node", "partner"
    )
    root = F.coalesce("root", "node").alias("root")
    clusters = nodes.join(components, "node", "left").select("digest", root)
    df = lookup(
        doc_signatures.select("doc_id", "row_key", "row", "digest"),
        clusters,
        ["digest"],
    )
    df = stored(df.drop("digest"), "classes")
    cluster_stats = df.groupBy("root").agg(
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key", "row"))["row"].alias(
            "keeper"
        ),
    )
    df = lookup(df, cluster_stats, ["root"]).withColumn(
        "kept", F.col("row") == F.col("keeper")
    )
    return df.select("doc_id", "row_key", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`cluster_near_duplicates`, with all columns."""
    representatives = cluster_near_duplicates(docs, likeness).where("kept")
    return replicate_rows(
        docs, row_key("text"), representatives.withColumn("copies", F.lit(1))
    )


def _find_verified_edges(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect all matching candidates."""
    members = stored(_get_bucket_members(nodes), "buckets")
    candidates = nodes.select("node", "row_key").join(members, "node", "left_semi")
    texts = first_per_key(texts.join(candidates, "row_key"), ["row_key"], ["row_key"])
    texts = stored(texts.select("node", "text"), "candidate-texts")

    def verify_pairs(candidate_pairs: DataFrame) -> DataFrame:
        groups = lookup(candidate_pairs, texts, ["node"], "inner")
        verify = partial(_verify_candidates, likeness=likeness)
        return stored(
            map_groups(groups, ["group"], verify, "node long, partner long"), "links"
        )

    hub_edges = verify_pairs(_generate_hub_candidates(members, likeness))
    label = F.coalesce("partner", "node").alias("label")
    labelled = members.join(hub_edges, "node", "left").select(
        "bucket", "node", "load", label
    )
    tiles = _tiles(
        _prune_oversized_buckets(stored(labelled, "labelled-buckets"), texts, likeness),
        likeness,
    )
    tiles = lookup(
        tiles, nodes.select("node", "size", "buckets", "sketch"), ["node"], "inner"
    )
    generate_pairs = partial(_generate_tile_candidates, likeness=likeness)
    return hub_edges.unionByName(
        verify_pairs(map_groups(tiles, ["group"], generate_pairs, _PROPOSALS))
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets; ``company`` is a node's degree summed over buckets."""
    load = (F.col("size") + _NODE_LOAD).alias("load")
    entries = nodes.select("node", load, F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    degree = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    return (
        lookup(entries, shared_buckets, ["bucket"], "inner")
        .withColumn("company", degree)
        .drop("count")
    )


def _partition_count(load: Column, likeness: SimilarityConfig) -> Column:
    return F.ceil(load / likeness.tile_shingles)


def _partition_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), count_col)


def _generate_hub_candidates(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build bounded-size candidate groups that pair each node with its hub only."""
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("best")
    )
    spokes = lookup(members, hubs, ["bucket"], "inner").groupBy("node", "load")
    spokes = stored(
        spokes.agg(F.max("best")["node"].alias("hub")).where("node != hub"), "spokes"
    )
    partition_counts = spokes.groupBy("hub").agg(
        _partition_count(F.sum("load"), likeness).alias("parts")
    )
    group = F.concat_ws(":", "hub", "part").alias("group")
    salted_spokes = lookup(spokes, partition_counts, ["hub"], "inner").withColumn(
        "part", _partition_id("parts")
    )
    replicated_hubs = partition_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return salted_spokes.select(group, "node", F.array("hub").alias("partners")).union(
        replicated_hubs.select(group, "hub", F.array())
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Compute each bucket's ``total`` load, most ``common`` label and ``smallest`` bag size."""
    label_stats = members.groupBy("bucket", "label").agg(
        F.sum("load").alias("load"), F.min("load").alias("least")
    )
    return label_stats.groupBy("bucket").agg(
        F.sum("load").alias("total"),
        F.max(F.struct("load", "label")).alias("common"),
        (F.min("least") - _NODE_LOAD).alias("smallest"),
    )


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop nodes from oversized buckets where they cannot match any node with a different label.

    Nodes with different labels overlap only in shingles that occur under multiple labels in the
    oversized buckets. The similarity upper bound assumes a match that has all of a node's shared
    shingles, plus just enough others to reach the bucket's minimum bag size.
    """
    num_mixed_partitions = _partition_count(
        F.col("total") - F.col("common.load"), likeness
    )
    oversized = (
        _compute_bucket_stats(members)
        .where(num_mixed_partitions > _CROWDED_TILES)
        .select("bucket", "smallest")
    )
    oversized = stored(oversized, "crowded-buckets")
    if oversized.isEmpty():
        return members
    oversized_members = lookup(members, oversized, ["bucket"], "inner")
    member_texts = texts.join(
        stored(oversized_members.select("node", "label").distinct(), "crowd"), "node"
    )
    shingles = map_slices(
        member_texts, partial(_explode_shingles, likeness=likeness), _SHINGLES
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("spread")
    )
    shared_shingles = stored(
        shingle_flags.where("spread").select("shingle"), "common-shingles"
    )
    overlaps = lookup(shingles, shared_shingles, ["shingle"], "left_semi").groupBy(
        "node"
    )
    overlaps = stored(overlaps.agg(F.sum("weight").alias("overlap")), "overlaps")

    overlap = F.col("overlap")
    size = F.col("load") - _NODE_LOAD
    max_similarity = overlap / (size + F.greatest("smallest", overlap) - overlap)
    retained = oversized_members.join(overlaps, "node").where(
        max_similarity >= likeness.threshold
    )
    other_members = lookup(members, oversized, ["bucket"], "left_anti")
    return stored(
        other_members.unionByName(retained.select(*members.columns)), "thinned-buckets"
    )


def _tiles(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each bucket's nodes to tiles so that any two with different labels share a tile.

    Each bucket is split into partitions, and a tile is a pair of partitions. In a large bucket,
    the dominant label gets dedicated ``settled`` partitions, which need no comparison with each
    other.
    """
    dominant_load = F.when(
        F.col("total") > likeness.tile_shingles, F.col("common.load")
    ).otherwise(0)
    layout = (
        _compute_bucket_stats(members)
        .where("common.load < total")
        .select(
            "bucket",
            F.when(dominant_load > 0, F.col("common.label")).alias("settled_label"),
            _partition_count(dominant_load, likeness).alias("settled"),
            _partition_count(F.col("total") - dominant_load, likeness).alias("mixed"),
        )
    )
    is_dominant = F.col("label").eqNullSafe(F.col("settled_label"))
    partition = F.when(
        is_dominant, F.col("mixed") + _partition_id("settled")
    ).otherwise(_partition_id("mixed"))
    num_tiles = F.col("mixed") + F.when(is_dominant, 0).otherwise(F.col("settled"))
    assignments = lookup(members, layout, ["bucket"], "inner").withColumn(
        "part", partition
    )
    assignments = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    group = F.concat_ws(
        ":", "bucket", F.least("part", "other"), F.greatest("part", "other")
    )
    return assignments.select(
        group.alias("group"), "bucket", "node", "label", "part", "other"
    )


def _compute_signatures(docs: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    bags = build_shingle_bags(docs["text"], likeness.shingle_words)
    signature_matrix = signatures(bags, likeness.bands * likeness.band_rows)
    band_keys = compute_band_keys(signature_matrix, likeness.bands)
    return {
        "doc_id": docs["doc_id"],
        "row_key": docs["row_key"],
        "digest": [bag.digest() for bag in bags],
        "size": [bag.size for bag in bags],
        "buckets": to_list_array(
            band_keys.ravel(), np.arange(len(bags) + 1) * likeness.bands
        ),
        "sketch": matrix_to_binary(signature_matrix.astype(np.uint8)),
    }


def _explode_shingles(nodes: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    shingles, weights, offsets = flatten_bags(
        build_shingle_bags(nodes["text"], likeness.shingle_words)
    )
    node_columns = {
        name: nodes[name].take(offsets_to_row_indices(offsets))
        for name in ("node", "label")
    }
    return {**node_columns, "shingle": shingles.view(np.int64), "weight": weights}


def _generate_tile_candidates(tile: pa.Table, likeness: SimilarityConfig) -> Columns:
    """Return a tile's nodes with likely matches, emitting a pair only in its first shared band."""
    node_ids, labels, partitions, other_partitions, sizes = (
        tile[name].to_numpy() for name in ("node", "label", "part", "other", "size")
    )
    sketches = binary_to_matrix(tile["sketch"], np.uint8)
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    earlier_bands = buckets[:, : np.argmax(buckets[0] == tile["bucket"][0].as_py())]
    expected_matches = sketches.shape[1] * likeness.threshold
    min_matches = expected_matches - _STANDARD_ERRORS * math.sqrt(
        expected_matches * (1 - likeness.threshold)
    )

    candidates = []
    for row in range(len(tile)):
        size_ratio = np.minimum(sizes[:row], sizes[row]) / np.maximum(
            sizes[:row], sizes[row]
        )
        is_eligible = (partitions[:row] == other_partitions[row]) & (
            labels[:row] != labels[row]
        )
        indices = np.flatnonzero(is_eligible & (size_ratio >= likeness.threshold))
        indices = indices[
            (sketches[indices] == sketches[row]).sum(axis=1, dtype=np.int32)
            >= min_matches
        ]
        candidates.append(
            indices[(earlier_bands[indices] != earlier_bands[row]).all(axis=1)]
        )
    counts = np.array(list(map(len, candidates)))
    candidate_rows = np.concatenate(candidates)
    output_rows = np.union1d(np.flatnonzero(counts), candidate_rows)
    return {
        "group": tile["group"][: len(output_rows)],
        "node": node_ids[output_rows],
        "partners": to_list_array(
            node_ids[candidate_rows], lengths_to_offsets(counts[output_rows])
        ),
    }


def _verify_candidates(group: pa.Table, likeness: SimilarityConfig) -> Columns:
    """Return a spanning forest of candidate pairs whose exact similarity meets the threshold."""
    group = group.sort_by("node")
    node_ids = group["node"].to_numpy()
    bags = build_shingle_bags(group["text"], likeness.shingle_words)
    components = np.arange(len(node_ids))
    src_rows = []
    dst_rows = []
    for row, candidate_ids in enumerate(group["partners"]):
        candidate_rows = np.searchsorted(node_ids, candidate_ids.values.to_numpy())
        candidate_rows = candidate_rows[components[candidate_rows] != components[row]]
        if len(candidate_rows):
            similarities = bags[row].similarities([bags[i] for i in candidate_rows])
            matches = candidate_rows[similarities >= likeness.threshold]
            merged, first_indices = np.unique(components[matches], return_index=True)
            components[np.isin(components, merged)] = components[row]
            src_rows += [row] * len(merged)
            dst_rows += matches[first_indices].tolist()
    return {"node": node_ids[src_rows], "partner": node_ids[dst_rows]}
