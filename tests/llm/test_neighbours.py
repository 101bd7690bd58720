"""Tests for nearest-neighbour tree search, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from gatekit.llm.neighbours import build_index, find_nearest_neighbours, compute_recall
from gatekit.llm.queries import embedding_neighbours
from gatekit.llm.vantage_tree import Search, VantageTree
from tests.llm.support import documents, create_df
from tests.support import read_dataset_rows, collect_tuples

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def cosine_similarity(left, right):
    return math.sumprod(left, right) / math.hypot(*left) / math.hypot(*right)


def brute_force_neighbours(vectors, query_ids, k=5):
    neighbours = []
    for query_id in query_ids:
        candidates = [
            (-cosine_similarity(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        ]
        neighbours += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def test_unrelaxed_search_is_exact_across_shards_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(1500, 4))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = documents(spark, list(vectors.items()), EMBEDDING_SCHEMA)
    index = build_index(df, shard_values=2000)
    actual = collect_tuples(
        find_nearest_neighbours(
            index, df.where("vec_id % 25 = 0"), 5, 1, block_values=100
        )
    )
    expected = brute_force_neighbours(vectors, range(0, 1500, 25))
    assert index.count() == 3
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_pruning_and_relaxation_reduce_comparisons():
    points = np.random.default_rng(2).normal(size=(20_000, 5))
    ids = np.arange(20_000)
    tree = VantageTree.build(ids, points)
    exact, relaxed = (
        Search(tree, ids[:100], points[:100], 5, factor) for factor in (1, 3)
    )
    assert relaxed.compared < exact.compared < 0.2 * 100 * len(ids)
    assert np.all(np.sqrt(1 - relaxed.scores) <= 3 * np.sqrt(1 - exact.scores))


def test_embedding_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, datasets
):
    rows = read_dataset_rows(datasets["sf0.1"], "embeddings")
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 50 == 0])
    neighbours_df = embedding_neighbours(spark, datasets["sf0.1"])
    assert (
        compute_recall(neighbours_df, create_df(spark, expected, NEIGHBOUR_SCHEMA))
        >= 0.9
    )
    assert len(rows := collect_tuples(neighbours_df)) == len(expected)
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1e300, 0.0]), (1, [1e300, 0.0]), (2, [0.0, 1e-300]), (3, [-2.0, 0.0])]
    rows += [(None, [1.0, 1.0]), (4, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = documents(spark, rows, EMBEDDING_SCHEMA)
    assert collect_tuples(
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df)
    ) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 0.0), (2, 2, 3, 0.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, -1.0)],
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(documents(spark, [], EMBEDDING_SCHEMA))
    assert find_nearest_neighbours(
        index, documents(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    ).isEmpty()
    with pytest.raises(ValueError, match="less than 1"):
        find_nearest_neighbours(index, index, relaxation=0.5)
