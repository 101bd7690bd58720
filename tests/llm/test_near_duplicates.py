"""Test MinHash signatures against exact similarities, and clusters against brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatekit.llm import near_duplicates
from gatekit.llm.bag_minhash import build_shingle_bags, signatures
from gatekit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gatekit.llm.queries import near_duplicate_groups
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, random_text
from tests.support import read_dataset_rows, collect_tuples


def count_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def similarity(left, right):
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_clusters(texts):
    """Return each ID with its cluster's minimum ID, the cluster size and whether it is that minimum."""
    bags, cluster_ids = {n: count_shingles(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for a, b in combinations(texts, 2):
        if cluster_ids[a] != cluster_ids[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                n: low if root == high else root for n, root in cluster_ids.items()
            }
    sizes = Counter(cluster_ids.values())
    return sorted((n, root, sizes[root], n == root) for n, root in cluster_ids.items())


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 3, "a " * 4],
        ["a " * 1000 + "b", "a " * 300 + "b " * 77],
        [random_text(1, 500, 40), random_text(2, 700, 40)],
        [random_text(1, 900), random_text(1, 720)],
        ["a", "b"],
    ],
    ids=["one word", "heavy word", "few words", "many words", "disjoint"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(texts):
    left, right = signatures(build_shingle_bags(pa.array(texts), 1), 20_000)
    expected = similarity(*(count_shingles(text, 1) for text in texts))
    assert np.mean(left == right) == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = pa.array([random_text(1, 300, 9), "", "two words", random_text(2, 3000)])
    batch_signatures = signatures(build_shingle_bags(texts, 5), 64)
    for row_index, signature in enumerate(batch_signatures):
        assert (
            signatures(build_shingle_bags(texts.slice(row_index, 1), 5), 64)
            == signature
        ).all()


@pytest.mark.parametrize("tile_shingles", [8000, SimilarityConfig.tile_shingles])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    edit_chain = [random_text(1, 120)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    texts = [
        *edit_chain,
        *(
            apply_random_edits(random_text(2, 150), seed, seed % 4)
            for seed in range(120)
        ),
        *(
            apply_random_edits(random_text(3, 110), seed, 1 + seed % 2)
            for seed in range(60)
        ),
        *(
            f"{random_text(4, 100)} {random_text(seed, 6 + seed % 25)}"
            for seed in range(100, 180)
        ),
        *(" ".join([random_text(5, 10)] * repeats) for repeats in (3, 10, 11, 40)),
        *(random_text(6, num_words) for num_words in (104, 84, 67)),
        random_text(6, 104).upper().replace(" ", "\n"),
    ]
    texts = dict(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    docs_df = documents(spark, list(texts.items()))
    clusters_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(tile_shingles=tile_shingles)
    )
    assert collect_tuples(clusters_df.drop("row_key")) == brute_force_clusters(texts)


def test_texts_sharing_only_a_passage_are_pruned_from_tiles(spark, monkeypatch):
    passage = random_text(1, 170)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    texts = [
        f"{passage} {random_text(seed, 30 + seed % 20)}" for seed in range(100, 400)
    ]
    texts += [
        apply_random_edits(text, seed, seed % 6) for seed, text in enumerate(texts[:30])
    ]
    texts += [
        f"{text} {random_text(seed, 40 + seed)}"
        for seed, text in enumerate(texts[30:50], 2)
    ]

    def spy_on_tiles(members_df, config):
        tiles_df = original_tiles(members_df, config)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    config = SimilarityConfig(tile_shingles=8000)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), config
    )
    assert collect_tuples(clusters_df.drop("row_key")) == brute_force_clusters(
        dict(enumerate(texts))
    )
    assert tile_row_counts[0] < len(texts) * config.bands


def test_corpus_clusters_match_brute_force(spark, datasets):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_dataset_rows(datasets["sf0.001"], "documents")
    }
    assert collect_tuples(
        near_duplicate_groups(spark, datasets["sf0.001"])
    ) == brute_force_clusters(texts)


def test_deduplicates_blank_texts_and_identical_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (None, "ONE")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (2, 3)}
    assert sort_rows(collect_tuples(deduped_df, "doc_id", "text")) == sort_rows(
        expected
    )
