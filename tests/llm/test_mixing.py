"""Test source targets against iterative redistribution, and the cube method's balance guarantees."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from gatekit.llm.mixing import (
    round_robin_weights,
    run_flight_phase,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from gatekit.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, create_df, random_text
from tests.support import read_dataset_rows, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(sizes):
    """Compute source targets by capping and redistributing until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped_weights
            if uncapped_weights[name] * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_balanced(plan_df, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for source, target in compute_capped_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.copies in (0, 1, 2)
            for row in source_rows
        )
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(sizes[source], 1)
            )
            < 2
        )


def test_corpus_mix_meets_targets(spark, datasets):
    rows = read_dataset_rows(datasets["sf0.01"], "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in rows]
    assert_balanced(source_mix(spark, datasets["sf0.01"]), rows)


def test_multi_cell_plan_is_balanced_and_independent_of_partitioning(spark):
    sources = ["hot"] * 6 + ["B", "a", "é", "😀", "￮", "", None]
    rows = [
        (n, random_text(n, n * n % 97), sources[n % len(sources)])
        for n in range(10, 700)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_DOCUMENTS[:-1]] + [
        (8, None, "wordless")
    ]
    plan_dfs = [
        plan_mix(
            documents(spark, rows, SOURCE_DOCUMENT_SCHEMA, num_partitions),
            round_robin_weights(5, 2, 1),
            cell_rows=16,
        )
        for num_partitions in (1, 7)
    ]
    assert_balanced(plan_dfs[0], rows)
    assert collect_tuples(plan_dfs[0]) == collect_tuples(plan_dfs[1])


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes, initial_probs, means = (
        [90, 40, 40, 40, 7, 3, 1, 0],
        [0.3] * 4 + [0.8] * 4,
        [0] * 8,
    )
    for seed in range(4000):
        probs = list(initial_probs)
        assert len(run_flight_phase(probs, sizes, random.Random(seed))) <= 2
        assert sum(probs) == pytest.approx(sum(initial_probs))
        assert math.sumprod(probs, sizes) == pytest.approx(
            math.sumprod(initial_probs, sizes)
        )
        means = [mean + prob / 4000 for mean, prob in zip(means, probs)]
    assert means == pytest.approx(initial_probs, abs=0.03)


def test_sources_without_positive_weight_get_zero_target_even_when_others_are_capped(
    spark,
):
    rows = [("a", 10, 1.0), ("b", 90, 0.0), ("c", 50, None), ("d", 50, -1.0)]
    sources_df = create_df(spark, rows, "source string, source_size long, share double")
    targets_df = compute_source_targets(
        sources_df, F.col("share"), volume=1, max_copies=3
    )
    assert collect_tuples(targets_df, "source", "target") == [
        ("a", 30),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_mixed_row_counts_match_plan(spark):
    docs_df = documents(
        spark,
        [(*row, str(n % 2)) for n, row in enumerate(EDGE_CASE_DOCUMENTS)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mixed_df = mix_documents(docs_df, F.lit(1.0))
    planned_counts = Counter()
    for doc_id, source, copies in collect_tuples(
        plan_mix(docs_df, F.lit(1.0)), "doc_id", "source", "copies"
    ):
        planned_counts[doc_id, source] += copies
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "source")) == planned_counts
    assert mix_documents(
        documents(spark, [], SOURCE_DOCUMENT_SCHEMA), F.lit(1.0)
    ).isEmpty()
