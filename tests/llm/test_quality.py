"""Tests for the CRF against exhaustive enumeration and for the classifier on held-out documents."""

import textwrap
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gatekit.llm.crf import ChainCrf, ForwardBackward
from gatekit.llm.documents import held_out
from gatekit.llm.line_features import extract_line_features
from gatekit.llm.quality import filter_by_quality, train_quality_model
from gatekit.llm.queries import document_quality, quality_model, read_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, junk, sentences
from tests.support import collect_tuples, values

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, (sentences if n % 4 else junk)(n, 1 + n % 5)) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    return train_quality_model(
        documents(spark, texts), documents(spark, labels, LABEL_SCHEMA), 150
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(11, 3))
    offsets = np.array([0, 1, 1, 7, 11])
    inference = ForwardBackward(crf, features, offsets)
    for start, end in [(0, 1), (1, 7), (7, 11)]:
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(paths @ features[start:end] @ crf.weights + transition_scores)
        assert inference.good()[start:end] == pytest.approx(
            weights @ paths / weights.sum()
        )
        assert inference.log_scale[start:end].sum() == pytest.approx(
            np.log(weights.sum())
        )
    last_pair_marginals = (
        np.bincount(2 * paths[:, -2] + paths[:, -1], weights) / weights.sum()
    )
    assert inference.steps_into(np.array([10]))[:, 0] == pytest.approx(
        last_pair_marginals
    )


def test_fitted_crf_beats_pointwise_baseline_on_noisy_features():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(6000) < 0.05) % 2
    features = np.column_stack([labels + rng.normal(size=6000), np.ones(6000)])
    offsets = np.arange(0, 3001, 50)
    crf = ChainCrf.fit(features[:3000], labels[:3000], offsets, np.ones(60))
    baseline = np.mean((features[3000:, 0] > 0.5) == labels[3000:])
    assert (
        np.mean((crf.marginals(features[3000:], offsets) > 0.5) == labels[3000:])
        > baseline + 0.1
    )


def test_line_features_are_independent_of_batching():
    texts = pa.array(["a b", "c a b c\n\n a b c", "", "a b", junk(1)])
    unbatched = [
        extract_line_features(texts.slice(row, 1)).features for row in range(len(texts))
    ]
    assert np.array_equal(
        extract_line_features(texts).features, np.concatenate(unbatched)
    )


def test_labels_each_line_and_weights_score_by_line_length(spark, model):
    docs_df = documents(spark, [(1, f"{sentences(900, 5)}\n\n{junk(901, 5)}")])
    lines, score = docs_df.select(model.line_labels(), model.score()).first()
    assert [line.number for line in lines] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert (
        min(line.good for line in lines[:4])
        > 0.5
        > max(line.good for line in lines[6:])
    )
    lengths = [line.length for line in lines]
    assert score == pytest.approx(
        np.average([line.good for line in lines], weights=lengths)
    )


def test_clean_prose_passes_filter_regardless_of_line_wrapping(spark, model):
    text = sentences(900, 20)
    docs_df = documents(
        spark, [(width, textwrap.fill(text, width)) for width in (60, 10**6)]
    )
    assert filter_by_quality(docs_df, model).count() == 2


def test_edge_case_texts_are_scored_and_blank_texts_score_zero(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, (9, "a line\n" * 30_000)])
    scores = collect_tuples(docs_df.select("doc_id", model.score()))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    clean_rows = [(None, sentences(500)), *[(1, sentences(501))] * 2]
    docs_df = documents(spark, [*clean_rows, (2, junk(502)), (3, None)])
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(filtered_df, "doc_id", "text")) == sort_rows(
        clean_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_training_without_both_classes_gives_neutral_score(spark, labels):
    docs_df = documents(spark, [(1, junk(1))])
    neutral_model = train_quality_model(docs_df, documents(spark, labels, LABEL_SCHEMA))
    assert values(docs_df.select(neutral_model.score().alias("score")), "score") == [
        0.5
    ]


def test_per_class_recall_is_high_on_held_out_documents(spark, datasets):
    labels_df = read_table(spark, datasets["sf0.1"], "labels")
    scored_df = (
        document_quality(spark, datasets["sf0.1"])
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recall = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    (_, junk_recall), (_, clean_recall) = collect_tuples(
        scored_df.groupBy("quality").agg(recall)
    )
    assert junk_recall > 0.97 and clean_recall > 0.995


def test_held_out_labels_do_not_leak_into_training(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    quality = F.col("quality")
    flipped = F.when(held_out(5), 1 - quality).otherwise(quality)
    labels_df = read_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_table(spark, data_dir, "documents").repartition(5)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    original_crf, flipped_crf = (
        quality_model(spark, path).crf for path in (data_dir, str(tmp_path))
    )
    assert original_crf.weights == pytest.approx(flipped_crf.weights)
