"""Test the sharded automaton against a naive n-gram reference model."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gatekit.llm.automaton import Smoothing
from gatekit.llm.language_model import score_documents
from gatekit.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sort_rows, random_text
from tests.support import read_dataset_rows, collect_tuples

SCORE_COLUMNS = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"


class ReferenceModel:
    """Interpolated n-gram model implemented directly from its definition."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(order))
            self.histories.update(ngram[start:-1] for start in range(order))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        count = self.counts[ngram]
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (history_count + 0.1 * (len(self.words) + 1))
        weight = (
            Smoothing.trust * history_count / (history_count + Smoothing.half_count)
        )
        return weight * count / max(history_count, 1) + (1 - weight) * self.probability(
            ngram[1:]
        )

    def figures(self, doc_id, text):
        ngrams = self.grams(text)
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return doc_id, len(ngrams), n_known, self.histories[()], base_score, score


def assert_scores(result_df, model, rows):
    actual = sort_rows(collect_tuples(result_df, *SCORE_COLUMNS))
    expected = sort_rows(model.figures(*row) for row in rows)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_across_blocks_and_shards(spark, order):
    rows = EDGE_CASE_DOCUMENTS + [(n, random_text(n, n * 3, 12)) for n in range(10, 70)]
    docs_df = documents(spark, rows)
    is_training = F.col("doc_id") % 4 != 1
    result_df = score_documents(
        docs_df, is_training, order, block_bytes=4000, shard_grams=5000
    )
    texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 1]
    assert_scores(result_df, ReferenceModel(texts, order), rows)


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel([random_text(n, 20, 6) for n in range(9)])
    for history in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"w1", b"new"),
    ]:
        total = sum(
            model.probability((*history, word)) for word in [*model.words, b"unknown"]
        )
        assert total == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(documents(spark, [(1, "two words")]), F.lit(False))
    assert collect_tuples(untrained_df, *SCORE_COLUMNS) == [(1, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), F.lit(True)).isEmpty()


def test_corpus_model_beats_unigram_baseline_on_held_out_documents(spark, datasets):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_dataset_rows(datasets["sf0.001"], "documents")
    ]
    model = ReferenceModel(
        text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10
    )
    result_df = language_model_scores(spark, datasets["sf0.001"])
    assert_scores(result_df, model, rows)
    assert (
        result_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )
