"""Tests for the ragged array, word splitting and row helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatekit.llm import arrays
from gatekit.llm.documents import row_key, replicate_rows
from gatekit.llm.tasks import session_options
from gatekit.llm.words import split_words
from tests.llm.support import documents, create_df
from tests.support import collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip_after_slicing(rows):
    numbers = np.array([number for row in rows for number in row], np.int64)
    encoded = arrays.encode_varints(
        numbers, arrays.lengths_to_offsets(list(map(len, rows)))
    )
    assert arrays.decode_varints(encoded[1:]).tolist() == [
        number for row in rows[1:] for number in row
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ É\t\n\x0b\x0c\r\x00\x1f\xa0.")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [
        re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts
    ]


def test_batch_slices_cover_all_rows_and_respect_size_limit():
    texts = pa.array(["x" * 744] * 100)
    batches = [
        texts[batch_slice] for batch_slice in arrays.iter_batch_slices(texts, 10_000)
    ]
    assert list(map(len, batches)) == [10] * 10
    assert len(list(arrays.iter_batch_slices(pa.array(["x" * 10**6]), 100))) == 1
    assert not list(arrays.iter_batch_slices(texts[:0], 100))


def test_replicate_rows_matches_on_id_and_content(spark):
    rows = [(1, "a", 1), (1, "a", 0), (1, "b", 0), (None, "c", 2), (None, None, 1)]
    copies_df = create_df(spark, rows, "doc_id long, text string, copies long")
    docs_df = documents(spark, [row[:2] for row in rows])
    replicated_df = replicate_rows(
        docs_df, row_key("text"), copies_df.select(row_key("text"), "copies")
    )
    assert replicated_df.columns == docs_df.columns
    assert collect_tuples(replicated_df, "doc_id", "text") == [
        (None, None),
        (None, "c"),
        (None, "c"),
        (1, "a"),
    ]


def test_session_options_are_restored_after_error(spark):
    options = {"spark.sql.shuffle.partitions": "3", "spark.gatekit.neverSet": "1"}
    original_options = {key: spark.conf.get(key, None) for key in options}
    with pytest.raises(ZeroDivisionError), session_options(spark, options):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key, None) for key in options} == original_options
