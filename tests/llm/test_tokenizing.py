"""Tests for chunked BPE encoding against full-text encoding by the tokenizers library."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatekit.llm.byte_bpe import ByteBpe
from gatekit.llm.queries import TOKENIZER_FILE, bpe_round_trip, load_tokenizer
from gatekit.llm.tokenizing import split_into_chunks, decode_ids, encode_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_df,
    sort_rows,
    random_text,
)
from tests.support import read_dataset_rows, collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c　'sa1.é日😀",
    "  ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def bpe():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)),
    st.sets(st.integers(0, 60)),
)
def test_joined_chunks_match_full_encoding_for_any_split(
    bpe, library, fragments, split_points
):
    text = "".join(fragments)
    boundaries = sorted(
        {0, len(text), *(point for point in split_points if point < len(text))}
    )
    chunks = [
        (len(text[:start].encode()), bpe.encode(text[start:end].encode()))
        for start, end in pairwise(boundaries)
    ]
    assert bpe.join(text.encode(), chunks).tolist() == encode_full_text(library, text)


def test_chunk_boundaries_are_stable_when_passage_is_shifted():
    passage = random_text(1, 2000).replace("w", "é")
    original_chunks, shifted_chunks = (
        {text[start:end].decode() for start, end in pairwise(boundaries)}
        for text, boundaries in split_into_chunks(
            pa.array([passage, f"{random_text(2, 33)} {passage} end"])
        )
    )
    assert len(original_chunks) > 20 and len(original_chunks - shifted_chunks) <= 3


@pytest.mark.parametrize("shared_chunks", [0, 3, 1000])
def test_edge_case_texts_round_trip_for_any_shared_chunk_count(
    spark, bpe, library, shared_chunks
):
    texts = [
        f"{random_text(n, n)} {random_text(99, 900)}<|endoftext|>" for n in range(8)
    ]
    texts += [
        random_text(1, 3000).replace(" ", "語"),
        "a" * 100_000,
        " " * 1_200_000 + "x\n\n",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts, 10)]
    actual = encode_documents(
        documents(spark, rows), bpe, shared_chunks, decoded=True
    ).collect()
    expected = (
        (doc_id, encode_full_text(library, text), text or "") for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.ids, row.decoded) for row in actual) == sort_rows(
        expected
    )
    reused_bytes = min(
        row.reused_bytes for row in actual if row.doc_id in range(10, 18)
    )
    assert (
        reused_bytes > 4000
        if shared_chunks == 1000
        else reused_bytes <= 1024 * shared_chunks
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, bpe, library):
    id_lists = [
        [],
        [15496, 50256, 995],
        [47249],
        [47249, 222],
        [127, 60_000, 102],
        [222, 47249, 32],
    ]
    df = create_df(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "n int, ids array<int>",
    )
    decoded = [
        text
        for _, text in collect_tuples(df.select("n", decode_ids(F.col("ids"), bpe)))
    ]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_corpus_digests_match_reference_tokenizer(spark, datasets, library):
    def build_expected_row(doc):
        ids = encode_full_text(library, doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    actual_df = bpe_round_trip(spark, datasets["sf0.01"]).drop("reused_bytes")
    assert collect_tuples(actual_df) == sorted(
        map(build_expected_row, read_dataset_rows(datasets["sf0.01"], "documents"))
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
