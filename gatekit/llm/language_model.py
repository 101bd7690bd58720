"""Score documents with an n-gram language model that is trained on the corpus and grows with it.

The model is unpruned and fully distributed. Documents are tokenised once, in blocks. Each block
sends its distinct n-grams and their counts to shards, which aggregate them and return the totals.
A block then has every arc its documents need, so it builds and traverses that part of the
automaton locally. Even the most frequent n-gram is sent to its shard only once per block.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatekit.llm import arrays
from gatekit.llm.automaton import END, BackoffAutomaton, NgramStats, Smoothing
from gatekit.llm.documents import sanitize_text
from gatekit.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_slices,
    stored,
)
from gatekit.llm.words import split_words

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, tokens long, labels binary, word_keys binary"
_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, counts binary, tokens long, distinct long"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"

_END_KEY, _START_KEY = arrays.mix64(np.array([1, 2], np.uint64))


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 2**23,
    shard_grams: int = 2**19,
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and score every ``text``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
    N-grams are identified by 63-bit hashes. ``block_bytes`` and ``shard_grams`` limit per-task
    memory and do not affect the result.

    Returns, for each row, ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``base_score`` and ``score`` (the text's log10 probability under the unigram and
    full models) and ``train_tokens``. Null text is treated as empty and has only the end token.
    A null ``is_training`` is treated as false, and null IDs are preserved. Duplicate rows are each
    counted and scored. With no training rows, every token is unknown with probability 1, so all
    scores are 0.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1")
    input_df = docs.select(
        "doc_id",
        sanitize_text(),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    blocks_df = map_slices(input_df, _tokenise, _BLOCK_SCHEMA, limit=block_bytes)
    blocks_df = stored(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )
    num_shards = (blocks_df.agg(F.sum("tokens")).first()[0] or 0) // shard_grams + 1

    count_dfs = [
        _count_ngrams(blocks_df, length, num_shards) for length in range(1, order + 1)
    ]
    train_tokens, vocab_size = (
        count_dfs[0].agg(F.sum("tokens"), F.sum("distinct")).fillna(0).first()
    )
    responses_df = reduce(DataFrame.unionByName, count_dfs).drop("tokens", "distinct")
    score_fn = partial(
        _score_block,
        order=order,
        smoothing=smoothing,
        tokens=train_tokens,
        distinct=vocab_size,
    )
    scores_df = map_cogroups(
        blocks_df, responses_df, ["block"], score_fn, _SCORE_SCHEMA
    )
    return scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def _count_ngrams(blocks_df: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return corpus-wide counts of the n-grams of the given length, per block and shard."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _build_count_requests(
                    batch.slice(row_index, 1), length, num_shards
                )

    responses_df = map_groups(
        map_partitions(blocks_df, build_requests, _REQUEST_SCHEMA),
        ["shard"],
        _build_count_responses,
        _RESPONSE_SCHEMA,
    )
    return stored(responses_df, "gram-counts").withColumn("length", F.lit(length))


def _tokenise(docs: pa.RecordBatch) -> Columns:
    """Tokenise documents into one block row. Frequent words get small labels for short varints."""
    words = split_words(docs["text"])
    ids_by_frequency = np.argsort(-np.bincount(words.ids), kind="stable")
    labels = np.insert(
        (np.argsort(ids_by_frequency) + 1)[words.ids], words.offsets[1:], END
    )
    word_keys = np.insert(words.hashes()[ids_by_frequency], END, _END_KEY)
    return {
        "doc_ids": arrays.to_list_array(docs["doc_id"], [0, len(docs)]),
        "training": arrays.to_list_array(docs["training"], [0, len(docs)]),
        "tokens": [len(labels)],
        "labels": arrays.encode_varints(labels, [0, len(labels)]),
        "word_keys": [word_keys.tobytes()],
    }


def _iter_ngram_keys(
    block: pa.RecordBatch | pa.Table, labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the hash keys of the n-grams ending at each token, for n = 1, 2 and so on."""
    keys = word_keys = arrays.flatten(block["word_keys"], np.uint64)[0][labels]
    while True:
        yield keys >> 1
        history = np.roll(np.where(labels == END, _START_KEY, keys), 1)
        keys = arrays.mix64(history * arrays.GOLDEN_GAMMA + word_keys)


def _document_offsets(labels: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(labels == END) + 1)


def _build_count_requests(
    block: pa.RecordBatch, length: int, num_shards: int
) -> Columns:
    """Range-partition a block's sorted distinct keys and their training counts across shards."""
    labels = arrays.decode_varints(block["labels"])
    is_training = block["training"].flatten().to_numpy(zero_copy_only=False)
    keys = next(islice(_iter_ngram_keys(block, labels), length - 1, None))
    # Pack the training flag into the lowest bit so a single sort is enough to group and count.
    packed_keys = np.sort(
        keys << 1 | np.repeat(is_training, np.diff(_document_offsets(labels)))
    )
    run_starts = arrays.run_offsets(packed_keys >> 1)[:-1]
    keys = packed_keys[run_starts] >> 1
    counts = np.add.reduceat(packed_keys & 1, run_starts)
    shard_ids = (keys >> 31) * num_shards >> 32
    shard_offsets = arrays.run_offsets(shard_ids)
    return {
        "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
        "shard": shard_ids[shard_offsets[:-1]],
        "keys": arrays.to_binary_array(keys, shard_offsets),
        "counts": arrays.encode_varints(counts, shard_offsets),
    }


def _build_count_responses(requests: pa.Table) -> Columns:
    """Return the total count of each requested key. The first row also has the shard's totals."""
    keys, request_offsets = arrays.flatten(requests["keys"], np.uint64)
    ngram_ids = pd.factorize(keys)[0]
    totals = np.bincount(ngram_ids, arrays.decode_varints(requests["counts"])).astype(
        np.int64
    )
    is_first_row = np.arange(len(requests)) == 0
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "counts": arrays.encode_varints(totals[ngram_ids], request_offsets),
        "tokens": is_first_row * totals.sum(),
        "distinct": is_first_row * np.count_nonzero(totals),
    }


def _score_block(
    block: pa.Table,
    answers: pa.Table,
    order: int,
    smoothing: Smoothing,
    tokens: int,
    distinct: int,
) -> Columns:
    labels = arrays.decode_varints(block["labels"]).astype(np.int32)
    ngram_stats = []
    for length, keys in enumerate(islice(_iter_ngram_keys(block, labels), order), 1):
        counts = answers.filter(pc.equal(answers["length"], length)).sort_by("shard")[
            "counts"
        ]
        ngram_ids = np.unique(keys, return_inverse=True)[1].astype(np.int32)
        ngram_stats.append(NgramStats(ngram_ids, arrays.decode_varints(counts)))
    unigrams = ngram_stats[0]
    unigram_probs = smoothing.unigram(unigrams.counts, tokens, distinct)
    log_probs = BackoffAutomaton(
        labels, ngram_stats, unigram_probs, smoothing
    ).traverse(labels)
    offsets = _document_offsets(labels)
    return {
        "doc_id": pc.list_flatten(block["doc_ids"]),
        "training": pc.list_flatten(block["training"]),
        "n_tokens": np.diff(offsets),
        "n_known": np.add.reduceat(
            (unigrams.counts > 0)[unigrams.at_token], offsets[:-1], dtype=int
        ),
        "base_score": np.add.reduceat(
            np.log10(unigram_probs)[unigrams.at_token], offsets[:-1]
        ),
        "score": np.add.reduceat(log_probs, offsets[:-1]),
    }
