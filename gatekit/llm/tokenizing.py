"""BPE tokenization that encodes passages repeated across documents only once.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same chunk
boundaries wherever it occurs. Spark counts all chunks in the corpus. The repeated chunks that save
the most work are encoded once into a bounded lookup table that every worker loads. Each task
encodes the remaining chunks locally with an LRU cache. Texts are never shuffled, and tokens at
chunk boundaries are corrected, so the ids exactly match those from encoding the whole text.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gatekit.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    iter_batch_slices,
    flatten,
    mix64,
    lengths_to_offsets,
)
from gatekit.llm.byte_bpe import ByteBpe
from gatekit.llm.documents import sanitize_text
from gatekit.llm.tasks import (
    SLICE_BYTES,
    Columns,
    locate,
    map_column,
    map_partitions,
    map_slices,
    stored,
)
from gatekit.sources.files import path_from_uri

# Gear hash table: each step doubles the hash and adds the byte's entry, so 16 bits span 16 bytes.
_GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)
_MEAN_CHUNK, _SHORTEST_CHUNK = 256, 32
# Longer chunks are rare. Not caching them bounds worker memory usage.
_MAX_CACHED_CHUNK_BYTES = 1024
_CHUNK_CACHE_SIZE = 2**14


def encode_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    max_shared_chunks: int = 2**15,
    decoded: bool = False,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each ``text``, matching the ``tokenizers`` library.

    No special tokens are added, but those that appear literally in a text get their ids. At most
    ``max_shared_chunks`` chunks of up to 1 KiB are shared; this limit affects only performance.
    ``reused_bytes`` is the number of bytes of each text that they cover. If ``decoded`` is set, the
    ids are also decoded into a column of that name.

    A null text has no tokens. Null ``doc_id`` values and duplicate rows are preserved.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", sanitize_text())
    vocabulary = sc.broadcast(tokenizer)
    chunk_files = (
        _encode_shared_chunks(texts, vocabulary, max_shared_chunks).inputFiles()
        if max_shared_chunks
        else ()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _ChunkEncoder(vocabulary.value, _load_shared_chunks(*chunk_files))
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES):
                ids, reused_bytes = encoder.encode(batch["text"][row_slice])
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": ids,
                    "reused_bytes": reused_bytes,
                }
                yield (
                    columns | {"decoded": vocabulary.value.decode(ids)}
                    if decoded
                    else columns
                )

    schema = "doc_id long, ids array<int>, reused_bytes long"
    return map_partitions(
        texts, encode_partition, f"{schema}, decoded string" if decoded else schema
    )


def decode_ids(ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode arrays of token ids to text, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    vocabulary = SparkSession.active().sparkContext.broadcast(tokenizer)
    return map_column(ids, lambda id_lists: vocabulary.value.decode(id_lists), "string")


def split_into_chunks(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each text as UTF-8 bytes with its chunk boundaries, which never split a character."""
    content, offsets = flatten(texts)
    rolling_hash = _GEAR[content]
    for width in (1, 2, 4, 8):
        rolling_hash[width:] += rolling_hash[:-width] << width
    cuts = np.flatnonzero(rolling_hash < 2**16 // _MEAN_CHUNK)
    cuts = cuts[
        cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1] >= _SHORTEST_CHUNK
    ]
    cuts = cuts[
        (np.diff(cuts, prepend=0) >= _SHORTEST_CHUNK) & (content[cuts] & 0xC0 != 0x80)
    ]
    cut_ranges = pairwise(np.searchsorted(cuts, offsets).tolist())
    for (start, end), (first, last) in zip(pairwise(offsets.tolist()), cut_ranges):
        yield content[start:end].tobytes(), [
            0,
            *(cuts[first:last] - start).tolist(),
            end - start,
        ]


class _ChunkEncoder:
    """Per-task text encoder that reuses token ids from the shared chunk table and an LRU cache."""

    def __init__(self, tokenizer: ByteBpe, shared_chunks: dict[bytes, bytes]):
        self._tokenizer = tokenizer
        self._shared = shared_chunks
        self._encode_chunk = lru_cache(_CHUNK_CACHE_SIZE)(tokenizer.encode)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, list[int]]:
        encoded, reused_bytes = [], []
        for text, boundaries in split_into_chunks(texts):
            chunks = [text[start:end] for start, end in pairwise(boundaries)]
            encoded.append(
                self._tokenizer.join(text, zip(boundaries, map(self._ids_of, chunks)))
            )
            reused_bytes.append(
                sum(len(chunk) for chunk in chunks if chunk in self._shared)
            )
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return (
            to_list_array(ids, lengths_to_offsets(list(map(len, encoded)))),
            reused_bytes,
        )

    def _ids_of(self, chunk: bytes) -> bytes:
        if len(chunk) > _MAX_CACHED_CHUNK_BYTES:
            return self._tokenizer.encode(chunk)
        return self._shared.get(chunk) or self._encode_chunk(chunk)


def _list_chunks(docs: pa.RecordBatch) -> Columns:
    chunks = [
        (row_index, xxh3_64_intdigest(text[start:end]) >> 1, end - start)
        for row_index, (text, boundaries) in enumerate(split_into_chunks(docs["text"]))
        for start, end in pairwise(boundaries)
        if 0 < end - start <= _MAX_CACHED_CHUNK_BYTES
    ]
    row_indices, hashes, lengths = np.array(chunks, np.int64).reshape(-1, 3).T
    return {
        "holder": docs["holder"].take(row_indices),
        "hash": hashes,
        "length": lengths,
    }


def _encode_shared_chunks(
    texts: DataFrame, vocabulary: Broadcast, limit: int
) -> DataFrame:
    """Materialize ``chunk`` and ``ids`` for the top ``limit`` chunks by bytes saved through reuse."""
    texts = texts.select(F.xxhash64("doc_id", "text").alias("holder"), "text")
    chunk_groups = map_slices(
        texts, _list_chunks, "holder long, hash long, length int"
    ).groupBy("hash")
    bytes_saved = (F.sum("length") - F.max("length")).alias("saving")
    duplicates = chunk_groups.agg(bytes_saved, F.min("holder").alias("holder")).where(
        "saving > 0"
    )
    top_chunks = _top_chunks_by_savings(stored(duplicates, "shared-chunks"), limit)
    hashes_by_doc = F.broadcast(
        top_chunks.groupBy("holder").agg(F.collect_list("hash").alias("hashes"))
    )

    def encode_chunks(docs: pa.RecordBatch) -> Columns:
        selected = set()
        for (text, boundaries), hashes in zip(
            split_into_chunks(docs["text"]), docs["hashes"].to_pylist()
        ):
            chunks = (text[start:end] for start, end in pairwise(boundaries))
            chunks_by_hash = {xxh3_64_intdigest(chunk) >> 1: chunk for chunk in chunks}
            selected.update(
                chunks_by_hash[key] for key in hashes if key in chunks_by_hash
            )
        return {
            "chunk": list(selected),
            "ids": list(map(vocabulary.value.encode, selected)),
        }

    encoded = map_slices(
        texts.join(hashes_by_doc, "holder"), encode_chunks, "chunk binary, ids binary"
    )
    return stored(encoded.distinct(), "encoded-chunks")


@lru_cache(maxsize=1)
def _load_shared_chunks(*uris: str) -> dict[bytes, bytes]:
    """Load the lookup table from chunk bytes to token ids, once per worker."""
    ids_by_chunk = {}
    for file_system, path in map(locate, map(path_from_uri, uris)):
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(1024, use_threads=False):
                ids_by_chunk.update(
                    zip(batch["chunk"].to_pylist(), batch["ids"].to_pylist())
                )
    return ids_by_chunk


def _top_chunks_by_savings(chunks: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` chunks by bytes saved.

    A histogram prefilters the candidates so that few rows reach the final single-task sort.
    """
    bucket = F.floor(F.log2("saving") * 8).alias("grade")
    min_bucket, cumulative_count = 0, 0
    for min_bucket, count in sorted(
        chunks.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count >= limit:
            break
    return (
        chunks.where(bucket >= min_bucket)
        .orderBy(F.desc("saving"), "hash")
        .limit(limit)
    )
