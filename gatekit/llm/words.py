"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from gatekit.llm.arrays import to_binary_array, flatten, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a ragged array of ``ids`` into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary word that is deterministic across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array, separators: bytes = b"") -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace and any extra ASCII ``separators``."""
    content, offsets = flatten(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized_bytes = np.frombuffer(
        content.tobytes().translate(translation_table), np.uint8
    )
    normalized_texts = to_binary_array(normalized_bytes, offsets).view(
        pa.large_string()
    )
    trimmed = pc.ascii_trim_whitespace(normalized_texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Words(
        words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
    )
