"""Extract per-line character, word and repetition features for a quality model."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gatekit.llm.arrays import (
    GOLDEN_GAMMA,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from gatekit.llm.words import split_words

# Byte-level character classes. The fraction of a line in each class is a feature.
_CHAR_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "pause": b".,;:",
    "exclamation": b"!?",
    "enclosure": b"\"'()-",
    "divider": b"|/\\<>[]{}",
    "symbol": b"#$%&*+=@^_`~",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values(), 1):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _number

_SPECIAL_CHAR_CLASSES = [
    list(_CHAR_CLASSES).index(name) for name in ("exclamation", "divider", "symbol")
]
_SHORT_WORD, _LONG_WORD = 3, 20
_HALF_SATURATION_LENGTH = 300
# Long texts naturally repeat words, so repetition is measured in windows of this many words.
_REPETITION_WORDS = 100

_EVIDENCE = len(_CHAR_CLASSES)
FEATURE_COUNT = len(_CHAR_CLASSES) + 9


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts, stored as a ragged array."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on line feeds and compute features for each non-blank line.

    Line numbers are zero-based, and lengths are measured in code points after trimming.
    """
    split_texts = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(split_texts).to_numpy())
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    nonblank = np.flatnonzero(lengths)
    doc_indices = offsets_to_row_indices(offsets)[nonblank]
    features = np.empty((len(nonblank), FEATURE_COUNT), np.float32)
    if len(nonblank):
        features[:] = _compute_features(
            lines.take(nonblank), lengths[nonblank], doc_indices
        )
    return LineFeatures(
        np.searchsorted(nonblank, offsets),
        nonblank - offsets[doc_indices],
        lengths[nonblank],
        features,
    )


def with_neighbours(
    features: np.ndarray, offsets: np.ndarray, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Concatenate each line's standardised features with those of the previous and next lines.

    At document boundaries, the line's own features replace the missing neighbour. Ratios over a few
    words are noisy, so a short line's features and its trailing bias term are shrunk towards zero.
    """
    length_weight = features[:, [_EVIDENCE]]
    features = (features - mean) / scale * length_weight
    line_indices = np.arange(len(features))
    doc_indices = offsets_to_row_indices(offsets)
    prev_indices = np.maximum(line_indices - 1, offsets[doc_indices])
    next_indices = np.minimum(line_indices + 1, offsets[doc_indices + 1] - 1)
    return np.hstack(
        [features, features[prev_indices], features[next_indices], length_weight]
    )


def _compute_features(
    lines: pa.Array, lengths: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    line_bytes, offsets = flatten(lines)
    num_classes = len(_CHAR_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(lines)) * num_classes, np.diff(offsets))
        + _BYTE_TO_CHAR_CLASS[line_bytes]
    )
    class_counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]

    words = split_words(lines)
    word_counts = np.diff(words.offsets)
    line_indices = offsets_to_row_indices(words.offsets)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    word_ids = words.ids.astype(np.uint64)
    trigram_keys = (
        np.roll(word_ids, 2) * GOLDEN_GAMMA + np.roll(word_ids, 1)
    ) * GOLDEN_GAMMA + word_ids
    positions = (
        np.arange(len(word_ids))
        - words.offsets[np.searchsorted(doc_indices, doc_indices)][line_indices]
    )
    window_starts = np.arange(len(word_ids)) - positions % _REPETITION_WORDS
    # Ignore the first two trigrams of each document, as they include words from the previous one.
    is_valid_trigram = positions >= 2

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.offsets[:-1], dtype=np.int64) / word_counts

    return np.column_stack(
        [
            np.sqrt(class_counts / lengths[:, None]),
            lengths / (lengths + _HALF_SATURATION_LENGTH),
            np.log(lengths / word_counts),
            np.sqrt(class_counts[:, _SPECIAL_CHAR_CLASSES].sum(axis=1) / lengths),
            compute_word_ratio(is_valid_trigram & (word_ids == np.roll(word_ids, 1))),
            compute_word_ratio(word_lengths <= _SHORT_WORD),
            compute_word_ratio(word_lengths >= _LONG_WORD),
            compute_word_ratio(_is_duplicate_in_scope(word_ids, window_starts)),
            compute_word_ratio(
                _is_duplicate_in_scope(
                    trigram_keys, np.where(is_valid_trigram, window_starts, -1)
                )
                & is_valid_trigram
            ),
            _is_duplicate_in_scope(
                lines.dictionary_encode().indices.to_numpy(), doc_indices
            ),
        ]
    )


def _is_duplicate_in_scope(values: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    return pd.Index(
        mix64(values.astype(np.uint64)) + scope_ids.astype(np.uint64)
    ).duplicated()
