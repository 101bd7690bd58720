"""A byte-level BPE tokenizer that encodes text in chunks and re-encodes the chunk boundaries."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from gatekit.llm.arrays import to_binary_array, flatten, lengths_to_offsets

# The byte-level BPE pre-tokenization pattern, without the rule that attaches the last of
# several spaces to the next word; see ByteBpe._before_last_space.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Unicode whitespace, excluding the four extra separators that str.isspace accepts.
_WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
_WHITESPACE_BYTES = tuple(map(str.encode, _WHITESPACE))


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer whose vocabulary maps ordinary token bytes and special token text to ids."""

    ordinary: Mapping[bytes, int]
    special: Mapping[str, int]

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Load a ``tokenizers`` file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        # The file format maps non-printable bytes to code points starting at 256.
        unprintable = (
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        )
        unicode_to_byte = dict(enumerate(unprintable, 256))
        ordinary = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special
        }
        return cls(ordinary, special)

    def encode(self, text: bytes) -> bytes:
        """Encode standalone UTF-8 text as packed 32-bit token ids."""
        return b"".join(
            self._engine.encode_to_numpy(
                part, allowed_special="all", disallowed_special=()
            )
            for part in self._before_last_space.split(text.decode())
        )

    def join(self, text: bytes, chunks: Iterable[tuple[int, bytes]]) -> array:
        """Merge ``(byte offset, token ids)`` chunks into the token ids of the full text.

        Chunks are encoded without context, so tokens near a boundary may be wrong. A window around
        each boundary is expanded one token at a time and then re-encoded. Expansion stops at safe
        split points, where the chunk encodings are guaranteed to match that of the full text.
        """
        ids, boundaries = array("i"), []
        for byte_offset, chunk_ids in chunks:
            boundaries.append((len(ids), byte_offset))
            ids.frombytes(chunk_ids)
        token_lengths = self._lengths
        merged_ids = array("i")
        num_consumed = 0
        for token_start, byte_start in boundaries:
            if token_start <= num_consumed:
                continue
            token_end, byte_end = token_start, byte_start
            while not _is_safe_split_point(text, byte_start):
                token_start -= 1
                byte_start -= token_lengths[ids[token_start]]
            while not _is_safe_split_point(text, byte_end):
                byte_end += token_lengths[ids[token_end]]
                token_end += 1
            if byte_start < byte_end:
                merged_ids += ids[num_consumed:token_start]
                merged_ids.frombytes(self.encode(text[byte_start:byte_end]))
                num_consumed = token_end
        return merged_ids + ids[num_consumed:]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        token_bytes, byte_offsets = flatten(self._tokens.take(ids))
        row_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = to_binary_array(token_bytes, byte_offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def __reduce__(self):
        return type(self), (self.ordinary, self.special)

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ordinary,
            special_tokens=self.special,
        )

    @cached_property
    def _before_last_space(self) -> re.Pattern[str]:
        """Split pattern that avoids a tiktoken lookahead, which fails on very long whitespace."""
        not_special = "".join(f"(?!{re.escape(text)})" for text in self.special)
        return re.compile(
            f"(?<=[{_WHITESPACE}])(?=[{_WHITESPACE}]{not_special}[^{_WHITESPACE}])"
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty token for unknown ids."""
        id_to_token = {token_id: token for token, token_id in self.ordinary.items()}
        id_to_token |= {
            token_id: text.encode() for text, token_id in self.special.items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
        ]
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _lengths(self) -> list[int]:
        return pc.binary_length(self._tokens).to_pylist()


def _is_safe_split_point(text: bytes, position: int) -> bool:
    """Check for a guaranteed pre-token boundary: a text edge or the start of a whitespace run."""
    if position in (0, len(text)):
        return True
    return text[position] in b" \t\r\n" and not text.endswith(
        _WHITESPACE_BYTES, 0, position
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    unsupported_features = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        ),
        any(
            a >= b
            for a, b in pairwise(model["vocab"]["".join(pair)] for pair in merges)
        ),
        any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        ),
    )
    return not any(unsupported_features)
