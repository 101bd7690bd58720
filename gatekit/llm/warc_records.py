"""Encode and parse WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


@dataclass(frozen=True)
class Record:
    """A record or parse error at byte ``offset`` of an archive. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the digest of ``content`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def digest_hex(digest: str) -> str:
    """Convert the base32 or base16 value of a labelled digest to lowercase hex."""
    algorithm, _, value = digest.partition(":")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return bytes.fromhex(value).hex()
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting null headers."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{key}: {value}"
        for key, value in {**headers, **block_headers}.items()
        if value is not None
    )
    header_text = "\r\n".join(["WARC/1.1", *lines])
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def read_records(archive: io.BufferedReader) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A record that fails digest verification has ``error`` set. Each contiguous range of malformed
    bytes yields a single error record, and reading resumes at the next gzip member.
    """
    in_corrupt_range = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        try:
            headers, block = _parse_record(_inflate_member(archive))
        except (ValueError, zlib.error) as error:
            if not in_corrupt_range:
                yield Record(offset, error=str(error))
            in_corrupt_range = True
            _seek_member(archive, offset + 1)
        else:
            in_corrupt_range = False
            yield _verify_record(offset, headers, block)


def _inflate_member(archive: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in bounded chunks, leaving the file position just after it."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or archive.read(_READ_BYTES)
        if not compressed:
            raise ValueError("The archive ends within a record")
        yield decompressor.decompress(compressed, _INFLATE_BYTES)
    archive.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers and content block, validating Content-Length."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if _BLANK_LINE in content or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            break
    raw_header, separator, content = content.partition(_BLANK_LINE)
    if not separator or not raw_header.startswith(_VERSION_PREFIX):
        raise ValueError("The member does not start with a WARC header")
    lines = _FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("The record has no Content-Length")
    length = int(headers["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_BLANK_LINE):
            break
    if content[length:] != _BLANK_LINE:
        raise ValueError("The record does not end where its Content-Length says")
    return headers, bytes(memoryview(content)[:length])


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    payload = block
    if headers.get("warc-type") == "revisit":
        payload = None
    elif headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    for part, content in (("block", block), ("payload", payload)):
        digest = headers.get(f"warc-{part}-digest")
        if digest and not _digest_matches(digest, content):
            return Record(offset, headers, payload, f"The {part} digest is wrong")
    return Record(offset, headers, payload)


def _digest_matches(digest: str, content: bytes | None) -> bool:
    """Return whether a labelled digest is well formed and matches ``content``, if provided."""
    try:
        expected = digest_hex(digest)
        algorithm = digest.partition(":")[0]
        return (
            content is None or hashlib.new(algorithm, content).hexdigest() == expected
        )
    except (TypeError, ValueError):
        return False


def _seek_member(archive: BinaryIO, position: int) -> None:
    """Seek to the first gzip magic number at or after ``position``, or to EOF if there is none."""
    while True:
        archive.seek(position)
        window = archive.read(_READ_BYTES)
        if _GZIP_MAGIC in window:
            archive.seek(position + window.index(_GZIP_MAGIC))
            return
        if len(window) < _READ_BYTES:
            return
        position += _READ_BYTES - len(_GZIP_MAGIC) + 1
