"""Hash the records of a plain or per-record gzipped WARC file, tolerating any corruption.

Declared lengths and compressed streams are unreliable in a corrupt file, so neither is used to find
record boundaries. Instead, a record extends from one record-start signature to the next. Detection
is local, so any byte range can be scanned independently, the scan resynchronises immediately after
a corrupt region, and every stored byte belongs to exactly one record.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_RECORD_END = b"\r\n\r\n"
_TARGET_URI_PATTERN = re.compile(
    rb"\r\nWARC-Target-URI:[ \t]*<?([^\r\n>]*)>?\r\n", re.IGNORECASE
)
_HEAD_BYTES = 2048
_BLOCK_BYTES = 4 * 1024**2


class WarcRecord(NamedTuple):
    """The byte range and SHA-256 of a record as stored, and its target URI if readable."""

    offset: int
    length: int
    digest: bytes
    target_uri: str | None


def _decompress_head(member: bytes) -> bytes:
    """Decompress the start of a gzip member, or only its first line if what follows is corrupt."""
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    head = b""
    try:
        head = decompressor.decompress(member, len("WARC/1.1\r\n"))
        return head + decompressor.decompress(decompressor.unconsumed_tail, _HEAD_BYTES)
    except zlib.error:
        return head


def _find_record_starts(
    window: bytes, first: int, last: int
) -> list[tuple[int, bytes]]:
    """Return the position and uncompressed head of each record starting in ``[first, last)``."""
    record_starts = []
    for pos in (match.start() for match in _GZIP_MAGIC.finditer(window, first)):
        head = _decompress_head(window[pos : pos + _HEAD_BYTES])
        if pos < last and _VERSION_PATTERN.match(head):
            record_starts.append((pos, head))
    for pos in (match.start() for match in _VERSION_PATTERN.finditer(window, first)):
        if pos < last and (pos == 0 or window.endswith(_RECORD_END, 0, pos)):
            record_starts.append((pos, window[pos : pos + _HEAD_BYTES]))
    return sorted(record_starts)


def _parse_target_uri(head: bytes) -> str | None:
    match = _TARGET_URI_PATTERN.search(head.partition(_RECORD_END)[0] + b"\r\n")
    return match[1].decode(errors="replace") if match else None


def _iter_fragments(
    stream: BinaryIO, start: int
) -> Iterator[tuple[int, bytes | None, bytes]]:
    """Read the stream from ``start`` in blocks, splitting each block at record boundaries.

    Yields ``(offset, head, content)``, where ``head`` is None unless the fragment starts a record.
    """
    while True:
        first = min(start, len(_RECORD_END))
        stream.seek(start - first)
        window = stream.read(first + _BLOCK_BYTES + _HEAD_BYTES)
        last = min(len(window), first + _BLOCK_BYTES)
        if last <= first:
            return
        heads = {first: None if start else b""} | dict(
            _find_record_starts(window, first, last)
        )
        for (pos, head), next_pos in zip(heads.items(), [*list(heads)[1:], last]):
            yield start + pos - first, head, window[pos:next_pos]
        start += last - first


def iter_hashed_records(
    stream: BinaryIO, start: int, stop: int
) -> Iterator[WarcRecord]:
    """Yield the records starting in ``[start, stop)``, hashing incrementally to bound memory."""
    record_start = None
    hasher = hashlib.sha256()
    uri = None
    end = start
    for offset, head, content in _iter_fragments(stream, start):
        if offset >= stop and (head is not None or record_start is None):
            break
        if head is not None:
            if record_start is not None:
                yield WarcRecord(
                    record_start, offset - record_start, hasher.digest(), uri
                )
            record_start = offset
            hasher = hashlib.sha256()
            uri = _parse_target_uri(head)
        hasher.update(content)
        end = offset + len(content)
    if record_start is not None:
        yield WarcRecord(record_start, end - record_start, hasher.digest(), uri)
