"""Serialize and parse WARC 1.1 records (ISO 28500) and the chunked HTTP responses they contain (RFC 9112)."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

CRLF = b"\r\n"
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_READ_BYTES = 1 << 24


def record_id(*key_parts: object) -> str:
    """Return a deterministic ID derived from ``key_parts``, so a retried task writes the same ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header.encode(),
        len(block),
        block,
    )


def build_segmented_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record if the block fits in ``segment_bytes``, otherwise a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield build_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield build_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield build_record(continuation_fields, block[start : start + segment_bytes])


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for ``payload`` using chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            RESPONSE_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def parse_response_payload(block: bytes) -> bytes | None:
    """Return the HTTP body without chunk sizes, extensions or trailers, or None if the framing is malformed."""
    header_end = _END_OF_HEAD.search(block)
    if not header_end:
        return None
    offset = header_end.end()
    if not _CHUNKED.search(block, 0, offset):
        return block[offset:]
    chunks = []
    while size_match := _CHUNK_SIZE.match(block, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if not block.startswith(CRLF, end):
            break
        chunks.append(block[size_match.end() : end])
        offset = end + len(CRLF)
    return None


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and content block of each record in an archive streamed in chunks of any size.

    Field names are lowercased. The block is None if the record does not match its Content-Length.
    Parsing resumes at the next WARC version line.
    """
    stream = io.BufferedReader(_ChunkReader(iter(chunks)), 1 << 16)
    for version_line in stream:
        if not version_line.startswith(b"WARC/1."):
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = parse_int64(fields.get("content-length"))
        block = None if length is None else _read(stream, length)
        yield fields, (
            block if block is not None and stream.read(4) == CRLF * 2 else None
        )


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _read(stream: io.BufferedReader, length: int) -> bytes | None:
    """Read exactly ``length`` bytes or return None. Bounded reads avoid over-allocating on a corrupt length."""
    parts = []
    while length > 0 and (part := stream.read(min(length, _READ_BYTES))):
        parts.append(part)
        length -= len(part)
    return None if length else b"".join(parts)


class _ChunkReader(io.RawIOBase):
    """A read-only, file-like adapter over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(len, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if not self._rest:
            self._rest = memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size
