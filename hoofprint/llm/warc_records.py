"""Parse and serialise individual WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

CRLF = b"\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_NUMBER = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A WARC record with lowercase header field names. `fault` is an error code, or None for a valid record."""

    fields: dict[str, str]
    block: bytes
    fault: str | None = None

    def number(self, field: str) -> int | None:
        value = self.fields.get(field, "")
        return (
            int(value)
            if _NUMBER.fullmatch(value) and -(2**63) <= int(value) < 2**63
            else None
        )

    def contradicts(self, field: str, actual_digest: str) -> bool:
        """Return whether `field` declares a SHA-1 that differs from `actual_digest`. Other algorithms are ignored."""
        declared_digest = _SHA1.fullmatch(self.fields.get(field, ""))
        return bool(declared_digest) and declared_digest[1] != actual_digest


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), CRLF, block, CRLF, CRLF])


class _ChunkStream(io.RawIOBase):
    """A readable stream over consecutive byte chunks of a file."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _read_record(stream: io.BufferedReader) -> list[Record]:
    """Read the record after a version line, appending a `truncated` record if its terminator is incomplete."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r\n")
    remaining_bytes = Record(fields, b"").number("content-length")
    if remaining_bytes is None or remaining_bytes < 0:
        return [Record(fields, b"", "malformed" if line else "truncated")]

    # Read in bounded chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks = []
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, 1 << 24))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    record = Record(fields, b"".join(chunks))
    terminator = stream.read(4)
    if remaining_bytes or not (CRLF * 2).startswith(terminator):
        return [record._replace(fault="truncated")]
    return (
        [record] if terminator == CRLF * 2 else [record, Record({}, b"", "truncated")]
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Parse one uncompressed file. Each run of non-blank data outside a record yields one `malformed` record."""
    stream = io.BufferedReader(_ChunkStream(chunks), 1 << 16)
    resyncing = False
    for line in stream:
        if _VERSION.fullmatch(line):
            records = _read_record(stream)
            resyncing = records[-1].fault is not None
            yield from records
        elif line.strip() and not resyncing:
            resyncing = True
            yield Record({}, b"", "malformed")


def encode_chunked(payload: bytes, chunk_size: int) -> bytes:
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, discarding extensions and trailers. Return None if the framing is invalid."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return None


def extract_payload(record: Record) -> tuple[str | None, bytes | None]:
    """Return the HTTP header and payload of a complete record. For non-HTTP records, the payload is the full block."""
    if not record.fields.get("content-type", "").lower().startswith("application/http"):
        return None, record.block
    header, body = (*_BLANK_LINE.split(record.block, maxsplit=1), b"")[:2]
    is_chunked = _CHUNKED.search(header) and record.fields.get("warc-type") != "revisit"
    return header.decode("latin-1"), decode_chunked(body) if is_chunked else body
