"""Serialize and parse individual WARC 1.1 records and the HTTP messages they contain."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Magic bytes at the start of every WARC 1.0 and 1.1 record.
MAGIC = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block and any parse error."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


def format_header(start_line: str, fields: dict[str, object]) -> bytes:
    """Serialize the start line, all fields that are not None, and the terminating blank line."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    text = header.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_CONTINUATION.sub(" ", text)
    parts = [line.partition(":") for line in text.split("\n")[1:]]
    return {name.lower(): value.strip() for name, _, value in parts}


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(value) if value else None
    except ValueError:
        return None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, setting ``Content-Length`` to the size of its block."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def scan_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Yield the records of one archive from a stream of arbitrarily sized byte chunks.

    Blocks are read by their declared length, so they may contain any bytes, even nested records.
    """
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while (start := buffer.find(MAGIC)) >= 0 and (
            end := buffer.find(_BLANK_LINE, start)
        ) >= 0:
            fields = parse_fields(buffer[start:end])
            block_start = end + len(_BLANK_LINE)
            length = parse_int64(fields.get("content-length"))
            if length is None or length < 0:
                yield Record(fields, b"", "no content length")
                del buffer[:block_start]
            elif block_start + length <= len(buffer):
                yield Record(fields, bytes(buffer[block_start : block_start + length]))
                del buffer[: block_start + length]
            else:
                break
    if (start := buffer.find(MAGIC)) >= 0:
        header, _, block = bytes(buffer[start:]).partition(_BLANK_LINE)
        yield Record(parse_fields(header), block, "truncated record")


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, dropping extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None


def http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the chunks are malformed.

    A content encoding such as gzip is part of the payload and is not decoded.
    """
    header, *body = _HEADER_END.split(message, maxsplit=1)
    if parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked"):
        return decode_chunked(b"".join(body))
    return b"".join(body)
