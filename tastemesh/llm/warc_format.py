"""Serialize and parse WARC 1.1 records and Zstandard-compressed archives, following the IIPC specifications."""

import io
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# Magic numbers of skippable frames: the one reserved for the dictionary, and one that readers ignore.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50
FRAME_HEADER, FRAME_HEADER_BYTES = "<II", 8
PADDING_FRAME_HEADER = struct.pack(FRAME_HEADER, PADDING_MAGIC, 1)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"
BLANK_LINE = b"\r\n\r\n"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping | None,
) -> bytes:
    """Build a response record, or a revisit if `original` gives the `page_id` and `url` of a page with the same payload."""
    digest = _digest(payload)
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + BLANK_LINE


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(FRAME_HEADER, DICTIONARY_MAGIC, len(content)) + content


def iter_archive_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise if the archive is corrupt."""
    stream = io.BufferedReader(_open_decompressed_stream(archive))
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record was expected, not {version[:40]!r}.")
        lines = (
            line.decode().partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short.")
        yield fields, block


def iter_frame_bounds(archive: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of every frame, including skippable ones, from the headers without decompressing."""
    start = 0
    while start < len(archive):
        magic, size = struct.unpack(
            FRAME_HEADER,
            archive[start : start + FRAME_HEADER_BYTES].ljust(FRAME_HEADER_BYTES),
        )
        if magic >> 4 == PADDING_MAGIC >> 4:
            end = start + FRAME_HEADER_BYTES + size
        else:
            frame = memoryview(archive)[start:]
            end = start + zstandard.frame_header_size(frame)
            is_last = False
            while not is_last and end <= len(archive):
                header = int.from_bytes(archive[end : end + 3], "little")
                is_last = header & 1
                is_rle_block = header >> 1 & 3 == 1
                end += 3 + (1 if is_rle_block else header >> 3)
            end += 4 * zstandard.get_frame_parameters(frame).has_checksum
        if end > len(archive):
            raise ValueError("The archive is cut short.")
        yield start, end
        start = end


def _open_decompressed_stream(archive: bytes) -> io.RawIOBase:
    # Validate all frame bounds first, because the decompressor treats a truncated final frame as EOF.
    (_, first_end), *_ = iter_frame_bounds(archive)
    dictionary = None
    if struct.unpack_from(FRAME_HEADER, archive)[0] == DICTIONARY_MAGIC:
        content = archive[FRAME_HEADER_BYTES:first_end]
        is_compressed = content.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content) if is_compressed else content
        )
    return zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or DEFAULT_URL
    )
