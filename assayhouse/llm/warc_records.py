"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record has invalid compression, framing or digest."""


@dataclass(frozen=True)
class Record:
    """A WARC record read at byte ``offset`` of its archive. Header names are lowercased.

    ``payload`` is the content block without any HTTP headers. A corrupt record has an ``error`` and no payload.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int = 6
) -> bytes:
    """Encode a record as a gzip member, omitting null headers and adding the content length and block digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compression_level, mtime=0
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time and verifying every digest.

    Corruption is reported as a record with ``error`` set, and reading resumes at the next valid gzip member.
    """
    is_recovering = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        member = io.BufferedReader(_GzipMember(archive))
        try:
            while member.peek(1):
                yield _read_record(member, offset)
                is_recovering = False
        except (CorruptRecordError, zlib.error) as exc:
            if not is_recovering:
                yield Record(offset, error=str(exc))
            is_recovering = True
            _seek_next_member(archive, offset + 1)


class _GzipMember(io.RawIOBase):
    """Decompresses the gzip member at the current position. At EOF, the archive is left at the next member."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise CorruptRecordError("the archive ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_record(member: io.BufferedReader, offset: int) -> Record:
    headers = _read_headers(member)
    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("no valid Content-Length")
    chunks = []
    remaining = int(headers["content-length"])
    while remaining and (chunk := member.read(min(remaining, 64 * _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if member.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the block does not end where Content-Length says")
    # Peek past the record to make zlib verify the gzip member's checksum.
    member.peek(1)

    block = payload = b"".join(chunks)
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    content_to_verify = {"warc-block-digest": block}
    # Skip the payload digest of revisit, truncated and segmented records: it covers bytes not stored in them.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        content_to_verify["warc-payload-digest"] = payload
    for name, content in content_to_verify.items():
        if name in headers and not _digest_matches(content, headers[name]):
            return Record(offset, headers, error=f"{name} does not match")
    return Record(offset, headers, payload)


def _read_headers(member: io.BufferedReader) -> dict[str, str]:
    if not member.readline(_READ_BYTES).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers = {}
    name = None
    remaining = _MAX_HEADER_BYTES
    while (line := member.readline(remaining)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise CorruptRecordError("the header does not end")
        remaining = remaining - len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip(" \t\r\n")
    return headers


def _digest_matches(content: bytes, expected_digest: str) -> bool:
    """Return whether ``content`` matches an ``algorithm:value`` digest encoded as hex or Base32."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _seek_next_member(archive: BinaryIO, position: int) -> None:
    archive.seek(position)
    while len(window := archive.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            archive.seek(magic_index - len(window), io.SEEK_CUR)
            return
        archive.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)
