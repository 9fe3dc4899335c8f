"""Read and write WARC 1.1 records in Zstandard-compressed archives.

An archive starts with a skippable frame containing its compression dictionary. Each record is compressed as a
separate frame, which allows random access given only its offset and the dictionary.
"""

from __future__ import annotations

import io
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from struct import Struct
from typing import BinaryIO, NamedTuple

from zstandard import (
    FRAME_HEADER,
    ZstdCompressionDict,
    ZstdCompressor,
    ZstdDecompressor,
)

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = Struct("<II")
_RECORD_END = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


class WarcRecord(NamedTuple):
    """A record's header fields and content block. Fields set to None are omitted when serializing."""

    fields: Mapping[str, object]
    block: bytes

    def __bytes__(self) -> bytes:
        fields = {
            **self.fields,
            "WARC-Block-Digest": compute_digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        return f"WARC/1.1\r\n{header}\r\n".encode() + self.block + _RECORD_END


class ArchiveWriter:
    """Writes compressed records to a stream. The dictionary frame is omitted if the dictionary is empty."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int):
        self._stream = stream
        self._compressor = ZstdCompressor(
            level, ZstdCompressionDict(dictionary), write_checksum=True
        )
        if dictionary:
            stream.write(
                _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )

    def write(self, record: WarcRecord) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        offset = self._stream.tell()
        frame = self._compressor.compress(bytes(record))
        self._stream.write(frame)
        return offset, len(frame)


def read_records(stream: BinaryIO, offset: int | None = None) -> Iterator[WarcRecord]:
    """Yield an archive's records, from the start or from the frame at ``offset``. Field names are lowercased."""
    magic, size = _SKIPPABLE_HEADER.unpack(
        stream.read(_SKIPPABLE_HEADER.size).ljust(_SKIPPABLE_HEADER.size)
    )
    dictionary = stream.read(size) if magic == DICTIONARY_MAGIC else b""
    stream.seek(offset or (stream.tell() if dictionary else 0))
    if dictionary.startswith(FRAME_HEADER):
        dictionary = ZstdDecompressor().decompress(dictionary)
    for frame in _decompress_frames(
        stream, ZstdDecompressor(ZstdCompressionDict(dictionary))
    ):
        buffer = io.BytesIO(frame)
        version = buffer.readline()
        fields = read_header_fields(buffer)
        body = buffer.read()
        block = body.removesuffix(_RECORD_END)
        if not version.startswith(b"WARC/") or fields.get("content-length") != str(
            len(block)
        ):
            raise CorruptArchiveError("a frame does not hold exactly one record")
        verify_digest(block, fields.get("warc-block-digest"))
        yield WarcRecord(fields, block)


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse WARC or HTTP headers up to the first blank line into a dict keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def compute_digest(content: bytes) -> str:
    return format_digest(sha1(content).digest())


def format_digest(digest: bytes) -> str:
    return "sha1:" + b32encode(digest).decode()


def verify_digest(content: bytes, expected: str | None) -> None:
    if (
        expected
        and expected.startswith("sha1:")
        and expected != compute_digest(content)
    ):
        raise CorruptArchiveError(f"a record does not match its digest {expected}")


def _decompress_frames(
    stream: BinaryIO, decompressor: ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or stream.read(1 << 16):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := stream.read(1 << 16)):
                raise CorruptArchiveError("the archive is cut short")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        if content := b"".join(chunks):
            yield content
