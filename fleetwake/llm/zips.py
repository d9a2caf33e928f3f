"""Read a ZIP file's central directory and individual members using range reads. Layouts follow PKWARE's APPNOTE."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from fleetwake.llm.storage import read_exactly

STORED, DEFLATED = 0, 8
GZIP_STREAM, RAW_STREAM = 31, -15

_CHUNK_BYTES = 4 << 20
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class _RecordLayout(NamedTuple):
    """The signature and ``struct`` format of a ZIP record type. Unused fields are skipped as pad bytes."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def is_at(self, data: bytes, offset: int) -> bool:
        return 0 <= offset <= len(data) - self.size and data.startswith(
            self.signature, offset
        )

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not self.is_at(data, offset):
            raise ValueError(
                f"damaged ZIP file: no record {self.signature!r} where one should be"
            )
        return struct.unpack_from(self.fields, data, offset)


_EOCD = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


class ZipMember(NamedTuple):
    """A file in a ZIP archive. Its data starts at ``position`` and is ``stored_size`` bytes long."""

    name: str
    method: int
    position: int
    stored_size: int
    size: int
    crc32: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Raise ValueError if the file is corrupt or encrypted."""
    num_entries, size, position = _find_directory(file)
    directory = read_exactly(file, position, size)
    offset = 0
    for _ in range(num_entries):
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_pos,
        ) = _DIRECTORY_ENTRY.read(directory, offset)
        offset += _DIRECTORY_ENTRY.size
        name = directory[offset : offset + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[offset + name_len : offset + name_len + extra_len]
        size, stored_size, header_pos = _resolve_zip64_values(
            [size, stored_size, header_pos], extra
        )
        # The local header repeats the name, and its extra fields may differ from those in the central directory.
        name_and_extra_len = sum(
            _LOCAL_HEADER.read(read_exactly(file, header_pos, _LOCAL_HEADER.size))
        )
        yield ZipMember(
            name,
            method,
            header_pos + _LOCAL_HEADER.size + name_and_extra_len,
            stored_size,
            size,
            crc32,
        )
        offset += name_len + extra_len + comment_len


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's content in chunks of bounded size, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} has the unknown compression method {member.method}"
        )
    end = member.position + member.stored_size
    chunks = (
        read_exactly(file, start, min(_CHUNK_BYTES, end - start))
        for start in range(member.position, end, _CHUNK_BYTES)
    )
    crc32 = 0
    for chunk in chunks if member.method == STORED else inflate(chunks, RAW_STREAM):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"member {member.name} does not match its checksum")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("compressed data breaks off")


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and position."""
    tail_len = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_exactly(file, file.size() - tail_len, tail_len)
    offset = tail_len
    # The archive comment may also contain the signature, but only the real EOCD record's comment ends exactly at EOF.
    while not (
        _EOCD.is_at(tail, offset)
        and offset + _EOCD.size + _EOCD.read(tail, offset)[3] == tail_len
    ):
        if (offset := tail.rfind(_EOCD.signature, 0, offset)) < 0:
            raise ValueError("not a ZIP file, or one that is cut short")
    if not _ZIP64_LOCATOR.is_at(tail, offset - _ZIP64_LOCATOR.size):
        return _EOCD.read(tail, offset)[:3]
    (position,) = _ZIP64_LOCATOR.read(tail, offset - _ZIP64_LOCATOR.size)
    return _ZIP64_EOCD.read(read_exactly(file, position, _ZIP64_EOCD.size))


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels:
        if len(extra) < 4 + 8 * num_sentinels:
            raise ValueError("damaged ZIP file: a member lacks its ZIP64 sizes")
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{num_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
