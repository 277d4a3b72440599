"""Locate the members of a ZIP or ZIP64 file from its central directory, with a few range reads."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from struct import calcsize, unpack_from

import pyarrow as pa

# Signatures and little-endian layouts of the ZIP records; unused fields are skipped as padding.
_END, _END_LAYOUT = b"PK\x05\x06", "<4s6xHIIH"
_LOCATOR = b"PK\x06\x07"
_LOCATOR_LAYOUT = "<4s4xQ4x"
_END64, _END64_LAYOUT = b"PK\x06\x06", "<4s28xQQQ"
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = "<4s4xHH4xIIIHHH8xI"
_HEADER = b"PK\x03\x04"
_HEADER_LAYOUT = "<4s22xHH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when an archive is inconsistent with its own directory or index."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    checksum: int
    size: int
    header_offset: int

    def data_offset(self, archive: pa.NativeFile) -> int:
        """Return the data offset, using the local header since its length may differ from the directory entry's."""
        header = archive.read_at(calcsize(_HEADER_LAYOUT), self.header_offset)
        return (
            self.header_offset
            + calcsize(_HEADER_LAYOUT)
            + sum(_unpack(header, 0, _HEADER, _HEADER_LAYOUT))
        )

    def read(self, archive: pa.NativeFile) -> bytes:
        """Read and decompress the whole member in memory. Intended for small members, such as an index."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        data = archive.read_at(self.size, self.data_offset(archive))
        content = (
            data if self.method == STORED else zlib.decompress(data, -zlib.MAX_WBITS)
        )
        if zlib.crc32(content) != self.checksum:
            raise CorruptArchiveError(f"{self.name} does not match its checksum")
        return content


def _unpack(data: bytes, offset: int, signature: bytes, layout: str) -> tuple:
    if offset + calcsize(layout) > len(data) or not data.startswith(signature, offset):
        raise CorruptArchiveError(f"the record {signature!r} is missing or cut off")
    return unpack_from(layout, data, offset)[1:]


def _find_end_record(archive: pa.NativeFile) -> tuple[int, tuple]:
    """Return the offset and fields of the end of central directory (EOCD) record.

    The archive comment may contain the same signature, so a record only counts if its comment ends at EOF.
    """
    tail_offset = max(0, archive.size() - calcsize(_END_LAYOUT) - _MAX_COMMENT_BYTES)
    tail = archive.read_at(archive.size() - tail_offset, tail_offset)
    pos = len(tail) - calcsize(_END_LAYOUT) + len(_END)
    while (pos := tail.rfind(_END, 0, max(pos, 0))) >= 0:
        *fields, comment_length = _unpack(tail, pos, _END, _END_LAYOUT)
        if pos + calcsize(_END_LAYOUT) + comment_length == len(tail):
            return tail_offset + pos, tuple(fields)
    raise CorruptArchiveError("there is no end of central directory")


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset, from the ZIP64 record if present."""
    end_offset, fields = _find_end_record(archive)
    locator = archive.read_at(
        calcsize(_LOCATOR_LAYOUT), max(0, end_offset - calcsize(_LOCATOR_LAYOUT))
    )
    if not locator.startswith(_LOCATOR):
        return fields
    (offset,) = _unpack(locator, 0, _LOCATOR, _LOCATOR_LAYOUT)
    return _unpack(
        archive.read_at(calcsize(_END64_LAYOUT), offset), 0, _END64, _END64_LAYOUT
    )


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        field_id, length = unpack_from("<HH", extra)
        content = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(unpack_from(f"<{len(content) // 8}Q", content))
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise CorruptArchiveError("a directory entry lacks its ZIP64 field")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def list_members(archive: pa.NativeFile) -> list[ZipMember]:
    """List the members in directory order.

    Raises :class:`CorruptArchiveError` if the file is truncated, corrupt or encrypted.
    """
    entry_count, size, offset = _locate_central_directory(archive)
    if offset + size > archive.size():
        raise CorruptArchiveError(
            "the central directory lies beyond the end of the file"
        )
    directory = archive.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(entry_count):
        (
            flags,
            method,
            checksum,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _unpack(directory, pos, _ENTRY, _ENTRY_LAYOUT)
        name_offset = pos + calcsize(_ENTRY_LAYOUT)
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, compressed_size, header_offset),
            directory[extra_offset : extra_offset + lengths[1]],
        )
        members.append(
            ZipMember(name, method, checksum, compressed_size, header_offset)
        )
        pos = name_offset + sum(lengths)
    return members
