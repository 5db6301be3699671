"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of the ZIP records. Unused fields are skipped.
_EOCD_RECORD = (b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = (b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD_RECORD = (b"PK\x06\x06", "<32xQQQ")
_CENTRAL_DIRECTORY_ENTRY = (b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = (b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG = 0x0001
_MAX_COMMENT_BYTES = 0xFFFF

_BLOCK_BYTES = 1024 * 1024


class ZipMember(NamedTuple):
    """A file in the archive, whose stored or compressed bytes begin at ``start``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory. Raises ValueError if it is corrupt."""
    num_entries, size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    members = []
    for _ in range(num_entries):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = _unpack_record(_CENTRAL_DIRECTORY_ENTRY, directory, position)
        name_offset = position + _record_size(_CENTRAL_DIRECTORY_ENTRY)
        extra_offset = name_offset + field_sizes[0]
        name = directory[name_offset:extra_offset].decode(errors="replace")
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The member {name} is encrypted")
        extra = directory[extra_offset : extra_offset + field_sizes[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header has its own name and extra fields, whose sizes may differ.
        local_field_sizes = _unpack_record(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        start = header_offset + _record_size(_LOCAL_HEADER) + sum(local_field_sizes)
        members.append(ZipMember(name, method, start, compressed_size))
        position = name_offset + sum(field_sizes)
    return members


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's decompressed content in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"The member {member.name} has an unknown compression method")
    decompress = (
        bytes
        if member.method == STORED
        else zlib.decompressobj(-zlib.MAX_WBITS).decompress
    )
    for offset in range(0, member.size, _BLOCK_BYTES):
        yield decompress(
            file.read_at(min(_BLOCK_BYTES, member.size - offset), member.start + offset)
        )


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_EOCD_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose
    # comment ends exactly at EOF.
    search_end = max(len(tail) - _record_size(_EOCD_RECORD) + len(_EOCD_RECORD[0]), 0)
    while (eocd_offset := tail.rfind(_EOCD_RECORD[0], 0, search_end)) >= 0:
        *directory_info, comment_size = _unpack_record(_EOCD_RECORD, tail, eocd_offset)
        if eocd_offset + _record_size(_EOCD_RECORD) + comment_size == len(tail):
            break
        search_end = eocd_offset
    else:
        raise ValueError("The file has no ZIP directory")
    locator_offset = eocd_offset - _record_size(_ZIP64_LOCATOR)
    if locator_offset >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_offset):
        (zip64_eocd_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_offset)
        return _unpack_record(
            _ZIP64_EOCD_RECORD,
            file.read_at(_record_size(_ZIP64_EOCD_RECORD), zip64_eocd_offset),
        )
    return tuple(directory_info)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    num_overflowed = values.count(_ZIP64_SENTINEL)
    while num_overflowed and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if (
            field_id == _ZIP64_EXTRA_FIELD_ID
            and min(size, len(extra) - 4) >= 8 * num_overflowed
        ):
            zip64_values = iter(struct.unpack_from(f"<{num_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack_record(record: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        record
    ):
        raise ValueError("The ZIP directory is damaged")
    return struct.unpack_from(layout, data, offset)
