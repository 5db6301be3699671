"""Write and range-read WARC 1.1 records in WACZ-style ZIP packages with a CDXJ index."""

import gzip
import hashlib
import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext

from shelfsync.llm.tasks.zip_directory import STORED, read_members, stream_member
from shelfsync.tasks.files import Folder

# Names and values from the WARC 1.1 and WACZ 1.1 specifications.
_RECORDS = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_DESCRIPTION = "datapackage.json"
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")
_REQUEST_BYTES = 4 * 1024 * 1024
# Records at most this far apart are coalesced into a single range request.
_MAX_GAP_BYTES = 64 * 1024


def write_packages(
    uri: str, captured_at: datetime, package_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write a task's pages to packages of about ``package_bytes``, yielding metadata for each.

    Each package is published atomically, and a retried task reuses the same file names.
    """
    for package_number in count():
        records, index_lines = io.BytesIO(), []
        for page in pages:
            record = gzip.compress(
                _build_warc_record(page, captured_at), compresslevel=1, mtime=0
            )
            index_lines.append(
                _build_index_line(page, captured_at, records.tell(), len(record))
            )
            records.write(record)
            if records.tell() >= package_bytes:
                break
        if not index_lines:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}-{package_number:04d}.wacz"
        package = _build_zip_package(
            {_RECORDS: records.getbuffer(), _INDEX: b"".join(sorted(index_lines))}
        )
        Folder(uri).write(name, [package])
        yield {
            "folder": uri,
            "package": name,
            "records": len(index_lines),
            "size": len(package),
        }


def _build_warc_record(page: dict, captured_at: datetime) -> bytes:
    is_revisit = page["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%s"
        % (page["size"], b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _build_index_line(
    page: dict, captured_at: datetime, offset: int, length: int
) -> bytes:
    url = surt_key = _escape_header_url(page["url"])
    if match := _URL_PARTS.match(url.lower()):
        surt_key = ",".join(reversed(match[1].split("."))) + ")" + (match[2] or "/")
    fields = {
        "url": url,
        "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
        "status": "200",
        "digest": f"sha256:{page['digest']}",
        "offset": offset,
        "length": length,
        "filename": posixpath.basename(_RECORDS),
    }
    return f"{surt_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n".encode()


def _build_zip_package(members: dict[str, bytes]) -> memoryview:
    """Build a ZIP file, storing the WARC member without ZIP compression to allow range reads."""
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "hash": f"sha256:{hashlib.sha256(content).hexdigest()}",
            "bytes": len(content),
        }
        for path, content in members.items()
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w") as archive:
        for path, content in (members | {_DESCRIPTION: json.dumps(manifest)}).items():
            method = zipfile.ZIP_STORED if path == _RECORDS else zipfile.ZIP_DEFLATED
            archive.writestr(zipfile.ZipInfo(path), content, method)
    return package.getbuffer()


def read_indexes(packages: Iterator[dict]) -> Iterator[dict]:
    """Yield each package's index entries, with offsets relative to the start of the package."""
    for package in packages:
        with _opened(package["folder"], package["package"]) as file:
            members = {member.name: member for member in read_members(file)}
            indexes = [
                member
                for name, member in members.items()
                if _INDEX_NAME_PATTERN.fullmatch(name)
            ]
            if not indexes:
                raise ValueError("The package has no index")
            for index in indexes:
                blocks = stream_member(file, index)
                for line in _lines(
                    _gunzip(blocks) if index.name.endswith(".gz") else blocks
                ):
                    if line.strip() and not line.startswith(b"!"):
                        yield package | _locate_record(
                            json.loads(line.split(b" ", 2)[-1]), members
                        )


def _locate_record(entry: dict, members: dict) -> dict:
    member = members.get(f"archive/{entry['filename']}")
    offset = int(entry["offset"])
    length = int(entry["length"])
    if (
        member is None
        or member.method != STORED
        or not 0 <= offset <= member.size - length
    ):
        raise ValueError(f"The index points outside the stored archives: {entry}")
    metadata = {name: entry.get(name) for name in ("url", "mime", "digest")}
    return metadata | {"offset": member.start + offset, "length": length}


def read_records(entries: Iterator[dict]) -> Iterator[dict]:
    """Read the record for each index entry. Entries must be sorted by package and offset."""
    for (folder, package), package_entries in groupby(
        entries, itemgetter("folder", "package")
    ):
        with _opened(folder, package) as file:
            for ranges in _coalesce_ranges(
                (entry["offset"], entry["length"]) for entry in package_entries
            ):
                start, end = ranges[0][0], max(map(sum, ranges))
                data = file.read_at(end - start, start)
                for offset, length in ranges:
                    yield _parse_warc_record(
                        data[offset - start : offset - start + length]
                    )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched in one request."""
    group = []
    for offset, length in ranges:
        is_within_gap = group and offset - sum(group[-1]) <= _MAX_GAP_BYTES
        if group and not (is_within_gap and offset - group[0][0] <= _REQUEST_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _parse_warc_record(record: bytes) -> dict:
    if record.startswith(_GZIP_MAGIC):
        record = gzip.decompress(record)
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    header_fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in header_fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("A record is damaged or cut off")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": payload,
    }


@contextmanager
def _opened(folder: str, package: str) -> Iterator[pa.NativeFile]:
    """Open a package, re-raising parse errors as a ValueError that includes its path."""
    with Folder(folder).open(package) as file:
        try:
            yield file
        except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"Cannot read {folder}/{package}: {error}") from error


def _gunzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)


def _lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line
