"""Tests for writing WACZ packages and range-reading both our own and third-party ones.

All pages are synthetic.
"""

import gzip
import hashlib
import json
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shelfsync.llm import web_archives as archives
from shelfsync.llm.queries import archive_round_trip
from shelfsync.llm.tasks.zip_directory import read_members, stream_member
from shelfsync.specs import build_spec_sql
from shelfsync.storage.tables import create_small_df
from tests.llm.support import query_duckdb, random_text, with_conflicting_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 1, 15, 12)


def write_third_party_package(
    path, index_name="indexes/index.cdx.gz", method=zipfile.ZIP_STORED
) -> None:
    """Write a third-party-style package with one gzipped and one plain WARC, two records each."""
    index_lines = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(path, "w") as package:
        for name, compress in {"a.warc.gz": gzip.compress, "b.warc": bytes}.items():
            content = b""
            for i in range(2):
                header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n x:{name}/{i}"
                record = compress(
                    f"{header}\r\nContent-Length: 6\r\n\r\nbody {i}\r\n\r\n".encode()
                )
                location = {
                    "filename": name,
                    "offset": str(len(content)),
                    "length": len(record),
                }
                index_lines.append(
                    f"x 2025 {json.dumps(location | {'url': f'x:{name}/{i}'})}\n".encode()
                )
                content += record
            package.writestr(f"archive/{name}", content, method)
        package.writestr(index_name, b"".join(map(gzip.compress, index_lines)))
        package.comment = (
            b"a comment that holds PK\x05\x06 and enough further bytes to mislead"
        )


def test_archive_round_trip_matches_sql_spec(spark, sample):
    expected = query_duckdb(sample, build_spec_sql("archive_round_trip"))
    assert_same_rows(records(archive_round_trip(spark, sample)), expected)


def test_revisit_records_require_payload_of_at_least_100_bytes(spark, tmp_path):
    payloads = ["é" * 50, "x" * 99, None, "", "y" * 5000] * 30
    rows = [
        (149 - i, f"https://example.org/{i}", html) for i, html in enumerate(payloads)
    ]
    create_small_df(spark, rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = records(archive_round_trip(spark, tmp_path))
    assert_same_rows(
        actual, query_duckdb(tmp_path, build_spec_sql("archive_round_trip"))
    )
    assert {row["refers_to"] for row in actual} == {None, 0, 4}


def test_edge_case_pages_round_trip_through_valid_packages(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀" * 5
    long_text = random_text(0, 500_000)
    rows = [
        (1, None, None),
        (2, "a b\r\nX: é", warc_like_text),
        (3, "", long_text),
        (3, "", long_text),
    ]
    rows += [
        (None, "https://www.example.org/a", warc_like_text),
        (4, "https://example.org", long_text),
    ]
    pages_df = with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA))
    packages_df = archives.write_packages(
        pages_df, NOON, tmp_path / "out put", package_bytes=1
    )
    records_df = archives.read_records(archives.read_index(packages_df))
    resolved_df = archives.resolve_revisits(records_df, "payload")
    assert collect_sorted_tuples(
        resolved_df, "page_id", "url", "record_type", "captured_at", "original.payload"
    ) == [
        (None, "https://www.example.org/a", "revisit", NOON, warc_like_text.encode()),
        (1, "about:blank", "response", NOON, b""),
        (2, "a%20b%0D%0AX:%20é", "response", NOON, warc_like_text.encode()),
        (3, "about:blank", "response", NOON, long_text.encode()),
        (4, "https://example.org", "revisit", NOON, long_text.encode()),
    ]
    paths = list(tmp_path.rglob("*.wacz"))
    assert len(paths) == 5
    for path in paths:
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_members_match_stdlib_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "foreign.wacz"
    write_third_party_package(path, method=zipfile.ZIP_DEFLATED)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    with pa.OSFile(str(path)) as file:
        actual = {
            member.name: b"".join(stream_member(file, member))
            for member in read_members(file)
        }
    # Overwrite the signature in the comment, which zipfile mistakes for the end of central directory.
    path.write_bytes(path.read_bytes().replace(b"holds PK", b"holds --"))
    with zipfile.ZipFile(path) as package:
        assert actual == {name: package.read(name) for name in package.namelist()}


def test_reads_only_selected_records_from_third_party_zip64_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = tmp_path / "a 100% foreign.wacz"
    write_third_party_package(path)
    # Corrupt one record so that the job fails if it parses it.
    path.write_bytes(path.read_bytes().replace(b"WARC/1.0", b"damaged!", 1))
    index_df = archives.read_index(archives.find_packages(spark, tmp_path))
    selected_df = archives.read_records(
        index_df.filter("url != 'x:b.warc/0'"), span_bytes=100
    )
    assert collect_sorted_tuples(selected_df, "url", "record_type", "payload") == [
        ("x:a.warc.gz/0", "resource", b"body 0"),
        ("x:a.warc.gz/1", "resource", b"body 1"),
        ("x:b.warc/1", "resource", b"body 1"),
    ]
    with pytest.raises(PythonException, match="foreign.wacz: A record is damaged"):
        archives.read_records(index_df).collect()


@pytest.mark.parametrize(
    "options, kept_bytes, complaint",
    [
        ({"index_name": "notes.gz"}, None, "has no index"),
        ({"method": zipfile.ZIP_DEFLATED}, None, "outside the stored archives"),
        ({}, 300, "no ZIP directory"),
    ],
)
def test_unreadable_package_error_includes_file_name(
    spark, tmp_path, options, kept_bytes, complaint
):
    path = tmp_path / "bad.zip"
    write_third_party_package(path, **options)
    path.write_bytes(path.read_bytes()[:kept_bytes])
    with pytest.raises(PythonException, match=f"bad.zip: .*{complaint}"):
        archives.read_index(archives.find_packages(spark, tmp_path)).collect()


def test_empty_input_writes_no_packages(spark):
    packages_df = archives.write_packages(
        create_small_df(spark, [], PAGES_SCHEMA), NOON
    )
    assert (
        packages_df.count()
        == archives.read_records(archives.read_index(packages_df)).count()
        == 0
    )
