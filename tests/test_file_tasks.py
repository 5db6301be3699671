"""Tests for the single-file I/O helpers."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfsync.tasks import files


def test_interrupted_write_keeps_existing_file_and_leaves_no_temp_files(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("connection lost")

    (tmp_path / "feed.csv").write_bytes(b"former")
    with pytest.raises(OSError):
        files.Folder(tmp_path.as_uri()).write("feed.csv", failing_chunks())
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("feed.csv", b"former")
    ]


def test_missing_part_files_raise_instead_of_writing_empty_feed(tmp_path):
    job = {
        "operation": "ADD",
        "tenant_id": 101,
        "file_name": "feed.csv",
        "parts": ["part-0-a"],
    }
    with pytest.raises(RuntimeError, match="cannot read"):
        files.assemble(
            tmp_path.as_uri(), tmp_path.as_uri(), {"ADD": b"header\n"}, "\n", job
        )
    assert list(tmp_path.iterdir()) == []


def test_failed_delivery_is_retried_after_delay(tmp_path, monkeypatch):
    sleep_calls = []
    (tmp_path / "feed.csv").write_bytes(b"header\r\na\r\nb\r\n")
    (tmp_path / "inbox").touch()

    def unblock_destination(seconds):
        sleep_calls.append(seconds)
        (tmp_path / "inbox").unlink()

    monkeypatch.setattr(files.time, "sleep", unblock_destination)
    delivery = {"file_name": "feed.csv", "destination": "/inbox/feed.csv"}
    result = files.deliver(tmp_path.as_uri(), tmp_path.as_uri(), 2, 5.0, delivery)
    assert result == {"status": "delivered", "attempts": 2, "record_count": 2}
    assert sleep_calls == [5.0]


def test_delivery_rejects_path_traversal(tmp_path):
    (tmp_path / "feed.csv").touch()
    delivery = {"file_name": "feed.csv", "destination": "/../escaped.csv"}
    result = files.deliver(
        tmp_path.as_uri(), (tmp_path / "far").as_uri(), 2, 0, delivery
    )
    assert result["status"] == "failed"
    assert [path.name for path in tmp_path.iterdir()] == ["feed.csv"]


@given(st.lists(st.text("ab,", max_size=4), max_size=6), st.integers(1, 9))
def test_body_fingerprint_is_independent_of_chunk_size(lines, chunk_size):
    body = "".join(f"{line}\r\n" for line in lines).encode()
    content = b"header\r\n" + body
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    assert files.fingerprint_body(chunks) == {
        "record_count": len(lines),
        "body_bytes": len(body),
        "body_sha256": hashlib.sha256(body).hexdigest(),
    }
