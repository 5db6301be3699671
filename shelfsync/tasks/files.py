"""Streaming I/O for individual files, in constant memory.

A task can run twice or be killed at any point, so every write goes to a unique temporary file that
is renamed to the target path only once it is complete.
"""

import hashlib
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

BLOCK_BYTES = 8 * 1024 * 1024


class Folder:
    """A folder, given as a URI, whose files are addressed by relative paths."""

    def __init__(self, uri: str):
        self._system, self._root = fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))

    def _path(self, name: str) -> str:
        return posixpath.normpath(f"{self._root}/{name}")

    def names(self, subfolder: str = "") -> list[str]:
        selector = fs.FileSelector(self._path(subfolder), allow_not_found=True)
        return [entry.base_name for entry in self._system.get_file_info(selector)]

    def read(self, name: str) -> Iterator[bytes]:
        with self._system.open_input_stream(
            self._path(name), compression=None
        ) as stream:
            while block := stream.read(BLOCK_BYTES):
                yield block

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(self._path(name))

    def read_parquet(self, name: str) -> Iterator[pa.RecordBatch]:
        with self.open(name) as file:
            yield from pq.ParquetFile(file).iter_batches(use_threads=False)

    def write(self, name: str, blocks: Iterable[bytes]) -> None:
        """Create or replace a file atomically."""
        target_path = self._path(name)
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
        self._system.create_dir(parent_dir)
        try:
            with self._system.open_output_stream(temp_path, compression=None) as stream:
                for block in blocks:
                    stream.write(block)
            self._system.move(temp_path, target_path)
        except Exception:
            with suppress(OSError):
                self._system.delete_file(temp_path)
            raise


def extend_rows(
    action: Callable[[dict], dict], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``action`` to each file metadata row and merge the returned fields into the row."""
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [row | action(row) for row in batch.to_pylist()], schema
        )


def assemble(
    parts_uri: str,
    output_uri: str,
    preambles: Mapping[str, bytes],
    line_end: str,
    job: dict,
) -> dict:
    """Write a job's output file: its header, then its lines from the sorted part files."""
    line_counts = []

    def generate_blocks() -> Iterator[bytes]:
        yield preambles[job["operation"]]
        for lines in _read_job_lines(Folder(parts_uri), job):
            line_counts.append(len(lines))
            if len(lines):
                line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
                yield pc.binary_join(line_list, line_end)[0].as_buffer()
                yield line_end.encode()

    try:
        Folder(output_uri).write(job["file_name"], generate_blocks())
    except OSError as error:
        return {"refusal": str(error)}
    return {"record_count": sum(line_counts)}


def _read_job_lines(parts_folder: Folder, job: dict) -> Iterator[pa.Array]:
    """Yield a job's lines in batches. An unreadable part fails the task so Spark retries it."""
    try:
        for name in sorted(
            job["parts"] or [], key=lambda name: (int(name.split("-")[1]), name)
        ):
            for batch in parts_folder.read_parquet(name):
                key_masks = [
                    pc.equal(batch[key], job[key]) for key in ("operation", "tenant_id")
                ]
                yield batch["line"].filter(pc.and_(*key_masks))
    except OSError as error:
        raise RuntimeError("This executor cannot read the sorted feed lines") from error


def copy_to_alias(source_uri: str, target_uri: str, file: dict) -> dict:
    """Copy a file into another folder under its ``alias``."""
    Folder(target_uri).write(file["alias"], Folder(source_uri).read(file["file_name"]))
    return {}


def fingerprint_body(blocks: Iterable[bytes]) -> dict:
    """Return a file's line count, byte size and SHA-256 digest, excluding the header line."""
    digest = hashlib.sha256()
    byte_count = 0
    line_count = 0
    in_header = True
    for block in blocks:
        if in_header:
            _, line_end, block = block.partition(b"\n")
            in_header = not line_end
        digest.update(block)
        byte_count += len(block)
        line_count += block.count(b"\n")
    return {
        "record_count": line_count,
        "body_bytes": byte_count,
        "body_sha256": digest.hexdigest(),
    }


def measure(folder_uri: str, file: dict) -> dict:
    """Read a file from a folder and return the line count, size and digest of its body."""
    return fingerprint_body(Folder(folder_uri).read(file["file_name"]))


def deliver(
    output_uri: str, receiver_uri: str, attempts: int, pause_seconds: float, file: dict
) -> dict:
    """Copy a file to its ``destination`` with retries, then read it back to count its records."""
    destination = file["destination"]
    if ".." in destination.split("/"):
        return {
            "status": "failed",
            "attempts": 0,
            "error": "The path has a '..' segment",
        }
    for attempt in range(1, attempts + 1):
        if attempt > 1:
            time.sleep(pause_seconds)
        try:
            receiver = Folder(receiver_uri)
            receiver.write(destination, Folder(output_uri).read(file["file_name"]))
            delivered_count = fingerprint_body(receiver.read(destination))[
                "record_count"
            ]
            return {
                "status": "delivered",
                "attempts": attempt,
                "record_count": delivered_count,
            }
        except (OSError, pa.ArrowInvalid) as error:
            last_error = str(error)
    return {"status": "failed", "attempts": attempts, "error": last_error}
