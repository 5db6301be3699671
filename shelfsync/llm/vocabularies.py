"""Locate and read pretrained tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from shelfsync.storage.paths import Location, SharedPath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024


def resolve_tokenizer_path(name: str) -> str:
    """Return the URI of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Pass the path of {name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return f"file:{Path(os.environ[TOKENIZER_DIR_ENV_VAR], name).absolute()}"


def read_vocabulary(spark: SparkSession, path: Location) -> bytes:
    """Read a tokenizer file. Its bytes are serialized with the tasks, so executors need no copy."""
    content = SharedPath(spark, path).read_bytes()
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer: {len(content)} bytes")
    return content
