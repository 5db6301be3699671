"""Text column expressions, and an Arrow UDF wrapper for functions that process blocks of texts."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    size,
    split,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfsync.llm.tasks.blocks import BLOCK_BYTES, BlockFunction, apply_to_blocks

# ASCII whitespace that separates words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return array_remove(split(or_empty(text), f"[{WHITE_SPACE}]+"), "")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def fold_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged. Null returns an empty string."""
    return translate(or_empty(text), ascii_uppercase, ascii_lowercase)


def sha256(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of binary content or UTF-8 encoded text."""
    return unhex(sha2(content, 256))


def apply_block_udf(
    text: Column | str,
    block_fn: BlockFunction,
    return_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a vectorized function to a text column, returning a struct of ``return_schema``.

    The function receives a task's texts in blocks of about ``block_bytes``, which bounds its memory
    use regardless of Spark's batch size. Nulls become empty strings and invalid UTF-8 becomes U+FFFD.
    """
    schema = StructType.fromDDL(return_schema)
    arrow_type = to_arrow_type(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return apply_to_blocks(block_fn, arrow_type, block_bytes, batches)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(evaluate, schema).asNondeterministic()(
        make_valid_utf8(or_empty(text))
    )
