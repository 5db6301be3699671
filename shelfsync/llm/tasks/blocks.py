"""Helpers for batching and tokenizing texts, and for 64-bit hashing of words and n-grams."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 * 1024 * 1024
_ROWS_PER_BATCH = 256

BlockFunction = Callable[[Iterator[pa.Array]], Iterator[dict]]
RowFunction = Callable[[Iterator[dict]], Iterator[dict]]

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedBlock(NamedTuple):
    """Dictionary-encoded words: each token's ``index`` into ``distinct``, and counts per text."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray


def apply_to_blocks(
    function: BlockFunction,
    result: pa.StructType,
    block_bytes: int,
    batches: Iterable[pa.Array],
) -> Iterator[pa.StructArray]:
    """Apply a function that yields a dict of columns per block of texts, producing structs."""
    for columns in function(iter_blocks(batches, block_bytes)):
        arrays = [pa.array(columns[field.name], field.type) for field in result]
        yield pa.StructArray.from_arrays(arrays, fields=list(result))


def apply_to_rows(
    function: RowFunction, result: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream rows through an iterator-to-iterator function, buffering one small batch at a time."""
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    for output_rows in batched(function(rows), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(output_rows, result)


def iter_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Slice batches into blocks of about ``block_bytes`` without splitting any text."""
    for texts in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy(), block_bytes
        ):
            yield texts[start:end]


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges that exceed ``limit`` by less than their last item's size."""
    return iter_run_ranges(offsets(sizes)[:-1] // limit)


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_run_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` index range of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def split_words(texts: pa.Array) -> TokenizedBlock:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_ids = segment_ids(token_lists.value_lengths().to_numpy())[is_word]
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = np.bincount(text_ids, minlength=len(texts))
    return TokenizedBlock(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of the given integer columns. The hash depends on column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False) + GOLDEN_GAMMA)
    return hashes
