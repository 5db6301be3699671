"""Lookup tables from 64-bit hashes to integer tuples, as sorted arrays in memory-mapped shards.

Each shard is an Arrow file with a single row of arrays. The leading bits of a hash select a small
bucket of sorted keys and are not stored, so storing 32 more bits per key gives a false positive
rate of about 4 in 10^9, regardless of table size. Value rows are highly repetitive, so they are
dictionary-encoded and each key stores only a row index.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfsync.llm.tasks.blocks import hash_rows, iter_run_ranges, mix64
from shelfsync.tasks.files import Folder

_KEYS_PER_RANGE = 16


class HashTableLayout(NamedTuple):
    """A table's file name prefix, shard count, number of value columns and stored bits per key."""

    name: str
    shards: int
    width: int
    key_bits: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        shard_ids = (mix64(hashes) >> 32) * np.uint64(self.shards) >> 32
        return shard_ids.astype(np.min_scalar_type(self.shards))

    def file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:06d}.arrow"

    def write(
        self, uri: str, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write one shard's hashes, which must be ascending, and value columns. Idempotent."""
        bucket_bits = max((len(hashes) // _KEYS_PER_RANGE).bit_length(), 1)
        buckets, keys = self._split(hashes, bucket_bits)
        encoded_rows = pa.array(hash_rows(values)).dictionary_encode()
        row_ids = encoded_rows.indices.to_numpy()
        unique_indices = np.zeros(len(encoded_rows.dictionary), np.int64)
        unique_indices[row_ids] = np.arange(len(row_ids))
        arrays = {
            "starts": downcast_unsigned(
                buckets.searchsorted(np.arange(2**bucket_bits + 1))
            ),
            "keys": keys,
            "row_no": downcast_unsigned(row_ids),
            "rows": downcast_unsigned(
                np.column_stack([column[unique_indices] for column in values]).ravel()
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        Folder(uri).write(self.file_name(shard), [sink.getvalue()])

    def look_up(self, folder: str, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's value row, or zeros if it is missing. Only accessed pages are read."""
        result = np.zeros((len(hashes), self.width), np.int64)
        shard_ids = self.shard_of(hashes)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in iter_run_ranges(shard_ids[order]):
            query_indices = order[start:end]
            with pa.memory_map(
                f"{folder}/{self.file_name(shard_ids[query_indices[0]])}"
            ) as file:
                arrays = pa.ipc.open_file(file).get_batch(0).columns
                bucket_starts, keys, row_ids, rows = (
                    array.values.to_numpy() for array in arrays
                )
                hits, key_positions = self._search(
                    bucket_starts, keys, hashes[query_indices]
                )
                result[query_indices[hits]] = rows.reshape(-1, self.width)[
                    row_ids[key_positions]
                ]
        return result

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (hashes << bucket_bits >> (64 - self.key_bits)).astype(
            f"uint{self.key_bits}"
        )
        return (hashes >> (64 - bucket_bits)).astype(np.int64), keys

    def _search(
        self, bucket_starts: np.ndarray, keys: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search all buckets at once; return matching hash indices and key positions."""
        buckets, query_keys = self._split(hashes, len(bucket_starts).bit_length() - 1)
        low = bucket_starts[buckets].astype(np.int64)
        high = bucket_starts[buckets + 1].astype(np.int64)
        query_indices = np.flatnonzero(low < high)
        low, size, query_keys = (
            low[query_indices],
            (high - low)[query_indices],
            query_keys[query_indices],
        )
        while (half := size >> 1).any():
            low += half * (keys[low + half] <= query_keys)
            size -= half
        is_hit = keys[low] == query_keys
        return query_indices[is_hit], low[is_hit]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned type that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
