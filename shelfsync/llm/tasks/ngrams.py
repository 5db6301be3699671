"""Block-wise, sharded n-gram counting, and text scoring against the stored counts.

An n-gram row consists of word id columns followed by five count columns: the n-gram's own count
and, for its use as a context, the total count of its continuations and the number of continuations
with count 1, 2, and 3 or more. A parcel is a compressed batch of partial counts for one shard.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelfsync.llm.tasks.blocks import (
    TokenizedBlock,
    hash_rows,
    hash_strings,
    offsets,
    segment_ids,
    find_run_starts,
    iter_run_ranges,
    split_words,
)
from shelfsync.llm.tasks.hash_arrays import HashTableLayout, downcast_unsigned

PARTIAL_COUNTS_SCHEMA = "shard int, parcel binary, summary array<bigint>"
NUM_COUNT_COLUMNS = 5
# Word ids. Unknown words map to 0, and the empty string is the end-of-text token.
START, FIRST_WORD = 1, 2

_PARTIAL_COUNTS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "parcel": pa.binary(), "summary": pa.list_(pa.int64())}
)
_ROWS_PER_MERGE = 2_000_000

Columns = list[np.ndarray]


class TableLayout(NamedTuple):
    """A model's hash table layouts: word to id and count, and n-gram to counts for each length."""

    vocabulary: HashTableLayout
    grams: tuple[HashTableLayout, ...]


def _tokenize(texts: pa.Array) -> TokenizedBlock:
    """Split texts into ASCII-lowercased words, appending an end-of-text token to each text."""
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
    index = np.insert(words.index, offsets(words.per_text)[1:], len(words.distinct))
    return TokenizedBlock(distinct, index, words.per_text + 1)


def _extract_ngrams(
    ids: np.ndarray, words_per_text: np.ndarray, order: int
) -> tuple[Columns, np.ndarray]:
    """Return the n-gram ending at each position of the left-padded texts, and the word positions."""
    positions = np.arange(len(ids)) + (segment_ids(words_per_text) + 1) * (order - 1)
    padded = np.full(len(ids) + len(words_per_text) * (order - 1), START, ids.dtype)
    padded[positions] = ids
    return [np.roll(padded, lag) for lag in reversed(range(order))], positions


def count_words(
    table: HashTableLayout, blocks: Iterable[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield a task's serialized partial word counts, keyed by word hash."""

    def count_block(words: TokenizedBlock) -> Columns:
        return [
            hash_strings(words.distinct),
            downcast_unsigned(np.bincount(words.index)),
        ]

    for partial_sum in _iter_partial_sums(
        (count_block(_tokenize(texts)) for texts in blocks), 1, _identity_hash
    ):
        yield _serialize_partial_counts(partial_sum, table.shard_of(partial_sum[0]))


def store_words(
    table: HashTableLayout, uri: str, shard: int, parcels: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Write one vocabulary shard. Frequent words get small ids, which compress well."""
    hashes, counts = _merge_partial_counts(parcels, 1, 1, _identity_hash)
    ids = np.empty(len(hashes), np.int64)
    ids[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(ids)) * table.shards
    table.write(uri, shard, hashes, [ids + shard + FIRST_WORD, counts.astype(np.int64)])
    yield _build_shard_summary(shard, 0, counts)


def count_grams(
    tables: TableLayout, locate: Callable[[], str], blocks: Iterable[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized partial counts of the highest-order n-grams in each block."""
    order = len(tables.grams)
    for texts in blocks:
        words = _tokenize(texts)
        ids = downcast_unsigned(
            tables.vocabulary.look_up(locate(), hash_strings(words.distinct))[:, 0]
        )
        ngram_columns, positions = _extract_ngrams(
            ids[words.index], words.per_text, order
        )
        ones = np.ones(len(positions), np.uint8)
        zeros = np.zeros(len(positions), np.uint8)
        ngrams = _sum_by_key(
            [
                *(column[positions] for column in ngram_columns),
                ones,
                *[zeros] * (NUM_COUNT_COLUMNS - 1),
            ],
            order,
        )
        yield _serialize_partial_counts(
            ngrams, tables.grams[-1].shard_of(hash_rows(ngrams[:order]))
        )


def store_grams(
    tables: TableLayout, uri: str, length: int, shard: int, parcels: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Write one shard of n-grams of the given length, and emit partial counts for the order below.

    Each distinct n-gram adds 1 to its suffix, which produces the continuation counts. A suffix at
    the start of a text has only one possible predecessor, so it keeps the raw count.
    """
    ngrams = _merge_partial_counts(parcels, length, NUM_COUNT_COLUMNS)
    ids, counts = ngrams[:length], ngrams[length]
    tables.grams[length - 1].write(uri, shard, hash_rows(ids), ngrams[length:])
    ids, counts = [column[counts > 0] for column in ids], counts[counts > 0]
    yield _build_shard_summary(shard, length, counts)
    if length > 1:
        zeros = np.zeros(len(counts), np.uint8)
        suffixes = [
            *ids[1:],
            np.where(ids[1] == START, counts, 1),
            *[zeros] * (NUM_COUNT_COLUMNS - 1),
        ]
        contexts = [*ids[:-1], zeros, counts, counts == 1, counts == 2, counts >= 3]
        lower_order = _sum_by_key(_concat_columns([suffixes, contexts]), length - 1)
        shards = tables.grams[length - 2].shard_of(
            hash_rows(lower_order[:-NUM_COUNT_COLUMNS])
        )
        capped_count, capped_total = (
            np.minimum(column, 2).astype(np.uint8)
            for column in lower_order[-NUM_COUNT_COLUMNS:][:2]
        )
        yield _serialize_partial_counts(
            lower_order, shards, kinds=3 * capped_count + capped_total
        )


def score(
    tables: TableLayout,
    locate_words: Callable[[], str],
    locate_grams: Callable[[], str],
    discounts: np.ndarray,
    root: np.ndarray,
    additive: tuple[float, float],
    blocks: Iterable[pa.Array],
) -> Iterator[dict]:
    """Score texts by interpolating from the empty context ``root`` up to the longest context."""
    order, (pseudo_count, normalizer) = len(tables.grams), additive
    for texts in blocks:
        words = _tokenize(texts)
        ids, counts = tables.vocabulary.look_up(
            locate_words(), hash_strings(words.distinct)
        ).T
        ngram_columns, positions = _extract_ngrams(
            downcast_unsigned(ids)[words.index], words.per_text, order
        )
        probability = 1 / (root[2:].sum() + 1)
        context = root[None, :]
        for length, table in enumerate(tables.grams, 1):
            ngram_counts = table.look_up(
                locate_grams(), hash_rows(ngram_columns[-length:])
            )
            count = ngram_counts[positions, 0]
            total = context[:, 1]
            discount = discounts[length - 1]
            discounted_count = count - discount[np.minimum(count, 3)]
            interpolated = (
                discounted_count + (context[:, 2:] @ discount[1:]) * probability
            ) / np.maximum(total, 1)
            probability = np.where(total > 0, interpolated, probability)
            context = ngram_counts[positions - 1]

        starts = offsets(words.per_text)[:-1]
        unigram_log_probs = np.log10((counts + pseudo_count) / normalizer)
        yield {
            "n_tokens": words.per_text,
            "n_known": np.add.reduceat(
                (counts > 0)[words.index], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(unigram_log_probs[words.index], starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }


def reduce_shard(
    store_fn: Callable, shard: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``store_fn`` to a shard's partial counts, and forward summaries from earlier stages."""
    summaries = []

    def iter_parcels() -> Iterator[bytes]:
        for batch in batches:
            summaries.append(
                batch.filter(batch["summary"].is_valid()).cast(
                    _PARTIAL_COUNTS_ARROW_SCHEMA
                )
            )
            yield from batch["parcel"].drop_null().to_pylist()

    yield from store_fn(shard, iter_parcels())
    yield from summaries


def _identity_hash(keys: Columns) -> np.ndarray:
    return keys[0].astype(np.uint64, copy=False)


def _concat_columns(batches: list[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*batches, strict=True)]


def _sum_by_key(columns: Columns, keys: int, hash_fn: Callable = hash_rows) -> Columns:
    """Group by the first ``keys`` columns and sum the rest, returning rows sorted by key hash."""
    hashes = hash_fn(columns[:keys])
    sort_order = np.argsort(hashes)
    starts = find_run_starts(hashes[sort_order])
    first_rows = sort_order[starts]
    boundaries = np.append(starts, len(sort_order))

    def sum_groups(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return np.zeros(len(starts), np.uint8)
        return downcast_unsigned(np.diff(offsets(column[sort_order])[boundaries]))

    return [
        *(column[first_rows] for column in columns[:keys]),
        *map(sum_groups, columns[keys:]),
    ]


def _iter_partial_sums(
    batches: Iterable[Columns], keys: int, hash_fn: Callable
) -> Iterator[Columns]:
    """Sum batches by key, buffering only as many at a time as fit in memory."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= _ROWS_PER_MERGE:
            yield _sum_by_key(_concat_columns(buffer), keys, hash_fn)
            buffer, num_rows = [], 0
    if buffer:
        yield _sum_by_key(_concat_columns(buffer), keys, hash_fn)


def _merge_partial_counts(
    parcels: Iterable[bytes],
    keys: int,
    num_count_columns: int,
    hash_fn: Callable = hash_rows,
) -> Columns:
    """Merge a shard's partial counts. Memory scales with distinct keys, not the number of parcels."""
    merged = None
    for partial_sum in _iter_partial_sums(
        map(_deserialize_partial_counts, parcels), keys, hash_fn
    ):
        merged = (
            partial_sum
            if merged is None
            else _sum_by_key(_concat_columns([merged, partial_sum]), keys, hash_fn)
        )
    return merged or [np.zeros(0, np.uint64)] * (keys + num_count_columns)


def _serialize_partial_counts(
    columns: Columns, shards: np.ndarray, kinds: np.ndarray | None = None
) -> pa.RecordBatch:
    """Serialize rows into one compressed parcel per shard, a fifth of their size in a plain shuffle.

    Within a parcel, rows are sorted by ``kinds`` and then by the first column, which is
    delta-encoded. Each column is then split into byte planes that are compressed separately.
    """
    sort_order = np.argsort(columns[0])
    for sort_key in [shards] if kinds is None else [kinds, shards]:
        sort_order = sort_order[np.argsort(sort_key[sort_order], kind="stable")]
    columns, shards = [
        downcast_unsigned(column)[sort_order] for column in columns
    ], shards[sort_order]
    deltas = columns[0] - np.roll(columns[0], 1)
    shard_starts = find_run_starts(shards)
    deltas[shard_starts] = columns[0][shard_starts]
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip([deltas, *columns[1:]], widths, strict=True)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, end in iter_run_ranges(shards):
        stream = compressor.compressobj((end - start) * len(planes))
        chunks = [bytes([len(widths), *widths])]
        for plane in planes:
            chunks.append(stream.compress(plane[start:end]))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        rows.append(
            {"shard": shards[start], "parcel": b"".join([*chunks, stream.flush()])}
        )
    return pa.RecordBatch.from_pylist(rows, _PARTIAL_COUNTS_ARROW_SCHEMA)


def _deserialize_partial_counts(parcel: bytes) -> Columns:
    widths = parcel[1 : 1 + parcel[0]]
    body = parcel[1 + parcel[0] :]
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(
        sum(widths), -1
    )
    columns, plane_iter = [], iter(planes)
    for width in widths:
        column = np.zeros(planes.shape[1], np.min_scalar_type(256**width - 1))
        for byte in range(width):
            column |= next(plane_iter).astype(column.dtype) << 8 * byte
        columns.append(column)
    # Deltas wrap around at the column's byte width.
    return [
        columns[0].cumsum(dtype=columns[0].dtype) & (256 ** widths[0] - 1),
        *columns[1:],
    ]


def _build_shard_summary(shard: int, length: int, counts: np.ndarray) -> pa.RecordBatch:
    """Summarize a shard: n-gram length, distinct and total n-grams, and counts of counts 1 to 4."""
    counts_of_counts = [np.count_nonzero(counts == count) for count in range(1, 5)]
    summary = [length, len(counts), int(counts.sum()), *counts_of_counts]
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "summary": summary}], _PARTIAL_COUNTS_ARROW_SCHEMA
    )
