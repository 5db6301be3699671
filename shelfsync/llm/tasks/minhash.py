"""Weighted shingling, ProbMinHash signatures, and exact verification of candidates within a tile.

Signatures follow Ertl, "ProbMinHash" (2020). The probability that two signatures match in a slot
is the probability Jaccard similarity of Moulton and Jiang (2018), which reduces to the ordinary
Jaccard similarity for equal weights.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfsync.llm.tasks.blocks import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    split_ranges_by_size,
    hash_rows,
    hash_strings,
    offsets,
    segment_ids,
    iter_run_ranges,
    mix64,
    split_words,
)

SHINGLE_COUNTS_SCHEMA = "shingle bigint, holders bigint, node bigint, part double"

_TEXTS_PER_SIGNATURE_BATCH = 256
_COLUMNS_PER_MATMUL = 1024
# Tolerances so that floating-point rounding does not drop a pair exactly at the threshold.
_EXACT_SLACK, _BOUND_SLACK = 1e-9, 1e-3


class Shingles(NamedTuple):
    """Sorted distinct shingles in CSR layout: text n spans ``starts[n]`` to ``starts[n + 1]``."""

    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.starts[text_id], self.starts[text_id + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def parts(self) -> np.ndarray:
        """Return each shingle's weight as a fraction of its text's total weight."""
        text_ids = segment_ids(np.diff(self.starts))
        return self.weights / np.bincount(text_ids, self.weights)[text_ids]


def build_weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, each weighted by 1 + ln(term frequency).

    Shorter texts are padded, so every text has at least one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    padding_offsets = segment_ids(words.per_text) * width
    padded = np.zeros(len(words.index) + len(texts) * width, np.uint64)
    padded[np.arange(len(padding_offsets)) + padding_offsets] = hash_strings(
        words.distinct
    )[words.index]

    shingle_counts = np.maximum(words.per_text - width + 1, 1)
    starts = offsets(shingle_counts)
    shift = offsets(words.per_text + width)[:-1] - starts[:-1]
    window_starts = np.arange(starts[-1]) + np.repeat(shift, shingle_counts)
    hashes = hash_rows([padded[window_starts + step] for step in range(width)])
    for start, end in pairwise(starts):
        hashes[start:end].sort()

    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        1 + np.log(np.diff(run_starts)),
        run_starts.searchsorted(starts),
    )


def compute_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Compute each text's signature: the shingle with the earliest arrival time in each slot.

    Every shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random slot. A shingle stops once its arrival time can no longer improve any of its text's
    slots, so most shingles of a long text need a single random draw rather than one per slot.
    """
    num_texts = len(shingles.starts) - 1
    min_arrivals = np.full(num_texts * num_slots, np.inf)
    signatures = np.zeros(num_texts * num_slots, np.uint64)
    seeds = shingles.hashes
    rates = shingles.weights
    text_ids = segment_ids(np.diff(shingles.starts))
    last_arrivals, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_ids = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        random_bits = mix64(seeds + draw_ids[:, None] * GOLDEN_GAMMA)
        wait_times = -np.log(((random_bits >> 32) + 0.5) * 2.0**-32)
        arrivals = last_arrivals + np.cumsum(wait_times, axis=0) / rates
        slot_ids = text_ids * num_slots + (
            (random_bits & 0xFFFFFFFF) * np.uint64(num_slots) >> 32
        ).astype(np.int64)
        np.minimum.at(min_arrivals, slot_ids.ravel(), arrivals.ravel())
        is_min = arrivals == min_arrivals[slot_ids]
        signatures[slot_ids[is_min]] = np.broadcast_to(seeds, is_min.shape)[is_min]

        is_active = (
            arrivals[-1]
            < min_arrivals.reshape(num_texts, num_slots).max(axis=1)[text_ids]
        )
        seeds = seeds[is_active]
        rates = rates[is_active]
        text_ids = text_ids[is_active]
        last_arrivals = arrivals[-1][is_active]
        num_draws = num_draws + len(draw_ids)
    return signatures.reshape(num_texts, num_slots)


def sketch(
    width: int, bands: int, rows: int, blocks: Iterator[pa.Array]
) -> Iterator[dict]:
    """Yield each text's LSH band keys and a 128-bit digest of its weighted shingles."""
    for block in blocks:
        for start in range(0, len(block), _TEXTS_PER_SIGNATURE_BATCH):
            texts = block.slice(start, _TEXTS_PER_SIGNATURE_BATCH)
            shingles = build_weighted_shingles(texts, width)
            band_signatures = compute_signatures(shingles, bands * rows).reshape(
                -1, rows
            )
            band_keys = hash_rows(
                [np.tile(np.arange(bands), len(texts)), *band_signatures.T]
            ).view(np.int64)
            payloads = (b"".join(shingles.of(text_id)) for text_id in range(len(texts)))
            yield {
                "digest": [xxhash.xxh3_128_digest(payload) for payload in payloads],
                "bands": list(band_keys.reshape(-1, bands)),
            }


def tally_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each distinct ``shingle``, per block of ``(node, text)`` rows.

    ``holders`` is that document frequency, ``node`` is one of those texts, and ``part`` is the
    shingle's fraction of that node's total weight.
    """
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            shingles = build_weighted_shingles(batch["text"][start:end], width)
            nodes = np.repeat(
                batch["node"][start:end].to_numpy(), np.diff(shingles.starts)
            )
            unique_hashes, first_indices, counts = np.unique(
                shingles.hashes, return_index=True, return_counts=True
            )
            columns = [
                unique_hashes.view(np.int64),
                counts,
                nodes[first_indices],
                shingles.parts()[first_indices],
            ]
            yield pa.record_batch(columns, ["shingle", "holders", "node", "part"])


def probability_jaccard(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum over all j of max(a[j] / a[i], b[j] / b[i]).
    When sorted by a[i] / b[i], each maximum is b's term up to i and a's term after it.
    """
    (hashes_a, weights_a), (hashes_b, weights_b) = a, b
    _, indices_a, indices_b = np.intersect1d(
        hashes_a, hashes_b, assume_unique=True, return_indices=True
    )
    order = np.argsort(weights_a[indices_a] / weights_b[indices_b])
    shared_a = weights_a[indices_a[order]]
    shared_b = weights_b[indices_b[order]]
    suffix_a = weights_a.sum() - shared_a.cumsum()
    prefix_b = weights_b.sum() - shared_b.sum() + shared_b.cumsum()
    return float(np.sum(1 / (suffix_a / shared_a + prefix_b / shared_b)))


def link_tile(width: int, threshold: float, tile: pa.Table) -> pa.Table:
    """Return edges ``(a, b)`` between labels, connecting a tile's similar texts that share a band.

    Texts already in the same connected component are skipped, so there are fewer edges than texts.
    """
    shingles = build_weighted_shingles(tile["text"].combine_chunks(), width)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    labels = tile["label"].to_numpy().copy()
    is_candidate = np.triu(
        similarity_upper_bounds(shingles) >= threshold - _BOUND_SLACK, 1
    )

    def is_similar(a: int, b: int) -> bool:
        return (
            probability_jaccard(shingles.of(a), shingles.of(b))
            >= threshold - _EXACT_SLACK
        )

    edges = []
    for a in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[a] & (labels != labels[a]))
        for b in candidates[(bands[candidates] == bands[a]).any(axis=1)]:
            if labels[a] != labels[b] and is_similar(a, b):
                edges.append((labels[a], labels[b]))
                labels[labels == labels[b]] = labels[a]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of texts.

    If two texts' shared shingles make up fractions p and q of their total weights, the bound is
    1 / (1/p + 1/q - 1). The fractions come from a matrix product over the shingles that occur in
    at least two texts.
    """
    sizes = np.diff(shingles.starts)
    text_ids = segment_ids(sizes)
    weight_fractions = shingles.parts()
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    entries = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    entries = entries[np.argsort(shingle_ids[entries])]
    chunk_ids, column_ids = np.divmod(
        np.cumsum(doc_freqs > 1)[shingle_ids[entries]], _COLUMNS_PER_MATMUL
    )

    overlap = np.full((len(sizes), len(sizes)), 1e-9, np.float32)
    for start, end in iter_run_ranges(chunk_ids):
        weight_matrix = np.zeros((len(sizes), _COLUMNS_PER_MATMUL), np.float32)
        weight_matrix[text_ids[entries[start:end]], column_ids[start:end]] = (
            weight_fractions[entries[start:end]]
        )
        overlap += weight_matrix @ np.sign(weight_matrix).T
    np.reciprocal(overlap, out=overlap)
    return 1 / (overlap + overlap.T - 1)
