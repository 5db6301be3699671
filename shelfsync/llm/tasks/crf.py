"""A linear-chain conditional random field that tags each word as clean or toxic.

With two tags, the score of a tag sequence reduces to a unary score per toxic word (the sum of its
feature weights) plus a transition weight, ``coupling``, for each pair of adjacent toxic words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfsync.llm.tasks.blocks import (
    TokenizedBlock,
    hash_strings,
    offsets,
    segment_ids,
    mix64,
    split_words,
)

NUM_HASHED_FEATURES = 1 << 22
# Character slices for the prefix and suffix features used in addition to the whole word.
_AFFIX_SLICES = ((0, 3), (0, 4), (0, 5), (0, 6), (-3, None))
_PASSAGE_WORDS = 100
_MAX_LOG_ODDS = 40.0
_CONVERGENCE_TOLERANCE = 1e-10


class CrfWeights(NamedTuple):
    """Sparse weights of a fitted model, storing only features with a nonzero weight."""

    features: np.ndarray
    values: np.ndarray
    bias: float
    coupling: float


def tokenize(texts: pa.Array) -> tuple[TokenizedBlock, np.ndarray, np.ndarray]:
    """Return lowercased alphanumeric tokens and their begin and end offsets in code points."""
    text_starts = offsets(pc.utf8_length(texts).to_numpy() + 1)
    joined = " ".join([*texts.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    cleaned = (
        np.where(is_alnum, code_points, np.uint32(ord(" ")))
        .tobytes()
        .decode("utf-32-le")
    )
    words = split_words(pc.utf8_lower(pa.array([cleaned], pa.large_string())))
    boundaries = np.flatnonzero(np.diff(is_alnum, prepend=False))
    word_counts = np.diff(boundaries[0::2].searchsorted(text_starts))
    base_offsets = np.repeat(text_starts[:-1], word_counts)
    return (
        words._replace(per_text=word_counts),
        boundaries[0::2] - base_offsets,
        boundaries[1::2] - base_offsets,
    )


def hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of hashed features per word. Affix features generalize to unseen word forms."""
    hashes = [hash_strings(vocabulary)]
    for affix_id, (start, stop) in enumerate(_AFFIX_SLICES, 1):
        affixes = pc.utf8_slice_codeunits(vocabulary, start, stop).dictionary_encode()
        affix_hashes = mix64(hash_strings(affixes.dictionary) + np.uint64(affix_id))
        hashes.append(affix_hashes[affixes.indices.to_numpy()])
    return (np.column_stack(hashes) % NUM_HASHED_FEATURES).astype(np.int32)


def forward_backward(
    scores: np.ndarray, coupling: float, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's probability of being toxic, alone and jointly with the previous word."""
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(coupling)
    has_previous = np.ones(len(scores) + 1, bool)
    has_previous[offsets(word_counts)] = False
    forward = _compute_forward_messages(odds, transition_factor, has_previous)
    backward = _compute_forward_messages(
        odds[::-1], transition_factor, has_previous[::-1]
    )[::-1]
    belief = odds * forward * backward
    marginals = belief / (1 + belief)
    previous_odds = np.roll(odds * forward, 1) * transition_factor * has_previous[:-1]
    return marginals, marginals * previous_odds / (1 + previous_odds)


def _compute_forward_messages(
    odds: np.ndarray, transition_factor: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute the factor by which the preceding words in a text scale each word's odds.

    The forward recursion runs at all positions at once, then repeats wherever the previous message
    changed. Influence decays geometrically along the chain, so it converges in a few iterations
    regardless of text length.
    """
    messages = np.ones(len(odds))
    stale = np.flatnonzero(has_previous)
    while len(stale):
        belief = odds[stale - 1] * messages[stale - 1]
        updated = (1 + transition_factor * belief) / (1 + belief)
        successors = (
            stale[np.abs(updated - messages[stale]) > _CONVERGENCE_TOLERANCE * updated]
            + 1
        )
        messages[stale] = updated
        stale = successors[has_previous[successors]]
    return messages


def tag(
    weights: CrfWeights, span_threshold: float, blocks: Iterator[pa.Array]
) -> Iterator[dict]:
    """Yield each text's toxicity ``score`` and its ``spans`` of words that reach the threshold."""
    dense_weights = np.zeros(NUM_HASHED_FEATURES, np.float32)
    dense_weights[weights.features] = weights.values
    for texts in blocks:
        words, begins, ends = tokenize(texts)
        word_scores = weights.bias + dense_weights[
            hash_word_features(words.distinct)
        ].sum(axis=1, dtype=np.float64)
        marginals, _ = forward_backward(
            word_scores[words.index], weights.coupling, words.per_text
        )
        text_ids = segment_ids(words.per_text)
        log_clean_probs = np.log1p(-np.minimum(marginals**2, 1 - 1e-15))
        clean_probs = np.exp(np.bincount(text_ids, log_clean_probs, len(texts)))
        text_scores = (1 - clean_probs) / (
            1 + clean_probs * words.per_text / _PASSAGE_WORDS
        )

        toxic_indices = np.flatnonzero(marginals >= span_threshold)
        # Adding the text index leaves a gap between texts, so spans never cross a text boundary.
        gapped_indices = toxic_indices + text_ids[toxic_indices]
        span_first = np.flatnonzero(np.diff(gapped_indices, prepend=-2) > 1)
        span_last = np.flatnonzero(
            np.diff(gapped_indices, append=np.iinfo(np.int64).max) > 1
        )
        max_probs = np.maximum.reduceat(marginals[toxic_indices], span_first)
        spans = pa.StructArray.from_arrays(
            [
                begins[toxic_indices[span_first]],
                ends[toxic_indices[span_last]],
                max_probs,
            ],
            ["begin", "end", "probability"],
        )
        list_offsets = text_ids[toxic_indices[span_first]].searchsorted(
            np.arange(len(texts) + 1)
        )
        yield {
            "score": text_scores,
            "spans": pa.ListArray.from_arrays(list_offsets, spans),
        }
