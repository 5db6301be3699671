"""Derive word tags from the document labels of a bounded sample and fit a linear-chain CRF."""

from itertools import compress

import numpy as np

from shelfsync.llm.tasks.blocks import (
    TokenizedBlock,
    split_ranges_by_size,
    iter_blocks,
    offsets,
)
from shelfsync.llm.tasks.crf import (
    NUM_HASHED_FEATURES,
    CrfWeights,
    forward_backward,
    hash_word_features,
)

_MAX_PHRASE_WORDS = 4
_MIN_RATE_RATIO = 10.0
# Approximate number of false positive words allowed by the strict and lenient tests, respectively.
_FALSE_MARKER_LIMITS = (0.01, 1.0)
_VOCABULARY_BLOCK_BYTES = 256 * 1024
_BATCH_WORDS = 20_000
_MIN_STEPS = 150
_LEARNING_RATE = 1.0
# Initial sum of squared gradients, so one small gradient only slightly updates a rare feature.
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


def tag_words(words: TokenizedBlock, is_toxic: np.ndarray) -> np.ndarray:
    """Derive a toxicity tag for each word from the document-level labels.

    A word is tagged if it occurs in a toxic text and is a marker, meaning it is overrepresented in
    toxic texts. A strict test finds the high-confidence markers first. A lenient test then
    considers only the toxic texts that contain none of them.
    """
    in_toxic_text = np.repeat(is_toxic, words.per_text)
    text_offsets = offsets(words.per_text)
    tags = np.zeros(len(in_toxic_text), bool)
    for max_false_positives in _FALSE_MARKER_LIMITS:
        has_tagged_word = np.diff(np.flatnonzero(tags).searchsorted(text_offsets)) > 0
        untagged_toxic_mask = is_toxic & ~has_tagged_word
        if (
            words.per_text[untagged_toxic_mask].any()
            and words.per_text[~is_toxic].any()
        ):
            is_marker = _is_overrepresented(
                words, untagged_toxic_mask, ~is_toxic, max_false_positives
            )
            tags |= in_toxic_text & is_marker[words.index]
    return tags


def _is_overrepresented(
    words: TokenizedBlock,
    toxic_mask: np.ndarray,
    clean_mask: np.ndarray,
    max_false_positives: float,
) -> np.ndarray:
    """Flag the distinct words that are much more frequent in toxic texts than in clean texts.

    The likelihood ratio test corrects for multiple comparisons using the number of words that are
    at least as frequent.
    """
    toxic_share = (
        words.per_text[toxic_mask].sum() / words.per_text[toxic_mask | clean_mask].sum()
    )
    toxic_counts = _count_independent_occurrences(words, toxic_mask)
    clean_counts = _count_independent_occurrences(words, clean_mask)
    total_counts = np.maximum(toxic_counts + clean_counts, 1)
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (total_counts * expected_share))
        for observed, expected_share in (
            (toxic_counts, toxic_share),
            (clean_counts, 1 - toxic_share),
        )
    )
    num_comparisons = len(total_counts) - np.sort(total_counts).searchsorted(
        total_counts
    )
    meets_min_rate_ratio = toxic_counts / toxic_share >= _MIN_RATE_RATIO * (
        clean_counts + 0.5
    ) / (1 - toxic_share)
    return meets_min_rate_ratio & (
        log_likelihood_ratio > np.log(num_comparisons / max_false_positives)
    )


def _count_independent_occurrences(
    words: TokenizedBlock, text_mask: np.ndarray
) -> np.ndarray:
    """Count each word as the minimum of its distinct texts, left contexts and right contexts.

    This way, benign words in a heavily duplicated text count about once rather than once per copy.
    Context words are taken a few positions away, since adjacent words may be part of the same
    fixed phrase.
    """
    selected_texts = list(
        compress(np.split(words.index, offsets(words.per_text)[1:]), text_mask)
    )
    pairs = np.empty(words.per_text[text_mask].sum(), np.int64)
    counts = []
    for distance in (0, -_MAX_PHRASE_WORDS, _MAX_PHRASE_WORDS):
        for start, word_ids in zip(
            offsets(words.per_text[text_mask]), selected_texts, strict=False
        ):
            context = (
                word_ids.take(np.arange(len(word_ids)) + distance, mode="clip")
                if distance
                else start
            )
            pairs[start : start + len(word_ids)] = (
                word_ids.astype(np.int64) << 32 | context
            )
        pairs.sort()
        duplicate_pairs = pairs[1:][pairs[1:] == pairs[:-1]]
        word_boundaries = np.arange(len(words.distinct) + 1) << 32
        counts.append(
            np.diff(
                pairs.searchsorted(word_boundaries)
                - duplicate_pairs.searchsorted(word_boundaries)
            )
        )
    return np.min(counts, axis=0)


def fit_crf(words: TokenizedBlock, tags: np.ndarray, epochs: int) -> CrfWeights:
    """Fit the CRF by maximizing the conditional likelihood of the tags with Adagrad.

    The gradient is the observed tags minus their expectation under the model, computed with
    forward-backward. If no word is tagged as toxic, the returned model never predicts toxicity.
    """
    if not tags.any():
        return CrfWeights(np.empty(0, np.int32), np.empty(0, np.float32), -np.inf, 0.0)
    blocks = iter_blocks([words.distinct], _VOCABULARY_BLOCK_BYTES)
    features = np.concatenate([hash_word_features(block) for block in blocks])
    bias_idx = NUM_HASHED_FEATURES
    transition_idx = NUM_HASHED_FEATURES + 1
    weights = np.zeros(NUM_HASHED_FEATURES + 2, np.float32)
    squared_grad_sums = np.full(len(weights), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32)
    weights[bias_idx] = np.log(tags.mean())

    text_offsets = offsets(words.per_text)
    batches = list(split_ranges_by_size(words.per_text, _BATCH_WORDS))
    pair_tags = tags & np.roll(tags, 1)
    pair_tags[text_offsets[text_offsets < len(tags)]] = False
    for step in range(max(epochs * len(batches), _MIN_STEPS)):
        start, end = batches[step % len(batches)]
        batch = slice(text_offsets[start], text_offsets[end])
        text_lengths = words.per_text[start:end]
        word_ids, word_inverse = np.unique(words.index[batch], return_inverse=True)
        feature_ids, feature_inverse = np.unique(
            features[word_ids], return_inverse=True
        )
        scores = (
            weights[bias_idx]
            + weights[features[word_ids]].sum(axis=1, dtype=np.float64)[word_inverse]
        )
        marginals = forward_backward(scores, weights[transition_idx], text_lengths)
        unary_grad, pairwise_grad = np.subtract(
            [tags[batch], pair_tags[batch]], marginals
        )
        word_feature_grad = np.repeat(
            np.bincount(word_inverse, unary_grad), features.shape[1]
        )
        update_idx = np.append(feature_ids, [bias_idx, transition_idx])
        gradient = np.append(
            np.bincount(feature_inverse.ravel(), word_feature_grad),
            [unary_grad.sum(), pairwise_grad.sum()],
        )
        squared_grad_sums[update_idx] += gradient**2
        weights[update_idx] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[update_idx])
        )

    retained_ids = np.flatnonzero(np.abs(weights[:NUM_HASHED_FEATURES]) >= 1e-2).astype(
        np.int32
    )
    return CrfWeights(
        retained_ids,
        weights[retained_ids],
        float(weights[bias_idx]),
        float(weights[transition_idx]),
    )
