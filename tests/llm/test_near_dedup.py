"""Tests for ProbMinHash signatures and near-duplicate classes, using a brute-force reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsync.llm import near_dedup
from shelfsync.llm.near_dedup import SimilarityConfig, find_near_duplicates
from shelfsync.llm.queries import near_duplicate_classes
from shelfsync.llm.tasks import minhash
from tests.llm.support import (
    documents,
    query_duckdb,
    numbered,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

small_vocab_texts = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def compute_shingle_weights(text: str | None, width: int = 5) -> dict:
    words = (text or "").lower().encode().split()
    shingles = [
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def probability_jaccard(a: dict, b: dict) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    pair_counts = Counter((a.get(key, 0), b.get(key, 0)) for key in a | b)
    return sum(
        frequency
        / sum(
            count * max(x / weight_a, y / weight_b)
            for (x, y), count in pair_counts.items()
        )
        for (weight_a, weight_b), frequency in pair_counts.items()
        if weight_a and weight_b
    )


def compute_expected_classes(texts: dict[int, str]) -> list[tuple]:
    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(weights):
        for shingle in weights[doc_id]:
            inverted_index[shingle].append(doc_id)
    classes = {doc_id: {doc_id} for doc_id in texts}
    groups = {tuple(group) for group in inverted_index.values()}
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if (
            classes[a] is not classes[b]
            and probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            merged = classes[a] | classes[b]
            classes.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in classes.items()
    )


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(words)
    )


def own(text_id: int, length: int) -> str:
    """Return a text of `length` words that are unique to `text_id`."""
    return " ".join(f"own{text_id}x{i}" for i in range(length))


@given(small_vocab_texts, small_vocab_texts)
@settings(deadline=None)
def test_similarity_matches_definition_and_respects_upper_bound(a, b):
    shingles = minhash.build_weighted_shingles(pa.array([a, b]), 2)
    actual = minhash.probability_jaccard(shingles.of(0), shingles.of(1))
    assert actual == pytest.approx(
        probability_jaccard(
            compute_shingle_weights(a, 2), compute_shingle_weights(b, 2)
        )
    )
    assert actual <= minhash.similarity_upper_bounds(shingles)[0, 1] + 1e-5


@pytest.mark.parametrize(
    "a, b",
    [
        ("a " * 200 + "b c d", "a b c d"),
        (random_text(1, 400), random_text(1, 300) + " " + random_text(2, 100)),
    ],
)
def test_signature_collision_rate_matches_weighted_similarity(a, b):
    signature_a, signature_b = minhash.compute_signatures(
        minhash.build_weighted_shingles(pa.array([a, b]), 1), 8192
    )
    expected = probability_jaccard(
        compute_shingle_weights(a, 1), compute_shingle_weights(b, 1)
    )
    assert expected < 0.9
    assert np.mean(signature_a == signature_b) == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_block():
    texts = ["", "a", random_text(1, 20), random_text(2, 5000)]
    batch_signatures = minhash.compute_signatures(
        minhash.build_weighted_shingles(pa.array(texts), 5), 192
    )
    for text, signature in zip(texts, batch_signatures):
        (single_signature,) = minhash.compute_signatures(
            minhash.build_weighted_shingles(pa.array([text]), 5), 192
        )
        assert (single_signature == signature).all()


def test_near_duplicate_classes_match_brute_force(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in query_duckdb(sample, "FROM documents")
    }
    result_df = near_duplicate_classes(spark, sample)
    assert collect_sorted_tuples(
        result_df, "doc_id", "class_id", "class_size"
    ) == compute_expected_classes(texts)


def test_preserves_matches_when_clusters_span_many_blocks(spark):
    template = random_words(1, 150)
    passage = random_text(2, 120)
    window_words = random_words(3, 400)
    texts = [
        " ".join(template),
        *(replace_random_words(template, 1 + i % 6, i) for i in range(150)),
    ]
    texts += [f"{passage} {random_text(100 + i, 5 + i)}" for i in range(40)]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 300, 9)]
    # Add texts that differ too much to match the template and only match each other.
    texts += [
        replace_random_words(template, 6, seed) + " and more"
        for seed in range(5, 150, 6)
    ]
    expected = compute_expected_classes(dict(enumerate(texts)))
    assert {1, 2} < {size for *_, size in expected}
    result_df = find_near_duplicates(
        numbered(spark, texts), SimilarityConfig(block_texts=8)
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "class_id", "class_size") == expected
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of texts sent to verification tiles in each search pass."""
    counts, original_verify = [], near_dedup._verify

    def count_and_verify(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", count_and_verify)
    return counts


@pytest.mark.parametrize("own_words", [25, 45])
def test_distinct_texts_with_shared_boilerplate_scale_linearly(
    spark, shipped, own_words
):
    # Boilerplate makes up 85% or 76% of the shingles, giving a pairwise similarity of 0.74 or 0.62.
    texts = [
        f"{random_text(0, 150)} {random_text(seed, own_words)}"
        for seed in range(1, 401)
    ]
    texts.append(f"{texts[7]} once more")
    result_df = find_near_duplicates(
        numbered(spark, texts), SimilarityConfig(block_texts=8)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "class_id") == [
        *((i, i) for i in range(400)),
        (400, 7),
    ]
    assert sum(shipped) < 5 * len(texts)


def test_preserves_matches_at_similarity_bounds_in_oversized_bucket(spark):
    # Texts share 80 of 100 shingles with the base passage (first group) or 80 of 90 with each
    # other (second group). One extra word puts a text below the threshold.
    texts = [
        random_text(1, 84),
        *(f"{random_text(1, 84)} {own(i, 20 + i % 2)}" for i in range(80)),
    ]
    texts += [
        f"{random_text(2, 84)} {own(i, 10 if i < 102 else 11)}" for i in range(100, 220)
    ]
    expected = compute_expected_classes(dict(enumerate(texts)))
    assert {size for *_, size in expected} == {1, 2, 41}
    result_df = find_near_duplicates(
        numbered(spark, texts), SimilarityConfig(block_texts=4)
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "class_id", "class_size") == expected
    )


def test_variants_matching_only_the_original_scale_linearly(spark, shipped):
    original = random_words(1, 160)
    texts = [
        *(replace_random_words(original, 3, seed) for seed in range(400)),
        " ".join(original),
    ]
    result_df = find_near_duplicates(
        numbered(spark, texts), SimilarityConfig(block_texts=8)
    )
    assert set(collect_sorted_tuples(result_df, "class_id", "class_size")) == {
        (0, len(texts))
    }
    assert sum(shipped) < 3 * len(texts)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(0, 100_000)
    other_text = random_text(9, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (5, "two\tWORDS"),
    ]
    rows += [(None, "two words"), (6, "two words more"), (6, "other")]
    rows += [(7, long_text), (8, long_text + " end"), (9, f"{long_text} {other_text}")]
    # One pair shares 80 of 100 shingles (at the threshold), the other 79 of 100 (just below).
    rows += [
        (10, random_text(1, 104)),
        (11, random_text(1, 84)),
        (12, random_text(2, 104)),
    ]
    rows += [(13, random_text(2, 83))]
    result_df = find_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(result_df, "doc_id", "class_id", "kept") == [
        (None, 4, False),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 4, False),
        (6, 6, True),
        (6, 6, True),
        (7, 7, True),
        (8, 7, False),
        (9, 9, True),
        (10, 10, True),
        (11, 10, False),
        (12, 12, True),
        (13, 13, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
