"""Tests for token counts against the reference tokenizers, and for the token count cache."""

from dataclasses import replace

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shelfsync.llm.queries import PIECE_MODEL, WORD_TOKENIZER, token_counts
from shelfsync.llm.tasks.tokens import count_by_word
from shelfsync.llm.token_counts import TokenCountCache, Tokenizer, count_tokens
from shelfsync.llm.vocabularies import resolve_tokenizer_path
from shelfsync.storage.paths import SharedPath
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    numbered,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

EDGE_CASE_CHARACTERS = " \t\n\r\x0b\x0c\x1c\x85\xa0'stΣİe\u03011<|>漢"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(
        spark, resolve_tokenizer_path(WORD_TOKENIZER), drops_white_space=True
    )


def count_reference_tokens(tokenizer: Tokenizer, texts: list) -> list[int]:
    texts = [text or "" for text in texts]
    if tokenizer.library == "sentencepiece":
        return list(
            map(len, SentencePieceProcessor(model_proto=tokenizer.model).encode(texts))
        )
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.model)
    return [len(hf_tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_token_counts_match_reference(spark, sample, tokenizer):
    rows = query_duckdb(sample, "FROM documents ORDER BY doc_id")
    counts = count_reference_tokens(tokenizer, [row["text"] for row in rows])
    assert collect_sorted_tuples(token_counts(spark, sample)) == [
        (row["doc_id"], len(row["text"].encode()), count, count > 2048)
        for row, count in zip(rows, counts)
    ]


@pytest.mark.parametrize(
    "name, drops_white_space",
    [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False), (PIECE_MODEL, False)],
)
def test_edge_case_counts_match_reference(spark, name, drops_white_space):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(name), drops_white_space)
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 60_000)]),
        (99, "a"),
        (99, "a"),
    ]
    counts = count_reference_tokens(tokenizer, [text for _, text in rows])
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts)
    ]


@given(st.lists(st.text(EDGE_CASE_CHARACTERS), min_size=100, max_size=100))
@settings(deadline=None, max_examples=5, suppress_health_check=list(HealthCheck))
def test_count_by_word_matches_reference(tokenizer, texts):
    (batch,) = count_by_word(tokenizer.library, tokenizer.model, [pa.array(texts)])
    assert list(batch["n_tokens"]) == count_reference_tokens(tokenizer, texts)


def test_encodes_and_appends_only_distinct_cache_misses(spark, tokenizer, tmp_path):
    cache = TokenCountCache(SharedPath(spark, tmp_path))

    def count_with_cache(texts, tokenizer=tokenizer):
        result_df = count_tokens(numbered(spark, texts), tokenizer, tmp_path)
        return [
            n_tokens
            for _, n_tokens in collect_sorted_tuples(result_df, "doc_id", "n_tokens")
        ]

    assert count_with_cache(["a b", " a\n b", "a b", "c"]) == [2, 2, 2, 1]
    assert cache.entries().count() == 2
    assert count_with_cache(["c", "d e f"]) == [1, 3]
    assert count_with_cache(["d e f", "a b"]) == [3, 2]
    assert (cache.entries().count(), len(list(tmp_path.iterdir()))) == (3, 2)

    assert count_with_cache(
        ["c"], replace(tokenizer, model=tokenizer.model + b"\n")
    ) == [1]
    assert (cache.entries().count(), cache.counts(tokenizer).count()) == (4, 3)


def test_duplicate_cache_entries_yield_one_row_without_encoding(
    spark, tokenizer, tmp_path
):
    # The count is deliberately wrong, so it can only come from the cache.
    cache_entry_df = spark.sql(
        "SELECT unhex(sha2('a b', 256)) AS content_digest, 77L AS n_tokens"
    )
    for _ in range(2):
        TokenCountCache(SharedPath(spark, tmp_path)).append(cache_entry_df, tokenizer)
    assert collect_sorted_tuples(
        count_tokens(numbered(spark, ["a  b"]), tokenizer, tmp_path)
    ) == [(0, 4, 77)]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).count() == 0
